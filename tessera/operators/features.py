"""Projections and label functions: session features, manifest labels, class indices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLOWER_CLASSES = ["daisy", "dandelion", "roses", "sunflowers", "tulips"]
SNIPPET_CLASSES = ["csharp", "java", "javascript", "python"]


def session_features(sessions: DataFrame, keep: Sequence[str] = ("session_id",),
                     with_label: bool = True) -> DataFrame:
    """Flatten nested session fields into a purchase label and four features.

    ``label`` is 1 whenever ``totals.transactions`` is not null (0 transactions
    also count as 1); text stays as written; ``is_mobile`` keeps nulls.
    """
    cols = [F.col(c) for c in keep]
    if with_label:
        cols.append(F.when(F.col("totals.transactions").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("label"))
    cols += [
        F.coalesce(F.col("device.operatingSystem"), F.lit("")).alias("os"),
        F.col("device.isMobile").alias("is_mobile"),
        F.coalesce(F.col("geo_network.country"), F.lit("")).alias("country"),
        F.coalesce(F.col("totals.pageviews"), F.lit(0).cast("bigint")).alias("pageviews"),
    ]
    return sessions.select(*cols)


def visit_history(sessions: DataFrame) -> DataFrame:
    """Add what was known of each session's visitor before it began: ``prior_visits``, ``prior_purchases`` and
    ``days_since_last_visit`` (null on a first visit).

    ``sessions`` has one row per session with ``visitor_id``, ``visit_start`` and the purchase ``label``.  Only
    sessions with a strictly smaller start count; a session without a visitor has no history.  Sessions are added
    up inside each hour of a visitor and then over the hours before it, so a visitor id that many people share is
    spread over as many tasks as it has hours.
    """
    rows = sessions.withColumn("_at", F.unix_micros("visit_start")).withColumn("_hour", F.expr("_at div 3600000000"))
    sums = {"visits": F.count(F.lit(1)), "bought": F.sum("label"), "last": F.max("_at")}
    earlier = Window.partitionBy("visitor_id", "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.select("*", *[v.over(earlier).alias(f"_in_{c}") for c, v in sums.items()])
    hours = rows.groupBy("visitor_id", "_hour").agg(*[v.alias(c) for c, v in sums.items()])
    before = Window.partitionBy("visitor_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hours.select("visitor_id", "_hour", F.sum("visits").over(before).alias("_b_visits"),
                           F.sum("bought").over(before).alias("_b_bought"), F.max("last").over(before).alias("_b_last"))
    both = inside.join(offsets, ["visitor_id", "_hour"], "left")
    known = F.col("visitor_id").isNotNull()
    total = lambda c: F.when(known, F.coalesce(f"_in_{c}", F.lit(0)) + F.coalesce(f"_b_{c}", F.lit(0))).otherwise(0).cast("bigint")
    last = F.when(known, F.coalesce("_in_last", "_b_last"))
    return both.select(*sessions.columns, total("visits").alias("prior_visits"), total("bought").alias("prior_purchases"),
                       ((F.col("_at") - last) / F.lit(86_400_000_000.0)).alias("days_since_last_visit"))


def manifest_uri() -> Column:
    """The item a manifest line names: the image URI, else the text path."""
    return F.coalesce(F.col("imageGcsUri"), F.col("textContent"))


def first_annotation(col: str = "classificationAnnotations") -> Column:
    """``displayName`` of the first annotation, null for a null or empty list."""
    return F.get(F.col(col), 0).getField("displayName")


def primary_label(manifest: DataFrame) -> DataFrame:
    """Each line's URI and the name of its first annotation, exactly as written."""
    return manifest.select("manifest_file", "line_no", manifest_uri().alias("uri"),
                           first_annotation().alias("label"))


def class_list_for_line() -> Column:
    """The class list a line is checked against: flowers for images, languages for text."""
    return (F.when(F.col("imageGcsUri").isNotNull(), F.array(*[F.lit(c) for c in FLOWER_CLASSES]))
            .when(F.col("textContent").isNotNull(), F.array(*[F.lit(c) for c in SNIPPET_CLASSES])))


def index_labels(manifest: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Map each line's first label to its 0-based position in the line's class list.

    Returns ``(indexed, rejected)``.  Matching is exact.  Lines with a null or
    unknown label go to ``rejected`` with a reason; with ``strict`` the job
    fails on the first such line instead.
    """
    base = manifest.select("manifest_file", "line_no", first_annotation().alias("label"),
                           class_list_for_line().alias("_classes"))
    pos = F.array_position(F.col("_classes"), F.col("label"))
    base = base.withColumn("_pos", F.coalesce(pos, F.lit(0)).cast("int"))
    if strict:
        base = base.withColumn("_pos", F.when(F.col("_pos") > 0, F.col("_pos")).otherwise(
            F.raise_error(F.concat(F.lit("unknown label at "), F.col("manifest_file"), F.lit(":"),
                                   F.col("line_no").cast("string"), F.lit(": "),
                                   F.coalesce(F.col("label"), F.lit("<null>"))))))
    indexed = base.where(F.col("_pos") > 0).select(
        "manifest_file", "line_no", "label", (F.col("_pos") - 1).alias("label_index"),
        F.size("_classes").alias("n_classes"))
    rejected = base.where(F.col("_pos") == 0).select(
        "manifest_file", "line_no", "label",
        F.when(F.col("label").isNull(), F.lit("null_label")).otherwise(F.lit("unknown_label")).alias("reason"))
    return indexed, rejected


def one_hot(index: Column, n_classes: Column | int) -> Column:
    """Dense 0/1 vector of length ``n_classes`` with 1.0 at ``index``."""
    n = n_classes if isinstance(n_classes, Column) else F.lit(n_classes)
    return F.transform(F.sequence(F.lit(0), n - 1),
                       lambda i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0)))


def one_hot_labels(indexed: DataFrame) -> DataFrame:
    """One-hot vectors for the output of ``index_labels``."""
    return indexed.select("manifest_file", "line_no",
                          one_hot(F.col("label_index"), F.col("n_classes")).alias("one_hot"))


def best_class_position(scores: Column) -> Column:
    """1-based position of the largest score; the first position wins ties."""
    return F.array_position(scores, F.array_max(scores)).cast("int")


def decode_labels(scored: DataFrame, scores_col: str = "scores",
                  names_col: str = "class_names") -> DataFrame:
    """Add ``predicted`` (name of the best class) and ``best_score``."""
    pos = best_class_position(F.col(scores_col))
    return scored.withColumn("predicted", F.try_element_at(F.col(names_col), pos)) \
                 .withColumn("best_score", F.array_max(F.col(scores_col)))


def labelled_image_lines(manifest: DataFrame, classes: Sequence[str] = FLOWER_CLASSES) -> DataFrame:
    """Image lines whose first annotation is exactly one of ``classes``, with its index."""
    label = first_annotation()
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), label).cast("int")
    return (manifest.where(F.col("imageGcsUri").isNotNull())
            .select("manifest_file", "line_no", F.col("imageGcsUri").alias("uri"),
                    F.col("dataItemResourceLabels"), label.alias("label"), (pos - 1).alias("label_index"))
            .where(F.col("label_index") >= 0))


def assemble_examples(manifest: DataFrame, files: DataFrame,
                      classes: Sequence[str] = FLOWER_CLASSES,
                      file_prefix: str = "file:/lake/images/flowers/") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pair labelled image lines with their files by exact path.

    Returns ``(examples, lines_without_file, files_without_line)``; the last
    lists files under ``file_prefix`` that no line names, labelled or not.
    """
    lines = labelled_image_lines(manifest, classes)
    listing = files.select("path", F.col("length").alias("n_bytes"))
    examples = lines.join(listing, lines.uri == listing.path, "inner").select(
        "manifest_file", "line_no", "uri", "label_index", "n_bytes")
    orphans = lines.join(listing, lines.uri == listing.path, "left_anti").select(
        "manifest_file", "line_no", "uri", "label")
    unlabelled = listing.where(F.col("path").startswith(file_prefix)).join(
        manifest.select(F.col("imageGcsUri").alias("path")), "path", "left_anti").select("path", "n_bytes")
    return examples, orphans, unlabelled
