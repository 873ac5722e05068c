"""Dataset manifests: JSON-lines files of items with annotations and labels.

Readers declare their schema; line numbers are computed from splittable
reads (block offsets plus positions within blocks), so every row keeps its
``(manifest_file, line_no)`` key without reading a file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, MapType, StringType, StructField,
                               StructType)

from tessera.operators.features import first_annotation

CLASS_LINE_SCHEMA = StructType([
    StructField("imageGcsUri", StringType()),
    StructField("textContent", StringType()),
    StructField("classificationAnnotations", ArrayType(StructType([StructField("displayName", StringType())]))),
    StructField("dataItemResourceLabels", MapType(StringType(), StringType())),
])

COLOR = StructType([StructField("red", DoubleType()), StructField("green", DoubleType()),
                    StructField("blue", DoubleType())])
MASK_ANNOTATION = StructType([
    StructField("categoryMaskGcsUri", StringType()),
    StructField("annotationSpecColors", ArrayType(StructType([
        StructField("displayName", StringType()), StructField("color", COLOR)]))),
])
MASK_LINE_SCHEMA = StructType([
    StructField("imageGcsUri", StringType()),
    StructField("segmentationAnnotation", MASK_ANNOTATION),
    StructField("maskAnnotation", MASK_ANNOTATION),
    StructField("dataItemResourceLabels", MapType(StringType(), StringType())),
])


def numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of the text files matching ``pattern`` with its file and 1-based line number.

    Files are read splittably.  Each split is one block of consecutive lines
    of one file inside one task, so a row's index within its block is its
    increasing id minus the block's first id; lines before the block are a
    cumulative count over the file's blocks (a table with one row per block).
    Empty lines are numbered and kept.
    """
    from pyspark.sql import Window
    raw = spark.read.text(pattern).select(
        F.col("_metadata.file_path").alias("manifest_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    blocks = raw.groupBy("manifest_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("manifest_file").orderBy("_block")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("manifest_file", "_block", "_first", before.alias("_before"))
    out = raw.join(F.broadcast(blocks), ["manifest_file", "_block"])
    return out.select("manifest_file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                      "line")


def read_manifest(spark: SparkSession, pattern: str, schema: StructType = CLASS_LINE_SCHEMA) -> DataFrame:
    """Read every JSON-lines file matching ``pattern`` into one table.

    Output: ``manifest_file``, 1-based ``line_no`` and the declared fields.  A
    malformed line fails the read; empty lines are skipped.
    """
    lines = numbered_lines(spark, pattern).where(F.length("line") > 0)
    parsed = F.from_json(F.col("line"), schema, {"mode": "FAILFAST"})
    return lines.select("manifest_file", "line_no", parsed.alias("_r")).select("manifest_file", "line_no", "_r.*")


def write_manifest(df: DataFrame, path: str) -> str:
    """Write one JSON object per row (JSON lines); null fields are omitted."""
    df.write.mode("overwrite").json(path)
    return path


def import_class_manifest(manifest: DataFrame, dataset_labels: dict[str, str]) -> DataFrame:
    """Single-label image items with dataset-wide labels attached.

    ``labels`` is the line's own labels plus ``dataset_labels``; the
    dataset-wide value wins on a shared key.
    """
    ds = F.create_map(*[x for kv in dataset_labels.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    own = F.coalesce(F.col("dataItemResourceLabels"), F.create_map().cast("map<string,string>"))
    own = F.map_filter(own, lambda k, v: ~F.array_contains(F.map_keys(ds), k))
    return manifest.where(F.col("imageGcsUri").isNotNull()).select(
        "manifest_file", "line_no", F.col("imageGcsUri").alias("uri"), first_annotation().alias("label"),
        F.col("dataItemResourceLabels").getItem("ml_use").alias("ml_use"),
        F.map_concat(own, ds).alias("labels"))


CLASS_CSV_SCHEMA = StructType([StructField("split", StringType()), StructField("uri", StringType()),
                               StructField("label", StringType())])


def read_class_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """Single-label image lines from CSV files ``split,uri,label`` (no header), as
    manifest lines: file, 1-based line number, URI, annotations and split tag."""
    lines = numbered_lines(spark, pattern).where(F.length("line") > 0)
    parsed = F.from_csv(F.col("line"), CLASS_CSV_SCHEMA.simpleString(), {"mode": "FAILFAST"})
    rows = lines.select("manifest_file", "line_no", parsed.alias("_r"))
    split = F.trim(F.col("_r.split"))
    return rows.select(
        "manifest_file", "line_no", F.col("_r.uri").alias("imageGcsUri"), F.lit(None).cast("string").alias("textContent"),
        F.when(F.col("_r.label").isNotNull(), F.array(F.struct(F.col("_r.label").alias("displayName"))))
        .alias("classificationAnnotations"),
        F.when(split.isNotNull() & (split != ""), F.create_map(F.lit("ml_use"), F.lower(split)))
        .alias("dataItemResourceLabels"))


BOX_FIELDS = ["label", "x_min", "y_min", "x_max", "y_max"]


def box_line_reason() -> Column:
    """Why a box line is invalid, or null when it is valid."""
    coords = ["x_min", "y_min", "x_max", "y_max"]
    any_null = F.col("label").isNull()
    for c in coords:
        any_null = any_null | F.col(c).isNull()
    outside = F.lit(False)
    for c in coords:
        outside = outside | ~F.col(c).between(0.0, 1.0)
    return (F.when(any_null, F.lit("null_field"))
            .when(outside, F.lit("outside_unit_square"))
            .when((F.col("x_min") > F.col("x_max")) | (F.col("y_min") > F.col("y_max")), F.lit("swapped_corners")))


def import_box_manifest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bounding-box lines -> one item per image with its sorted valid boxes.

    Returns ``(items, quarantine)``.  An item's split is that of its first
    line by (file, line), trimmed and upper-cased (null when empty);
    ``n_rejected`` counts its invalid lines, which go to ``quarantine`` with a
    reason.
    """
    checked = lines.withColumn("reason", box_line_reason())
    box = F.struct(*[F.col(c) for c in BOX_FIELDS])
    split = F.min_by(F.col("split"), F.struct("manifest_file", "line_no"))
    items = checked.groupBy("uri").agg(
        split.alias("_split"),
        F.sort_array(F.collect_list(F.when(F.col("reason").isNull(), box))).alias("boxes"),
        F.count_if(F.col("reason").isNotNull()).cast("int").alias("n_rejected"))
    trimmed = F.upper(F.trim(F.col("_split")))
    items = items.select("uri", F.when(trimmed == "", F.lit(None)).otherwise(trimmed).alias("split"),
                         "boxes", "n_rejected")
    quarantine = checked.where(F.col("reason").isNotNull())
    return items, quarantine


def mask_annotation() -> Column:
    """The mask annotation under either spelling (``maskAnnotation`` preferred)."""
    return F.coalesce(F.col("maskAnnotation"), F.col("segmentationAnnotation"))


def channel_byte(c: Column) -> Column:
    """Legend colour channel in [0, 1] -> 8-bit value, truncated: floor(c * 255)."""
    return F.floor(c * F.lit(255.0)).cast("int")


def import_mask_manifest(manifest: DataFrame) -> DataFrame:
    """Segmentation items with their colour legends as 8-bit colours, in file order."""
    ann = mask_annotation()
    legend = F.transform(ann.getField("annotationSpecColors"), lambda e: F.struct(
        e.getField("displayName").alias("name"),
        channel_byte(e.getField("color").getField("red")).alias("red"),
        channel_byte(e.getField("color").getField("green")).alias("green"),
        channel_byte(e.getField("color").getField("blue")).alias("blue")))
    return manifest.select("manifest_file", "line_no", F.col("imageGcsUri").alias("image_uri"),
                           ann.getField("categoryMaskGcsUri").alias("mask_uri"),
                           F.col("dataItemResourceLabels").getItem("ml_use").alias("split"),
                           legend.alias("legend"))


def load_content(manifest: DataFrame, images: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach the bytes or text behind each line's URI (exact path match).

    Returns ``(content, missing)``; ``missing`` lists lines whose file does
    not exist.
    """
    # Image and text lines are joined apart, so image bytes are moved once at most.
    def attached(lines, uri_col, files, content, text):
        named = lines.select("manifest_file", "line_no", F.col(uri_col).alias("uri"))
        return named.join(files.select(F.col("path").alias("uri"), "content", F.lit(True).alias("found")), "uri", "left").select(
            "manifest_file", "line_no", "uri", F.coalesce("found", F.lit(False)).alias("found"), content.alias("content"), text.alias("text"))

    of_image = F.col("imageGcsUri").isNotNull()
    out = attached(manifest.where(of_image), "imageGcsUri", images, F.col("content"), F.lit(None).cast("string")).unionByName(
        attached(manifest.where(~of_image), "textContent", texts, F.lit(None).cast("binary"), F.col("content")))
    missing = out.where(~F.col("found")).select("manifest_file", "line_no", "uri")
    return out, missing
