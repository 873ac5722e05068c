"""Image, mask and raster jobs over image files, manifests, raster patches and mask predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed
from tessera.operators import images as im
from tessera.operators import metrics as M
from tessera.operators import splits
from tessera.operators.features import FLOWER_CLASSES, SNIPPET_CLASSES, first_annotation
from tessera.session import fresh_dir, write_rejected
from tessera.sources.catalog import table
from tessera.sources.manifests import mask_annotation

FLOWERS_PREFIX = "file:/lake/images/flowers/"
MASKS_PREFIX = "file:/lake/masks/"
RASTER_OUT = "file:/lake/datasets/canopy-masks"


def decoded_files(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    """``decode_images`` over the image files, optionally under a path prefix."""
    files = table(spark, tables_dir, "image_files")
    if prefix:
        files = files.where(F.col("path").startswith(prefix))
    return im.decode_images(files)


def decode_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image file that decodes, as 8-bit RGB pixel rows."""
    # Written first: files are decoded once for both results.
    images, rejected = im.split_decoded(checkpointed(decoded_files(spark, tables_dir)))
    write_rejected(rejected.select("path"), "decode_images")
    return images


def files_under(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    """Encoded image files whose path starts with ``prefix`` (pushed to the scan)."""
    return table(spark, tables_dir, "image_files").where(F.col("path").startswith(prefix))


def resize_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flower photos that decode, resized to 32x32 by bilinear interpolation (decoded and resized in one pass)."""
    return im.resize_images(files_under(spark, tables_dir, FLOWERS_PREFIX), 32, 32, encoded=True)


def resize_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour masks that decode, resized to 128x128 by nearest neighbour."""
    return im.resize_masks(files_under(spark, tables_dir, MASKS_PREFIX), 128, 128, encoded=True).select(
        "path", "pixels")


def scale_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flower photos that decode, as floats in [0, 1]."""
    return im.scale_pixels(files_under(spark, tables_dir, FLOWERS_PREFIX), encoded=True)


def distinct_mask_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colours used by each colour mask that decodes, with pixel counts."""
    return im.distinct_colors(files_under(spark, tables_dir, MASKS_PREFIX), encoded=True)


# ---------------------------------------------------------------- mask manifest lines

def mask_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest lines with mask URI, split tag, legend names and packed legend colours."""
    ann = mask_annotation()
    return table(spark, tables_dir, "mask_manifest").select(
        "manifest_file", "line_no", F.col("imageGcsUri").alias("image_uri"),
        ann.getField("categoryMaskGcsUri").alias("mask_uri"),
        F.col("dataItemResourceLabels").getItem("ml_use").alias("ml_use"),
        F.transform(ann.getField("annotationSpecColors"), lambda e: e.getField("displayName")).alias("names"),
        im.legend_colors().alias("colors"))


def with_content(lines: DataFrame, files: DataFrame, uri_col: str, content_col: str) -> DataFrame:
    """The rows whose ``uri_col`` names a file, with its encoded bytes."""
    return lines.join(files.select(F.col("path").alias(uri_col), F.col("content").alias(content_col)), uri_col)


def colors_to_classes(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Class mask of every line whose colour mask decodes, through the line's legend and
    the training vocabulary; lines naming classes unseen in training are rejected."""
    vocab = im.mask_vocabulary(table(spark, tables_dir, "mask_manifest"))
    lines = mask_lines(spark, tables_dir)
    known, _rejected = lines_with_classes(lines, vocab, strict)
    masks = with_content(known, table(spark, tables_dir, "image_files"), "mask_uri", "mask_content")
    return im.classes_from_legend(masks, ["manifest_file", "line_no", "image_uri"])


def lines_with_classes(lines: DataFrame, vocab: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(lines with the classes of their legend entries as lut, rejected lines)`` given a class vocabulary."""
    entries = lines.select("manifest_file", "line_no", F.posexplode_outer("names").alias("_pos", "class_name"))
    entries = entries.join(F.broadcast(vocab), "class_name", "left")
    per_line = entries.groupBy("manifest_file", "line_no").agg(
        F.sort_array(F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "class_id")))).alias("_e"),
        F.count_if(F.col("_pos").isNotNull() & F.col("class_id").isNull()).alias("_unknown"))
    rejected = per_line.where(F.col("_unknown") > 0).select("manifest_file", "line_no")
    if strict and not rejected.isEmpty():
        raise ValueError("legend names unseen in training")
    good = per_line.where(F.col("_unknown") == 0).select(
        "manifest_file", "line_no", F.transform("_e", lambda e: e["class_id"]).alias("lut"))
    return lines.join(good, ["manifest_file", "line_no"]), rejected


def paired_flip(spark: SparkSession, tables_dir: str, seed="42", epoch: int = 0) -> DataFrame:
    """Training items with image and colour mask flipped together by a seeded coin."""
    lines = mask_lines(spark, tables_dir).where(F.col("ml_use") == "training").select("image_uri", "mask_uri")
    files = table(spark, tables_dir, "image_files")
    pairs = with_content(with_content(lines, files, "mask_uri", "mask_content"), files, "image_uri", "image_content")
    return im.paired_flip(pairs, seed, epoch, "image_uri")


# ---------------------------------------------------------------- predictions against masks

def compared_masks(spark: SparkSession, tables_dir: str, split: str | None = None,
                   every_line: bool = False) -> DataFrame:
    """Each mask prediction compared with the colour mask of its photo, in the model's labels.

    A pixel's true class is the position in the model's ``class_names`` of the
    legend name whose colour matches it (the later entry on a shared colour);
    no match or an unknown name is 0.  Only masks that decode to the prediction's size count.
    A photo's first manifest line gives its mask, or with ``every_line`` each of them.
    """
    lines = mask_lines(spark, tables_dir)
    if split is not None:
        lines = lines.where(F.col("ml_use") == split)
    if not every_line:
        first = F.min(F.struct("manifest_file", "line_no", "mask_uri", "names", "colors")).alias("_l")
        lines = lines.groupBy("image_uri").agg(first).select("image_uri", "_l.*")
    masks = with_content(lines, table(spark, tables_dir, "image_files"), "mask_uri", "mask_content")
    models = table(spark, tables_dir, "models").where(F.col("task") == "segmentation").select("model_id", "class_names")
    joined = (table(spark, tables_dir, "mask_predictions").join(models, "model_id")
              .join(masks.withColumnRenamed("image_uri", "item_uri"), "item_uri"))
    lut = F.transform("names", lambda n: F.greatest(F.array_position("class_names", n) - 1, F.lit(0)))
    return im.compare_masks(joined.withColumn("lut", lut).withColumn("n_classes", F.size("class_names")),
                            ["model_id", "item_uri", "n_classes"])


def pair_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mask prediction: pixels and pixels whose true and predicted classes agree."""
    agree = F.filter("cells", lambda c: c["expected_index"] == c["predicted_index"])
    return compared_masks(spark, tables_dir).select(
        "model_id", "item_uri", "n_pixels",
        F.aggregate(agree, F.lit(0).cast("bigint"), lambda total, c: total + c["n"]).alias("n_agree"))


def pixel_counts(compared: DataFrame) -> DataFrame:
    """Pixels per model and (true, predicted) pair over all photos, and the same with every photo weighing 1."""
    cells = compared.select("model_id", "n_classes", "n_pixels", F.explode("cells").alias("cell")).select(
        "model_id", "n_classes", "n_pixels", "cell.*").where("predicted_index < n_classes")
    return cells.groupBy("model_id", "expected_index", "predicted_index").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") / F.col("n_pixels")).alias("weight"))


def pixel_cells(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Zero-filled pooled pixel confusion cells of every segmentation model."""
    counts = pixel_counts(compared_masks(spark, tables_dir, split)).drop("weight")
    return M.confusion_cells(counts, table(spark, tables_dir, "models"), tasks=("segmentation",))


def class_iou(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intersection over union of each class of every segmentation model, over all test pixels and with
    every photo weighing the same."""
    counts = checkpointed(pixel_counts(compared_masks(spark, tables_dir, "test", every_line=True)))
    sides = counts.select("model_id", F.explode(F.array(
        F.struct(F.col("expected_index").alias("k"), F.lit(1).alias("true")),
        F.struct(F.col("predicted_index").alias("k"), F.lit(0).alias("true")))).alias("side"), "n", "weight",
        (F.col("expected_index") == F.col("predicted_index")).cast("int").alias("same"))
    # A pixel counts once in a class's union, also when it is both its true and its predicted class.
    part = lambda c: F.sum(F.col(c) * F.col("same") * F.col("side.true"))
    union = lambda c: F.sum(F.col(c) * (1 - F.col("same") * F.col("side.true")))
    per = sides.groupBy("model_id", F.col("side.k").alias("k")).agg(
        F.sum(F.col("n") * F.col("side.true")).alias("true_pixels"), F.sum(F.col("n") * (1 - F.col("side.true"))).alias("predicted_pixels"),
        F.try_divide(part("n"), union("n")).cast("double").alias("iou"), F.try_divide(part("weight"), union("weight")).alias("weighted_iou"))
    classes = table(spark, tables_dir, "models").join(counts.select("model_id").distinct(), "model_id", "left_semi").select(
        "model_id", F.posexplode("class_names").alias("k", "class_name"))
    return classes.join(per, ["model_id", "k"], "left").select(
        "model_id", "class_name", F.coalesce("true_pixels", F.lit(0)).cast("bigint").alias("true_pixels"),
        F.coalesce("predicted_pixels", F.lit(0)).cast("bigint").alias("predicted_pixels"), "iou", "weighted_iou")


def pixel_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts over all test pixels of each segmentation model, in label order."""
    return pixel_cells(spark, tables_dir).select("model_id", "expected_label", "predicted_label", "n")


def mean_iou_from_cells(cells: DataFrame) -> DataFrame:
    """Per model: IoU per class from pooled counts; mean over classes with a non-empty union (0 if none)."""
    diag = F.sum(F.when(F.col("expected_index") == F.col("predicted_index"), F.col("n")).otherwise(0))
    rows = cells.groupBy("model_id", F.col("expected_index").alias("k")).agg(
        diag.alias("d"), F.sum("n").alias("r"))
    cols = cells.groupBy("model_id", F.col("predicted_index").alias("k")).agg(F.sum("n").alias("c"))
    per = rows.join(cols, ["model_id", "k"]).withColumn("u", F.col("r") + F.col("c") - F.col("d"))
    return per.groupBy("model_id").agg(
        F.coalesce(F.avg(F.when(F.col("u") > 0, F.col("d") / F.col("u"))), F.lit(0.0)).alias("mean_iou"),
        F.count_if(F.col("u") > 0).cast("int").alias("n_classes"))


def mean_iou(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean intersection over union of each segmentation model over pooled test pixels."""
    return mean_iou_from_cells(pixel_cells(spark, tables_dir))


# ---------------------------------------------------------------- raster patches

def _patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "raster_patches")


def file_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or test per raster record, by whole shards."""
    p = _patches(spark, tables_dir).select("shard", "record_index")
    return splits.file_split(p, "shard", "42", 0.8)


FILE_SPLIT_SQL = """
WITH s AS (SELECT DISTINCT shard FROM raster_patches),
r AS (SELECT shard, row_number() OVER (ORDER BY (('0x' || substr(md5('42:' || shard), 1, 8))::BIGINT / 4294967296.0),
                                         shard) AS rk, COUNT(*) OVER () AS n FROM s)
SELECT p.shard, p.record_index, CASE WHEN rk <= floor(0.8 * n) THEN 'training' ELSE 'test' END AS split
FROM raster_patches p JOIN r ON p.shard = r.shard"""


def explode_annotators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One interleaved image and integer mask per raster record and annotator."""
    return im.explode_annotators(_patches(spark, tables_dir)).select(
        "shard", "record_index", "annotator", "image", "mask")


EXPLODE_ANNOTATORS_SQL = """
SELECT shard, record_index, CAST(a AS INTEGER) AS annotator,
       flatten(list_transform(range(1, len(R) + 1), lambda i: [R[i], G[i], B[i]])) AS image,
       list_transform(CASE WHEN a = 1 THEN label_1 ELSE label_2 END, lambda v: CAST(trunc(v) AS INTEGER)) AS mask
FROM raster_patches, range(1, 3) t(a)"""


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the two annotators of the raster patches agree on each land-cover class."""
    return im.annotator_agreement(_patches(spark, tables_dir))


ANNOTATOR_AGREEMENT_SQL = """
WITH px AS (SELECT unnest(label_1) AS a, unnest(label_2) AS b FROM raster_patches),
v AS (SELECT * FROM px WHERE a BETWEEN 0 AND 13 AND b BETWEEN 0 AND 13 AND a = floor(a) AND b = floor(b)),
k AS (SELECT i - 1 AS class_id, (['""" + "', '".join(im.RASTER_CLASS_NAMES) + """'])[i] AS class_name FROM range(1, 15) t(i)),
c AS (SELECT class_id, class_name, COUNT(*) FILTER (WHERE a = class_id) AS p1, COUNT(*) FILTER (WHERE b = class_id) AS p2,
             COUNT(*) FILTER (WHERE a = class_id AND b = class_id) AS pb, COUNT(a) AS n FROM k LEFT JOIN v ON TRUE GROUP BY 1, 2),
e AS (SELECT *, p1 / n * (p2 / n) + (1 - p1 / n) * (1 - p2 / n) AS e FROM c)
SELECT CAST(class_id AS INTEGER) AS class_id, class_name, CAST(p1 AS BIGINT) AS pixels_1, CAST(p2 AS BIGINT) AS pixels_2,
       CAST(pb AS BIGINT) AS pixels_both, pb / nullif(p1 + p2 - pb, 0) AS agreement,
       CASE WHEN n = 0 OR p1 + p2 IN (0, 2 * n) THEN NULL WHEN p1 * p2 = 0 THEN 0
            ELSE ((n - p1 - p2 + 2 * pb) / n - e) / (1 - e) END AS kappa FROM e"""


def stretch_to_uint8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raster records min-max stretched to 8-bit RGB bytes."""
    return im.stretch_to_uint8(_patches(spark, tables_dir)).select("shard", "record_index", "pixels")


STRETCH_TO_UINT8_SQL = """
WITH b AS (SELECT shard, record_index, R, G, B,
                  CAST(list_min(list_concat(R, G, B)) AS DOUBLE) AS lo,
                  CAST(list_max(list_concat(R, G, B)) AS DOUBLE) AS hi FROM raster_patches)
SELECT shard, record_index,
       from_hex(array_to_string(list_transform(flatten(list_transform(range(1, len(R) + 1), lambda i: [R[i], G[i], B[i]])),
         lambda v: lpad(to_hex(CASE WHEN hi = lo THEN 0
                               ELSE CAST(floor(255.0 * (CAST(v AS DOUBLE) - lo) / (hi - lo)) AS INTEGER) END), 2, '0')),
         '')) AS pixels
FROM b"""


def raster_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two examples per raster record (one per annotator) with the shard's split."""
    ex = im.explode_annotators(_patches(spark, tables_dir))
    return splits.file_split(ex, "shard", "42", 0.8)


def classes_to_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class planes of every raster record rendered as RGB through the palette."""
    ex = im.explode_annotators(_patches(spark, tables_dir))
    return im.classes_to_colors(ex).select("shard", "record_index", "annotator", "pixels")


CLASSES_TO_COLORS_SQL = """
SELECT shard, record_index, CAST(a AS INTEGER) AS annotator,
       from_hex(array_to_string(flatten(list_transform(CASE WHEN a = 1 THEN label_1 ELSE label_2 END,
         lambda v: CASE WHEN CAST(trunc(v) AS INTEGER) BETWEEN 0 AND 13
                   THEN [lpad(to_hex((CAST(trunc(v) AS INTEGER) * 37) % 256), 2, '0'),
                         lpad(to_hex((CAST(trunc(v) AS INTEGER) * 91) % 256), 2, '0'),
                         lpad(to_hex((CAST(trunc(v) AS INTEGER) * 53) % 256), 2, '0')]
                   ELSE ['00', '00', '00'] END)), '')) AS pixels
FROM raster_patches, range(1, 3) t(a)"""


def build_mask_annotations(spark: SparkSession, tables_dir: str, out_prefix: str = RASTER_OUT) -> DataFrame:
    """Manifest records of the raster examples: URIs, split tag and legend of present classes."""
    return im.build_mask_annotations(raster_examples(spark, tables_dir), out_prefix)


BUILD_MASK_ANNOTATIONS_SQL = """
WITH s AS (SELECT DISTINCT shard FROM raster_patches),
r AS (SELECT shard, row_number() OVER (ORDER BY (('0x' || substr(md5('42:' || shard), 1, 8))::BIGINT / 4294967296.0),
                                         shard) AS rk, COUNT(*) OVER () AS n FROM s),
e AS (SELECT p.shard, p.record_index, t.a, CASE WHEN t.a = 1 THEN p.label_1 ELSE p.label_2 END AS plane,
             CASE WHEN r.rk <= floor(0.8 * r.n) THEN 'training' ELSE 'test' END AS split
      FROM raster_patches p JOIN r ON p.shard = r.shard, range(1, 3) t(a)),
n AS (SELECT *, regexp_replace(regexp_extract(shard, '[^/]+$'), '\\.tfrecord\\.gz$', '') || '-' || record_index
                || '-' || a AS name FROM e)
SELECT name, '""" + RASTER_OUT + """/' || name || '.png' AS image_uri,
       '""" + RASTER_OUT + """/' || name || '_mask.png' AS mask_uri,
       MAP {'ml_use': split} AS labels,
       list_transform(list_sort(list_distinct(list_filter(list_transform(plane, lambda v: CAST(trunc(v) AS INTEGER)),
                                                          lambda k: k BETWEEN 1 AND 13))),
                      lambda k: {'displayName': 'class_' || k,
                                 'color': {'red': ((k * 37) % 256) / 255.0, 'green': ((k * 91) % 256) / 255.0,
                                           'blue': ((k * 53) % 256) / 255.0}}) AS legend
FROM n"""


def duplicate_masks(spark: SparkSession, tables_dir: str, mode: str = "report") -> DataFrame:
    """Raster examples with identical masks (report mode)."""
    return im.duplicate_masks(im.explode_annotators(_patches(spark, tables_dir)), mode)


DUPLICATE_MASKS_SQL = """
WITH e AS (
  SELECT shard, record_index, CAST(a AS INTEGER) AS annotator,
         md5(from_hex(array_to_string(list_transform(CASE WHEN a = 1 THEN label_1 ELSE label_2 END,
             lambda v: lpad(to_hex(CAST(trunc(v) AS INTEGER) & 255), 2, '0')), ''))) AS digest
  FROM raster_patches, range(1, 3) t(a)),
g AS (SELECT digest, COUNT(*) AS n_same, min((shard, record_index, annotator)) AS first FROM e GROUP BY 1)
SELECT shard, record_index, annotator, e.digest, CAST(n_same AS BIGINT) AS n_same,
       (shard, record_index, annotator) = first AS is_first
FROM e JOIN g ON e.digest = g.digest"""


# ---------------------------------------------------------------- validation

def validate_class_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class-manifest line with ``valid`` and the first failing reason.

    Reasons, in order: no_annotation, unknown_label, missing_file,
    undecodable, duplicate_uri (the URI is on an earlier line).
    """
    lines = table(spark, tables_dir, "class_manifest").select(
        "manifest_file", "line_no", "imageGcsUri", "textContent", "classificationAnnotations",
        F.coalesce("imageGcsUri", "textContent").alias("uri"))
    image_paths = table(spark, tables_dir, "image_files").join(
        lines.select(F.col("imageGcsUri").alias("path")).distinct(), "path", "left_semi")
    decoded = im.decodable(image_paths)
    texts = table(spark, tables_dir, "text_files").select("path", F.lit(True).alias("decoded"))
    files = decoded.unionByName(texts)
    firsts = lines.where(F.col("uri").isNotNull()).groupBy("uri").agg(
        F.min(F.struct("manifest_file", "line_no")).alias("_first"))
    out = lines.join(files, lines.uri == files.path, "left").join(firsts, "uri", "left")
    label = first_annotation()
    classes = (F.when(F.col("imageGcsUri").isNotNull(), F.array(*[F.lit(c) for c in FLOWER_CLASSES]))
               .when(F.col("textContent").isNotNull(), F.array(*[F.lit(c) for c in SNIPPET_CLASSES])))
    known = F.coalesce(F.array_position(classes, label) > 0, F.lit(False))
    reason = (F.when(F.coalesce(F.size("classificationAnnotations"), F.lit(0)) <= 0, F.lit("no_annotation"))
              .when(~known, F.lit("unknown_label"))
              .when(F.col("path").isNull(), F.lit("missing_file"))
              .when(~F.col("decoded"), F.lit("undecodable"))
              .when(F.struct("manifest_file", "line_no") > F.col("_first"), F.lit("duplicate_uri")))
    return out.select("manifest_file", "line_no", "uri", reason.isNull().alias("valid"), reason.alias("reason"))


def manifest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate class-manifest lines; write valid lines as the dataset and the rest to quarantine."""
    from tessera.operators.validation import write_validated
    checked = validate_class_manifest(spark, tables_dir)
    return write_validated(spark, checked, fresh_dir(spark, "manifest-validation"))
