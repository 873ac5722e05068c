"""Jobs over dataset manifests: labels, class indices, imports, content and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import splits
from tessera.session import fresh_dir, write_rejected
from tessera.sources import manifests as mf
from tessera.sources.catalog import table

_HASH = "(('0x' || substr(md5({}), 1, 8))::BIGINT / 4294967296.0)"
_FLOWERS = "['daisy', 'dandelion', 'roses', 'sunflowers', 'tulips']"
_SNIPPETS = "['csharp', 'java', 'javascript', 'python']"


def _class_manifest(spark, tables_dir):
    return table(spark, tables_dir, "class_manifest")


def primary_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest line's URI and first annotation name."""
    return feat.primary_label(_class_manifest(spark, tables_dir))


PRIMARY_LABEL_SQL = """
SELECT manifest_file, line_no, coalesce(imageGcsUri, textContent) AS uri,
       classificationAnnotations[1].displayName AS label FROM class_manifest"""


def index_labels(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """0-based class index of each line's label in its class list; unknown labels are rejected."""
    indexed, rejected = feat.index_labels(_class_manifest(spark, tables_dir), strict)
    write_rejected(rejected, "index_labels")
    return indexed.select("manifest_file", "line_no", "label", "label_index")


_INDEXED = f"""
indexed AS (
  SELECT manifest_file, line_no, label, CAST(list_position(classes, label) - 1 AS INTEGER) AS label_index,
         len(classes) AS n_classes
  FROM (SELECT manifest_file, line_no, classificationAnnotations[1].displayName AS label,
               CASE WHEN imageGcsUri IS NOT NULL THEN {_FLOWERS}
                    WHEN textContent IS NOT NULL THEN {_SNIPPETS} END AS classes FROM class_manifest)
  WHERE list_position(classes, label) IS NOT NULL)"""

INDEX_LABELS_SQL = "WITH" + _INDEXED + " SELECT manifest_file, line_no, label, label_index FROM indexed"


def one_hot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense one-hot vector of each indexed line."""
    indexed, _ = feat.index_labels(_class_manifest(spark, tables_dir))
    return feat.one_hot_labels(indexed)


ONE_HOT_LABELS_SQL = "WITH" + _INDEXED + """
SELECT manifest_file, line_no,
       list_transform(range(0, n_classes), lambda i: CASE WHEN i = label_index THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM indexed"""


def head_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of every manifest file."""
    lines = feat.primary_label(_class_manifest(spark, tables_dir))
    return splits.head_per_file(lines, "manifest_file", "line_no", ["uri", "label"])


HEAD_PER_FILE_SQL = """
SELECT manifest_file, line_no, uri, label FROM (
  SELECT manifest_file, line_no, coalesce(imageGcsUri, textContent) AS uri,
         classificationAnnotations[1].displayName AS label,
         row_number() OVER (PARTITION BY manifest_file ORDER BY line_no) AS rn FROM class_manifest)
WHERE rn = 1"""


def predefined_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split of each segmentation line from its tag, else by seeded fractions of its image URI."""
    lines = table(spark, tables_dir, "mask_manifest").select(
        "manifest_file", "line_no", "imageGcsUri", "dataItemResourceLabels")
    out = splits.predefined_split(lines, "imageGcsUri", seed="42")
    return out.select("manifest_file", "line_no", "imageGcsUri", "split", "source")


PREDEFINED_SPLIT_SQL = """
SELECT manifest_file, line_no, imageGcsUri,
       CASE WHEN coalesce(map_contains(dataItemResourceLabels, 'ml_use'), FALSE) THEN dataItemResourceLabels['ml_use']
            WHEN u < 0.8 THEN 'training' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split,
       CASE WHEN coalesce(map_contains(dataItemResourceLabels, 'ml_use'), FALSE) THEN 'tag' ELSE 'fraction' END AS source
FROM (SELECT *, """ + _HASH.format("'42:' || imageGcsUri") + """ AS u FROM mask_manifest)"""


def import_class_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image items of the class manifest with the dataset label ``dataset=flowers`` attached."""
    return mf.import_class_manifest(_class_manifest(spark, tables_dir), {"dataset": "flowers"})


IMPORT_CLASS_MANIFEST_SQL = """
SELECT manifest_file, line_no, imageGcsUri AS uri, classificationAnnotations[1].displayName AS label,
       dataItemResourceLabels['ml_use'] AS ml_use,
       map_concat(coalesce(dataItemResourceLabels, MAP {}::MAP(VARCHAR, VARCHAR)), MAP {'dataset': 'flowers'}) AS labels
FROM class_manifest WHERE imageGcsUri IS NOT NULL"""


def import_box_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One item per image with its sorted valid boxes and the count of rejected lines."""
    items, quarantine = mf.import_box_manifest(table(spark, tables_dir, "box_manifest"))
    write_rejected(quarantine, "import_box_manifest")
    return items


IMPORT_BOX_MANIFEST_SQL = """
WITH c AS (
  SELECT *, CASE WHEN label IS NULL OR x_min IS NULL OR y_min IS NULL OR x_max IS NULL OR y_max IS NULL THEN 'n'
                 WHEN NOT (x_min BETWEEN 0 AND 1 AND y_min BETWEEN 0 AND 1 AND x_max BETWEEN 0 AND 1
                           AND y_max BETWEEN 0 AND 1) THEN 'o'
                 WHEN x_min > x_max OR y_min > y_max THEN 's' END AS reason
  FROM box_manifest),
g AS (
  SELECT uri, upper(trim(first(split ORDER BY manifest_file, line_no))) AS sp,
         coalesce(list_sort(list({'label': label, 'x_min': x_min, 'y_min': y_min, 'x_max': x_max, 'y_max': y_max})
                            FILTER (WHERE reason IS NULL)), []) AS boxes,
         CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) AS INTEGER) AS n_rejected
  FROM c GROUP BY uri)
SELECT uri, CASE WHEN sp = '' THEN NULL ELSE sp END AS split, boxes, n_rejected FROM g"""


def import_mask_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmentation items with 8-bit legends, from either annotation spelling."""
    return mf.import_mask_manifest(table(spark, tables_dir, "mask_manifest"))


IMPORT_MASK_MANIFEST_SQL = """
SELECT manifest_file, line_no, imageGcsUri AS image_uri, a.categoryMaskGcsUri AS mask_uri,
       dataItemResourceLabels['ml_use'] AS split,
       list_transform(a.annotationSpecColors, lambda e: {'name': e.displayName,
                      'red': CAST(floor(e.color.red * 255) AS INTEGER),
                      'green': CAST(floor(e.color.green * 255) AS INTEGER),
                      'blue': CAST(floor(e.color.blue * 255) AS INTEGER)}) AS legend
FROM (SELECT *, coalesce(maskAnnotation, segmentationAnnotation) AS a FROM mask_manifest)"""


def load_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes or text behind every manifest line's URI."""
    out, missing = mf.load_content(_class_manifest(spark, tables_dir), table(spark, tables_dir, "image_files"),
                                   table(spark, tables_dir, "text_files"))
    write_rejected(missing, "load_content")
    return out


LOAD_CONTENT_SQL = """
SELECT c.manifest_file, c.line_no, coalesce(c.imageGcsUri, c.textContent) AS uri,
       CASE WHEN c.imageGcsUri IS NOT NULL THEN i.path IS NOT NULL ELSE t.path IS NOT NULL END AS found,
       CASE WHEN c.imageGcsUri IS NOT NULL THEN i.content END AS content,
       CASE WHEN c.imageGcsUri IS NULL THEN t.content END AS text
FROM class_manifest c
LEFT JOIN image_files i ON i.path = c.imageGcsUri
LEFT JOIN text_files t ON c.imageGcsUri IS NULL AND t.path = c.textContent"""


def assemble_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled flower lines paired with their image files."""
    examples, orphans, unlabelled = feat.assemble_examples(
        _class_manifest(spark, tables_dir), table(spark, tables_dir, "image_files"))
    write_rejected(orphans, "assemble_examples/lines_without_file")
    write_rejected(unlabelled, "assemble_examples/files_without_line")
    return examples


ASSEMBLE_EXAMPLES_SQL = f"""
SELECT c.manifest_file, c.line_no, c.imageGcsUri AS uri,
       CAST(list_position({_FLOWERS}, c.classificationAnnotations[1].displayName) - 1 AS INTEGER) AS label_index,
       i.length AS n_bytes
FROM class_manifest c JOIN image_files i ON i.path = c.imageGcsUri
WHERE list_position({_FLOWERS}, c.classificationAnnotations[1].displayName) IS NOT NULL"""


def write_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write segmentation items as JSON lines and read the lines back."""
    src = table(spark, tables_dir, "mask_manifest")
    lines = src.select("imageGcsUri", mf.mask_annotation().alias("segmentationAnnotation"), "dataItemResourceLabels")
    path = mf.write_manifest(lines, fresh_dir(spark, "manifest"))
    back = spark.read.schema(mf.MASK_LINE_SCHEMA).option("mode", "FAILFAST").json(path)
    ann = back["segmentationAnnotation"]
    return back.select("imageGcsUri", ann.getField("categoryMaskGcsUri").alias("mask_uri"),
                       F.transform(ann.getField("annotationSpecColors"), lambda e: e.getField("displayName"))
                       .alias("legend_names"),
                       F.col("dataItemResourceLabels").getItem("ml_use").alias("ml_use"))


WRITE_MANIFEST_SQL = """
SELECT imageGcsUri, a.categoryMaskGcsUri AS mask_uri,
       list_transform(a.annotationSpecColors, lambda e: e.displayName) AS legend_names,
       dataItemResourceLabels['ml_use'] AS ml_use
FROM (SELECT *, coalesce(maskAnnotation, segmentationAnnotation) AS a FROM mask_manifest)"""


def mask_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class ids of the legend names seen on training lines; background is 0."""
    from tessera.operators.images import mask_vocabulary as vocab
    return vocab(table(spark, tables_dir, "mask_manifest"))


MASK_VOCABULARY_SQL = """
WITH n AS (SELECT DISTINCT unnest(list_transform(coalesce(maskAnnotation, segmentationAnnotation).annotationSpecColors,
                                  lambda e: e.displayName)) AS class_name
           FROM mask_manifest WHERE dataItemResourceLabels['ml_use'] = 'training')
SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) AS INTEGER) AS class_id FROM n
WHERE class_name IS NOT NULL
UNION ALL SELECT 'background', 0"""


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (item kind, split tag, first label) of the class manifest, with each
    label's share of its kind and split: a check that splits keep class shares."""
    from pyspark.sql import Window
    lines = _class_manifest(spark, tables_dir).select(
        F.when(F.col("imageGcsUri").isNotNull(), F.lit("image")).otherwise(F.lit("text")).alias("kind"),
        F.coalesce(F.col("dataItemResourceLabels").getItem("ml_use"), F.lit("untagged")).alias("split"),
        feat.first_annotation().alias("label"))
    counts = lines.groupBy("kind", "split", "label").agg(F.count(F.lit(1)).alias("n_lines"))
    # The window sees one row per label of a split: a bounded class list.
    total = F.sum("n_lines").over(Window.partitionBy("kind", "split"))
    return counts.select("kind", "split", "label", "n_lines", (F.col("n_lines") / total).alias("share"))


LABEL_BALANCE_SQL = """
WITH l AS (SELECT CASE WHEN imageGcsUri IS NOT NULL THEN 'image' ELSE 'text' END AS kind,
                  coalesce(dataItemResourceLabels['ml_use'], 'untagged') AS split,
                  classificationAnnotations[1].displayName AS label FROM class_manifest),
c AS (SELECT kind, split, label, COUNT(*) AS n_lines FROM l GROUP BY 1, 2, 3)
SELECT kind, split, label, CAST(n_lines AS BIGINT) AS n_lines,
       n_lines / SUM(n_lines) OVER (PARTITION BY kind, split) AS share FROM c"""


def box_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per box label: lines, valid boxes, images with a valid box, and mean valid box area."""
    lines = table(spark, tables_dir, "box_manifest").withColumn("reason", mf.box_line_reason())
    valid = F.col("reason").isNull()
    area = (F.col("x_max") - F.col("x_min")) * (F.col("y_max") - F.col("y_min"))
    return lines.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_boxes"),
        F.count_distinct(F.when(valid, F.col("uri"))).alias("n_images"),
        F.avg(F.when(valid, area)).alias("mean_area"))


BOX_LABEL_SUMMARY_SQL = """
WITH c AS (
  SELECT *, (label IS NOT NULL AND x_min IS NOT NULL AND y_min IS NOT NULL AND x_max IS NOT NULL AND y_max IS NOT NULL
             AND x_min BETWEEN 0 AND 1 AND y_min BETWEEN 0 AND 1 AND x_max BETWEEN 0 AND 1 AND y_max BETWEEN 0 AND 1
             AND x_min <= x_max AND y_min <= y_max) AS valid
  FROM box_manifest)
SELECT label, CAST(COUNT(*) AS BIGINT) AS n_lines, CAST(COUNT(*) FILTER (WHERE valid) AS BIGINT) AS n_boxes,
       CAST(COUNT(DISTINCT uri) FILTER (WHERE valid) AS BIGINT) AS n_images,
       AVG((x_max - x_min) * (y_max - y_min)) FILTER (WHERE valid) AS mean_area
FROM c GROUP BY label"""
