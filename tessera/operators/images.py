"""Image, mask and raster jobs, one image per row.

Encoded files are decoded inside Arrow-batched tasks (``functions.png``);
pixels then travel as ``binary`` (8-bit, row-major HWC) or ``array<float>``.
Raster planes already arrive as float arrays and are handled with Spark
array expressions.  Per-pixel counting (confusion matrices, colour counts) is
done per image in the task and summed with Spark aggregates, so no pixel is
ever a row in a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tessera.functions import png
from tessera.functions.arrow import map_rows
from tessera.functions.binary import bytes_from_ints
from tessera.functions.hashing import seeded_unit
from tessera.operators.splits import attach_row
from tessera.sources.manifests import channel_byte, mask_annotation

RASTER_CLASSES = 14


# ---------------------------------------------------------------- decoding

def decode_images(files: DataFrame, path_col: str = "path", content_col: str = "content",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Decode encoded files to 8-bit RGB.

    Output: ``keep`` columns, ``path, height, width, channels, pixels`` and
    ``decoded``; rows that fail to decode have ``decoded = false`` and null
    pixels (see ``split_decoded``).
    """
    keep = list(keep)
    base = StructType([f for f in files.schema.fields if f.name in keep])
    schema = StructType(base.fields + StructType.fromDDL(
        "path string, height int, width int, channels int, pixels binary, decoded boolean").fields)

    def decode(row):
        arr = png.decode_rgb(row[content_col])
        out = {k: row[k] for k in keep}
        out["path"] = row[path_col]
        if arr is None:
            out.update(height=None, width=None, channels=None, pixels=None, decoded=False)
        else:
            out.update(height=int(arr.shape[0]), width=int(arr.shape[1]), channels=3,
                       pixels=arr.tobytes(), decoded=True)
        yield out

    return map_rows(files, decode, schema, list(dict.fromkeys([*keep, path_col, content_col])))


def decodable(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``path, decoded``: whether each file decodes, without returning its pixels."""
    def check(row):
        yield {"path": row[path_col], "decoded": png.decode_rgb(row[content_col]) is not None}

    return map_rows(files, check, "path string, decoded boolean", [path_col, content_col], rows_per_batch=4096)


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(images, rejected)`` from ``decode_images`` output."""
    return decoded.where(F.col("decoded")).drop("decoded"), decoded.where(~F.col("decoded")).select("path")


def _image(row, prefix: str = "") -> np.ndarray:
    return np.frombuffer(row[prefix + "pixels"], dtype=np.uint8).reshape(
        row[prefix + "height"], row[prefix + "width"], 3)


# ---------------------------------------------------------------- resizing and scaling

def _bilinear_axis(n: int, out: int):
    s = np.clip((np.arange(out) + 0.5) * n / out - 0.5, 0, n - 1)
    a = np.floor(s).astype(np.int64)
    b = np.minimum(a + 1, n - 1)
    return a, b, s - a


def bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize without antialiasing (half-pixel centres, clamped), rows then columns."""
    v = img.astype(np.float64)
    ay, by, ty = _bilinear_axis(v.shape[0], out_h)
    rows = v[ay] + ty[:, None, None] * (v[by] - v[ay])
    ax, bx, tx = _bilinear_axis(v.shape[1], out_w)
    return rows[:, ax] + tx[None, :, None] * (rows[:, bx] - rows[:, ax])


def nearest_index(n: int, out: int) -> np.ndarray:
    """Source index ``floor((i + 0.5) * n / out)`` in exact integer arithmetic."""
    i = np.arange(out)
    return np.minimum(((2 * i + 1) * n) // (2 * out), n - 1)


def per_image(df: DataFrame, fn, schema: StructType, keep: Sequence[str], encoded: bool = False,
              content_col: str = "content", rows_per_batch: int | None = None) -> DataFrame:
    """Run ``fn(row, image) -> iterable of output dicts`` once per image.

    ``df`` holds decoded images (``height, width, pixels``) or, with
    ``encoded=True``, encoded files (``content_col``); then decoding and ``fn``
    run in the same Python pass, so pixels cross from Python to the JVM once,
    and files that do not decode are skipped.
    """
    keep = list(keep)
    if encoded:
        def run(row):
            img = png.decode_rgb(row[content_col])
            if img is not None:
                yield from fn(row, img)
        cols = [*keep, content_col]
    else:
        def run(row):
            yield from fn(row, _image(row))
        cols = [*keep, "height", "width", "pixels"]
    kwargs = {"rows_per_batch": rows_per_batch} if rows_per_batch else {}
    return map_rows(df, run, schema, cols, **kwargs)


def output_schema(df: DataFrame, keep: Sequence[str], ddl: str) -> StructType:
    return StructType([df.schema[k] for k in keep] + StructType.fromDDL(ddl).fields)


def resize_images(images: DataFrame, height: int = 32, width: int = 32, keep: Sequence[str] = ("path",),
                  encoded: bool = False) -> DataFrame:
    """Bilinear resize to float pixels (HWC, not rounded)."""
    keep = list(keep)

    def resize(row, img):
        out = bilinear(img, height, width).astype(np.float32)
        yield {**{k: row[k] for k in keep}, "pixels": out.reshape(-1).tolist()}

    return per_image(images, resize, output_schema(images, keep, "pixels array<float>"), keep, encoded)


def resize_masks(masks: DataFrame, height: int = 128, width: int = 128, keep: Sequence[str] = ("path",),
                 encoded: bool = False) -> DataFrame:
    """Nearest-neighbour resize of masks, so no new colours or classes appear."""
    keep = list(keep)

    def resize(row, img):
        out = img[nearest_index(img.shape[0], height)][:, nearest_index(img.shape[1], width)]
        yield {**{k: row[k] for k in keep}, "height": height, "width": width,
               "pixels": np.ascontiguousarray(out).tobytes()}

    return per_image(masks, resize, output_schema(masks, keep, "height int, width int, pixels binary"), keep, encoded)


def scale_pixels(images: DataFrame, keep: Sequence[str] = ("path",), encoded: bool = False) -> DataFrame:
    """8-bit pixels divided by 255 as floats, same order; height and width kept."""
    keep = list(keep)

    def scale(row, img):
        v = img.reshape(-1).astype(np.float64) / 255.0
        yield {**{k: row[k] for k in keep}, "height": int(img.shape[0]), "width": int(img.shape[1]),
               "pixels": v.astype(np.float32).tolist()}

    return per_image(images, scale, output_schema(images, keep, "height int, width int, pixels array<float>"), keep,
                     encoded)


def to_feature_array(images: DataFrame, height: int, width: int, keep: Sequence[str],
                     encoded: bool = False) -> DataFrame:
    """Resize to ``height x width`` and scale to [0, 1]: the model input of an image."""
    keep = list(keep)

    def prep(row, img):
        out = bilinear(img, height, width).astype(np.float32).astype(np.float64) / 255.0
        yield {**{k: row[k] for k in keep}, "features": out.reshape(-1).tolist()}

    return per_image(images, prep, output_schema(images, keep, "features array<double>"), keep, encoded)


# ---------------------------------------------------------------- augmentation

def flip_coin(key: Column, seed="42", epoch=0) -> Column:
    """Seeded left-right flip decision for an item and epoch."""
    return seeded_unit(seed, str(epoch), key) < F.lit(0.5)


def flip_left_right(pixels: bytes, height: int, width: int) -> bytes:
    """Map pixel (y, x) to (y, W-1-x)."""
    arr = np.frombuffer(pixels, dtype=np.uint8).reshape(height, width, -1)
    return np.ascontiguousarray(arr[:, ::-1]).tobytes()


def paired_flip(pairs: DataFrame, seed="42", epoch=0, key_col: str = "image_uri") -> DataFrame:
    """Flip image and mask together when the item's seeded coin says so.

    Input columns: ``key_col`` and the encoded files ``image_content`` and ``mask_content``.  Both are
    decoded and flipped in one pass; pairs with a file that does not decode are left out.
    """
    coined = pairs.withColumn("flipped", flip_coin(F.col(key_col), seed, epoch))
    schema = StructType.fromDDL(f"{key_col} string, flipped boolean, image binary, mask binary")

    def flip(row):
        images = [png.decode_rgb(row[c]) for c in ("image_content", "mask_content")]
        if all(i is not None for i in images):
            image, mask = (flip_left_right(i, *i.shape[:2]) if row["flipped"] else i.tobytes() for i in images)
            yield {key_col: row[key_col], "flipped": row["flipped"], "image": image, "mask": mask}

    return map_rows(coined, flip, schema, [key_col, "flipped", "image_content", "mask_content"])


# ---------------------------------------------------------------- raster patches

def explode_annotators(patches: DataFrame) -> DataFrame:
    """Interleave R, G, B planes into HWC floats and emit one example per label plane."""
    zipped = F.arrays_zip("R", "G", "B")
    image = F.flatten(F.transform(zipped, lambda z: F.array(z["R"], z["G"], z["B"])))
    out = patches.select("shard", "record_index", "height", "width", image.alias("image"),
                         F.posexplode(F.array("label_1", "label_2")).alias("_a", "_plane"))
    return out.select("shard", "record_index", "height", "width", (F.col("_a") + 1).cast("int").alias("annotator"),
                      "image", F.transform("_plane", lambda v: v.try_cast("int")).alias("mask"))


def stretch_to_uint8(patches: DataFrame) -> DataFrame:
    """Min-max stretch of the R, G, B planes to 0-255 (truncated), HWC bytes; flat images become 0."""
    allv = F.concat("R", "G", "B")
    lo, hi = F.array_min(allv).cast("double"), F.array_max(allv).cast("double")
    zipped = F.arrays_zip("R", "G", "B")
    flat = F.flatten(F.transform(zipped, lambda z: F.array(z["R"], z["G"], z["B"])))
    scaled = F.transform(flat, lambda v: F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.floor(F.lit(255.0) * (v.cast("double") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).cast("int")))
    return (patches.withColumn("_lo", lo).withColumn("_hi", hi)
            .select("shard", "record_index", "height", "width", bytes_from_ints(scaled).alias("pixels")))


def palette_color(k: Column) -> Column:
    """Colour of raster class ``k`` as [r, g, b]; classes outside 0-13 are black."""
    known = k.between(0, RASTER_CLASSES - 1)
    return F.when(known, F.array((k * 37) % 256, (k * 91) % 256, (k * 53) % 256)).otherwise(
        F.array(F.lit(0), F.lit(0), F.lit(0)))


def classes_to_colors(examples: DataFrame, mask_col: str = "mask") -> DataFrame:
    """Render an integer class mask as RGB bytes through the raster palette."""
    rgb = F.flatten(F.transform(F.col(mask_col), lambda k: palette_color(F.coalesce(k, F.lit(-1)))))
    return examples.withColumn("pixels", bytes_from_ints(rgb))


def example_name(shard: Column, record_index: Column, annotator: Column) -> Column:
    """``<shard file without folder and .tfrecord.gz>-<record>-<annotator>``."""
    base = F.regexp_replace(F.element_at(F.split(shard, "/"), -1), r"\.tfrecord\.gz$", "")
    return F.concat_ws("-", base, record_index.cast("string"), annotator.cast("string"))


def present_classes(mask_col: str = "mask") -> Column:
    """Sorted distinct classes 1-13 in a mask (background 0 omitted)."""
    return F.array_sort(F.array_distinct(F.filter(F.col(mask_col), lambda k: k.between(1, RASTER_CLASSES - 1))))


def build_mask_annotations(examples: DataFrame, out_prefix: str) -> DataFrame:
    """Manifest record per example: name, image and mask URIs, split tag, legend of present classes."""
    name = example_name(F.col("shard"), F.col("record_index"), F.col("annotator"))
    legend = F.transform(present_classes(), lambda k: F.struct(
        F.concat(F.lit("class_"), k.cast("string")).alias("displayName"),
        F.struct(((k * 37) % 256 / 255.0).alias("red"), ((k * 91) % 256 / 255.0).alias("green"),
                 ((k * 53) % 256 / 255.0).alias("blue")).alias("color")))
    prefix = out_prefix.rstrip("/")
    return examples.select(
        name.alias("name"),
        F.concat(F.lit(prefix + "/"), name, F.lit(".png")).alias("image_uri"),
        F.concat(F.lit(prefix + "/"), name, F.lit("_mask.png")).alias("mask_uri"),
        F.create_map(F.lit("ml_use"), F.col("split")).alias("labels"),
        legend.alias("legend"))


def duplicate_masks(examples: DataFrame, mode: str = "report", mask_col: str = "mask") -> DataFrame:
    """Find examples whose masks are identical (md5 of one byte per pixel).

    ``report`` returns every example with ``n_same`` and ``is_first``;
    ``drop`` keeps only the first of each digest; ``error`` fails when any
    digest repeats.  Digests are counted with a partial aggregate and joined
    back; adaptive execution splits a hot digest on the join.
    """
    key = F.struct("shard", "record_index", "annotator")
    digested = examples.select("shard", "record_index", "annotator",
                               F.md5(bytes_from_ints(F.col(mask_col))).alias("digest"))
    per = digested.groupBy("digest").agg(F.count(F.lit(1)).alias("n_same"), F.min(key).alias("_first"))
    out = digested.join(per, "digest").select(
        "shard", "record_index", "annotator", "digest", "n_same", (key == F.col("_first")).alias("is_first"))
    if mode == "drop":
        return out.where(F.col("is_first"))
    if mode == "error":
        if not out.where(F.col("n_same") > 1).isEmpty():
            raise ValueError("examples with identical masks found")
        return out
    if mode != "report":
        raise ValueError(f"unknown mode {mode!r}")
    return out


RASTER_CLASS_NAMES = ["nodata", "water", "opaqueclouds", "treesandshrubs", "builtsurface", "bridgesanddams", "grass",
                      "plantgroundmix", "crops", "palmplantations", "floodedvegetation", "baregroundandsand", "snowandice", "unknown"]


def annotator_agreement(patches: DataFrame) -> DataFrame:
    """How far ``label_1`` and ``label_2`` agree on each class: pixels, overlap and Cohen's kappa.

    Pixels where either label is no whole number from 0 to 13 are left out.  Tasks add up pixels by pair of classes, so
    at most 196 rows a task are shuffled."""
    usable = lambda v: v.between(0, RASTER_CLASSES - 1) & (v == F.floor(v))
    pairs = F.filter(F.arrays_zip("label_1", "label_2"), lambda z: usable(z["label_1"]) & usable(z["label_2"]))
    cells = (patches.select(F.explode(pairs).alias("z")).groupBy(F.col("z.label_1").cast("int").alias("a"), F.col("z.label_2").cast("int").alias("b"))
             .agg(F.count(F.lit(1)).alias("n")))
    names = patches.sparkSession.range(1).select(F.posexplode(F.lit(RASTER_CLASS_NAMES)).alias("class_id", "class_name"))
    # The whole matrix lies beside every class: it has at most 196 entries.
    matrix = cells.agg(F.collect_list(F.struct("a", "b", "n")).alias("cells"))
    total = lambda keep: F.aggregate(F.filter("cells", keep), F.lit(0).cast("bigint"), lambda s, c: s + c["n"])
    k = F.col("class_id")
    counts = attach_row(names, matrix).select(
        "class_id", "class_name", total(lambda c: c["a"] == k).alias("pixels_1"), total(lambda c: c["b"] == k).alias("pixels_2"),
        total(lambda c: (c["a"] == k) & (c["b"] == k)).alias("pixels_both"), total(lambda c: c["n"] > 0).alias("n"))
    one, two, both, n = (F.col(c) for c in ("pixels_1", "pixels_2", "pixels_both", "n"))
    chance = one / n * (two / n) + (1 - one / n) * (1 - two / n)
    kappa = ((n - one - two + 2 * both) / n - chance) / (1 - chance)
    return counts.select("class_id", "class_name", one, two, both, F.try_divide(both, one + two - both).alias("agreement"),
                         F.when((n == 0) | (one + two == 0) | (one + two == 2 * n), None).when(one * two == 0, 0.0).otherwise(kappa).alias("kappa"))


# ---------------------------------------------------------------- colour masks and legends

def mask_vocabulary(manifest: DataFrame) -> DataFrame:
    """Distinct legend names of training-tagged lines sorted by code point, ids from 1; background 0.

    The window ranks the distinct names only (a bounded class list).
    """
    names = F.transform(mask_annotation().getField("annotationSpecColors"), lambda e: e.getField("displayName"))
    training = manifest.where(F.col("dataItemResourceLabels").getItem("ml_use") == "training")
    distinct = training.select(F.explode(names).alias("class_name")).where(F.col("class_name").isNotNull()).distinct()
    ranked = distinct.select("class_name", F.row_number().over(Window.orderBy("class_name")).cast("int").alias("class_id"))
    spark = manifest.sparkSession
    background = spark.createDataFrame([("background", 0)], StructType(
        [StructField("class_name", StringType()), StructField("class_id", IntegerType())]))
    return ranked.unionByName(background)


def legend_colors() -> Column:
    """The line's legend as packed 24-bit colours, in file order."""
    return F.transform(mask_annotation().getField("annotationSpecColors"), lambda e: (
        channel_byte(e.getField("color").getField("red")) * 65536
        + channel_byte(e.getField("color").getField("green")) * 256
        + channel_byte(e.getField("color").getField("blue"))))


def legend_index(mask: np.ndarray, colors: Sequence[int]) -> np.ndarray:
    """Per pixel, 1 + the index of the last legend entry with its colour; 0 when none."""
    packed = (mask[:, :, 0].astype(np.int32) << 16) | (mask[:, :, 1].astype(np.int32) << 8) | mask[:, :, 2]
    out = np.zeros(packed.shape, dtype=np.int32)
    for i, c in enumerate(colors or []):
        if c is not None:
            out[packed == c] = i + 1
    return out


def legend_classes(mask: np.ndarray, colors: Sequence[int], classes: Sequence[int]) -> np.ndarray:
    """Class of every pixel of a colour mask: that of the last legend entry with its colour, 0 without one."""
    table = np.array([0] + [int(v or 0) for v in (classes or [])], dtype=np.uint8)
    return table[legend_index(mask, colors)]


def classes_from_legend(masks: DataFrame, keep: Sequence[str], image_col: str | None = None) -> DataFrame:
    """Class mask (one byte per pixel) of each encoded colour mask.

    Input: ``mask_content``, the legend's packed ``colors`` and their classes (``lut``).  With ``image_col``, the
    encoded photo in that column is decoded in the same pass: the mask's size is then ``mask_height,
    mask_width``, and the photo is ``height, width, pixels``.  Files that do not decode give no row.
    """
    keep = list(keep)
    ddl = ("height int, width int, classes binary" if image_col is None else
           "mask_height int, mask_width int, classes binary, height int, width int, pixels binary")
    schema = StructType([masks.schema[k] for k in keep] + StructType.fromDDL(ddl).fields)

    def convert(row):
        mask = png.decode_rgb(row["mask_content"])
        image = png.decode_rgb(row[image_col]) if image_col and mask is not None else None
        if mask is None or image_col and image is None:
            return
        classes = {"classes": legend_classes(mask, row["colors"], row["lut"]).tobytes()}
        sizes = dict(zip(("height", "width"), map(int, mask.shape)))
        if image_col:
            sizes = {"mask_height": sizes["height"], "mask_width": sizes["width"], "height": int(image.shape[0]),
                     "width": int(image.shape[1]), "pixels": image.tobytes()}
        yield {**{k: row[k] for k in keep}, **sizes, **classes}

    return map_rows(masks, convert, schema, [*keep, "mask_content", "colors", "lut", *([image_col] if image_col else [])])


def distinct_colors(masks: DataFrame, encoded: bool = False) -> DataFrame:
    """Colours used by each mask with their pixel counts."""
    schema = StructType.fromDDL("path string, red int, green int, blue int, n_pixels bigint")

    def count(row, img):
        packed = (img[:, :, 0].astype(np.int32) << 16) | (img[:, :, 1].astype(np.int32) << 8) | img[:, :, 2]
        values, counts = np.unique(packed, return_counts=True)
        for v, n in zip(values.tolist(), counts.tolist()):
            yield {"path": row["path"], "red": v >> 16, "green": (v >> 8) & 255, "blue": v & 255, "n_pixels": n}

    return per_image(masks, count, schema, ["path"], encoded, rows_per_batch=4096)


# ---------------------------------------------------------------- comparing class masks

def compare_masks(pairs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Per prediction, how many pixels have each (true, predicted) pair of classes.

    Input: the predicted ``classes`` (one byte per pixel) of a ``height`` x ``width`` photo, the encoded colour
    mask ``mask_content`` and its legend (``colors``, ``lut``).  The mask is decoded and compared in one
    pass, so no pixels leave the task.  Masks that do not decode, or to another size, give no row.  Output: ``keep``
    columns, ``n_pixels`` and ``cells(expected_index, predicted_index, n)``.
    """
    keep = list(keep)
    schema = StructType([pairs.schema[k] for k in keep] + StructType.fromDDL(
        "n_pixels bigint, cells array<struct<expected_index: int, predicted_index: int, n: bigint>>").fields)

    def count(row):
        mask = png.decode_rgb(row["mask_content"])
        if mask is None or mask.shape[:2] != (row["height"], row["width"]):
            return
        true = legend_classes(mask, row["colors"], row["lut"]).reshape(-1).astype(np.int64)
        cells = np.bincount(true << 8 | np.frombuffer(row["classes"], np.uint8), minlength=1)
        found = np.flatnonzero(cells)
        yield {**{c: row[c] for c in keep}, "n_pixels": len(true), "cells": [
            {"expected_index": i >> 8, "predicted_index": i & 255, "n": n}
            for i, n in zip(found.tolist(), cells[found].tolist())]}

    return map_rows(pairs, count, schema, [*keep, "height", "width", "classes", "mask_content", "colors", "lut"],
                    rows_per_batch=4096)


def argmax_mask(scores: Column) -> Column:
    """Per-pixel best class (lowest index on ties) of ``array<array<number>>`` scores, as bytes."""
    best = F.transform(scores, lambda s: F.array_position(s, F.array_max(s)).cast("int") - 1)
    return bytes_from_ints(best)


def encode_png(df: DataFrame, keep: Sequence[str], pixels_col: str = "pixels",
               height_col: str = "height", width_col: str = "width") -> DataFrame:
    """8-bit RGB pixel bytes -> PNG file bytes in ``content``."""
    keep = list(keep)
    schema = StructType([df.schema[k] for k in keep] + StructType.fromDDL("content binary").fields)

    def encode(row):
        arr = np.frombuffer(row[pixels_col], dtype=np.uint8).reshape(row[height_col], row[width_col], 3)
        yield {**{k: row[k] for k in keep}, "content": png.encode_rgb(arr)}

    return map_rows(df, encode, schema, [*keep, pixels_col, height_col, width_col])
