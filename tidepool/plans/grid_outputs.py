"""The detector's stored raw answers: boxes, candidates and final objects.

One row is the answer of one grid cell and anchor in one inference view.
Images were shown on the padded canvas of :func:`images.canvas_layout`; view 1
was mirrored and scaled, view 2 only scaled.  An answer whose values were lost
names no box and gives no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.labels import CLASS_NAMES
from tidepool.operators import outputs
from tidepool.operators.boxes import greedy_suppress
from tidepool.operators.ordering import top_k_per_group
from tidepool.plans.images import DEFAULT_ANCHORS, canvas_layout
from tidepool.sources.tables import read_table

STRIDES = [8, 16, 32]
# view: scale, mirrored left to right
VIEWS = {0: (1.0, False), 1: (0.83, True), 2: (0.67, False)}
MAX_OBJECTS = 300


def anchor_table(spark: SparkSession) -> DataFrame:
    """The nine default anchors, three for each stride."""
    rows = [(STRIDES[i // 3], i % 3, float(w), float(h)) for i, (w, h) in enumerate(DEFAULT_ANCHORS)]
    return spark.createDataFrame(rows, "stride int, anchor int, aw double, ah double")


def view_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(v, s, m) for v, (s, m) in VIEWS.items()], "view int, scale double, flip boolean")


def decode_grid_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Every raw answer as a box in the pixels of its own view, with objectness and class scores."""
    return outputs.decode_grid_outputs(read_table(spark, root, "grid_outputs"), anchor_table(spark))


def detection_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of all views: one row per box and class that passes the low default threshold."""
    return outputs.detection_candidates(decode_grid_outputs(spark, root), conf=0.001)


def merge_augmented_views(spark: SparkSession, root: str) -> DataFrame:
    """The boxes of all views on the common padded canvas."""
    layout = canvas_layout(read_table(spark, root, "images"))
    widths = layout.select("image_id", (F.col("new_w") + F.col("pad_left") + F.col("pad_right")).alias("canvas_w"))
    return outputs.merge_augmented_views(decode_grid_outputs(spark, root).join(widths, "image_id"), view_table(spark))


def ensemble_mean(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise mean of the detector versions' raw answers for the same cell, anchor and view."""
    keys = ["image_id", "view", "stride", "anchor", "cell_x", "cell_y"]
    return outputs.ensemble_mean(read_table(spark, root, "grid_outputs"), keys, "logits")


def _corners(boxes: DataFrame) -> DataFrame:
    half_w, half_h = F.col("w") / 2, F.col("h") / 2
    return boxes.withColumns({"x1": F.col("cx") - half_w, "y1": F.col("cy") - half_h,
                              "x2": F.col("cx") + half_w, "y2": F.col("cy") + half_h})


def to_original_pixels(boxes: DataFrame, images: DataFrame) -> DataFrame:
    """Canvas corners x1, y1, x2, y2 moved back to the original image and clipped to it."""
    layout = canvas_layout(images).select("image_id", "r", "pad_left", "pad_top", "width", "height")

    def restored(c: str, pad: str, side: str):
        return F.least(F.greatest((F.col(c) - F.col(pad)) / F.col("r"), F.lit(0.0)), F.col(side).cast("double"))

    return boxes.join(layout, "image_id").withColumns({
        "x1": restored("x1", "pad_left", "width"), "y1": restored("y1", "pad_top", "height"),
        "x2": restored("x2", "pad_left", "width"), "y2": restored("y2", "pad_top", "height"),
    }).select(*boxes.columns)


def restore_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Every detector box, all views, in pixels of its original image."""
    boxes = _corners(merge_augmented_views(spark, root)).select("output_id", "image_id", "model", "x1", "y1", "x2", "y2")
    return to_original_pixels(boxes, read_table(spark, root, "images"))


def detect_objects(spark: SparkSession, root: str, conf: float = 0.6, iou: float = 0.5) -> DataFrame:
    """Final objects per model and image: confident candidates, overlaps of any class suppressed.

    Candidates are numbered in the order that settles equal confidence: by
    answer, then by class.
    """
    classes = len(CLASS_NAMES)
    found = outputs.detection_candidates(merge_augmented_views(spark, root), conf)
    found = found.withColumn("candidate", F.col("output_id") * classes + F.col("cls"))
    group = ["model", "image_id"]
    kept = found.join(greedy_suppress(found, group, iou, "candidate"), "candidate", "left_semi")
    top = top_k_per_group(kept, group, [F.col("conf").desc(), F.col("candidate").asc()], MAX_OBJECTS)
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    px = to_original_pixels(top, read_table(spark, root, "images"))
    return px.select("output_id", "cls", "image_id", "model", F.element_at(names, F.col("cls") + 1).alias("name"), "conf",
                     *[F.bround(c, 0).cast("int").alias(c) for c in ("x1", "y1", "x2", "y2")])
