"""Training-side box jobs: anchor assignment, random geometric augmentation, mosaics and cut-out masks.

Randomness comes from seeded md5 hashes of (seed, image, draw), so every
job is reproducible and independent of partitioning; all geometry is column
arithmetic, and the only joins are on image keys or dense image positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.labels import valid_boxes
from tidepool.operators.ordering import global_position
from tidepool.plans.images import DEFAULT_ANCHORS
from tidepool.sources.tables import read_table

STRIDES = [8, 16, 32]
#: An anchor's sides may be less than so many times longer or shorter than a box's.
MOST_TIMES = 4.0


def uniform(seed: int, key: Column, draw: str) -> Column:
    """Seeded uniform number in [0, 1) for (key, draw)."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"), F.lit(f":{draw}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


# --- anchors and grid cells ---

def assign_anchor_targets(boxes: DataFrame, img_size: int = 640, anchors=DEFAULT_ANCHORS, strides=STRIDES,
                          most_times: float = MOST_TIMES) -> DataFrame:
    """The grid cells and anchors that should predict each normalised box.

    A box belongs to every anchor whose sides are less than ``most_times`` longer or shorter
    than its own, at the stride of that anchor.  There it is predicted by the cell that holds
    its centre and by the nearest cell beside it and the nearest above or below, unless the
    grid ends there.  ``tx`` and ``ty`` lead from a cell's corner to the centre, in cells.
    """
    per_stride = len(anchors) // len(strides)
    shapes = F.array(*[F.struct(F.lit(i).alias("anchor"), F.lit(strides[i // per_stride]).alias("stride"),
                                F.lit(float(w)).alias("anchor_w"), F.lit(float(h)).alias("anchor_h"))
                       for i, (w, h) in enumerate(anchors)])
    wide, high = (F.abs(F.log(F.col(side) * img_size / F.col(f"anchor_{side}"))) < math.log(most_times) for side in "wh")
    fitting = boxes.select("image_id", "line_no", "cls", "cx", "cy", "w", "h", F.inline(shapes)).where(wide & high)

    cells = F.lit(float(img_size)) / F.col("stride")
    placed = fitting.withColumns({"x": F.col("cx") * cells, "y": F.col("cy") * cells})
    nearest = {axis: F.when(F.col(axis) % 1 < 0.5, -1).otherwise(1) for axis in "xy"}
    step = lambda dx, dy: F.struct(dx.alias("dx"), dy.alias("dy"))
    steps = F.array(step(F.lit(0), F.lit(0)), step(nearest["x"], F.lit(0)), step(F.lit(0), nearest["y"]))
    gi, gj = (F.floor(axis).cast("int") + F.col(f"d{axis}") for axis in "xy")
    return placed.select("*", F.inline(steps)).where(gi.between(0, cells - 1) & gj.between(0, cells - 1)).select(
        "image_id", "line_no", "cls", "stride", "anchor", gi.alias("gi"), gj.alias("gj"), (F.col("x") - gi).alias("tx"),
        (F.col("y") - gj).alias("ty"), (F.col("w") * cells).alias("gw"), (F.col("h") * cells).alias("gh"))


def assign_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Detector targets of the training split: box, anchor, stride and grid cell (own and neighbours)."""
    imgs = read_table(spark, root, "images").where(F.col("split") == "train")
    return assign_anchor_targets(valid_boxes(imgs))


# --- random views ---

#: A box stays if its sides are longer than so many pixels, so much of its area is in view, and no side is so many times the other.
LEAST_PIXELS, LEAST_IN_VIEW, MOST_SLENDER = 2, 0.1, 20


def _product(a: list[list], b: list[list]) -> list[list]:
    """Product of two 3 x 3 matrices of columns or numbers."""
    return [[sum((a[i][k] * b[k][j] for k in range(1, 3)), a[i][0] * b[0][j]) for j in range(3)] for i in range(3)]


def random_views(images: DataFrame, seed: int = 42, degrees: float = 10.0, shift: float = 0.1, zoom: float = 0.5,
                 shear: float = 2.0, tilt: float = 0.0, mirrored: float = 0.5) -> DataFrame:
    """``images`` (image_id, width, height) with ``zoom`` and ``view``, a 3 x 3 matrix from old to new pixels.

    Each image is seen turned by up to ``degrees``, enlarged or reduced by up to the share
    ``zoom``, slanted by up to ``shear`` degrees, tilted backwards by up to ``tilt``, moved by
    up to the share ``shift`` of its sides, and as its mirror image with the chance ``mirrored``.
    """
    def draw(name: str, reach: float) -> Column:
        return (2 * uniform(seed, F.col("image_id"), name) - 1) * reach

    drawn = images.select(
        "*", F.radians(draw("turn", degrees)).alias("turn"), (1 + draw("zoom", zoom)).alias("zoom"),
        *[F.tan(F.radians(draw(f"slant {i}", shear))).alias(f"slant{i}") for i in (0, 1)],
        *[draw(f"tilt {i}", tilt).alias(f"tilt{i}") for i in (0, 1)], *[draw(f"shift {i}", shift).alias(f"shift{i}") for i in (0, 1)],
        F.when(uniform(seed, F.col("image_id"), "mirror") < mirrored, -1.0).otherwise(1.0).alias("side"))
    width, height, one, none = F.col("width").cast("double"), F.col("height").cast("double"), F.lit(1.0), F.lit(0.0)
    cos, sin = F.cos("turn") * F.col("zoom"), F.sin("turn") * F.col("zoom")
    middle_to_origin = [[one, none, -width / 2], [none, one, -height / 2], [none, none, one]]
    tilted = [[one, none, none], [none, one, none], [F.col("tilt0"), F.col("tilt1"), one]]
    turned = [[cos, sin, none], [-sin, cos, none], [none, none, one]]
    slanted = [[one, F.col("slant0"), none], [F.col("slant1"), one, none], [none, none, one]]
    moved = [[one, none, F.col("shift0") * width], [none, one, F.col("shift1") * height], [none, none, one]]
    mirrored_to_middle = [[F.col("side"), none, width / 2], [none, one, height / 2], [none, none, one]]
    view = middle_to_origin
    for part in (tilted, turned, slanted, moved, mirrored_to_middle):
        view = _product(part, view)
    return drawn.select(*images.columns, "zoom", F.array(*[F.array(*row) for row in view]).alias("view"))


def augment_boxes(boxes: DataFrame, seed: int = 42, **reach: float) -> DataFrame:
    """Labelled boxes (normalised cx, cy, w, h) as a random view of their image shows them, in pixels.

    The new box surrounds the four corners of the old one and ends at the image's edge.  It
    is left out when hardly any of it can be seen: a side of up to LEAST_PIXELS, up to the
    share LEAST_IN_VIEW of its enlarged area, or one side MOST_SLENDER times the other.
    ``reach`` is that of :func:`random_views`; its ``view`` tells how to move the pixels.
    """
    views = random_views(boxes.select("image_id", "width", "height").distinct(), seed, **reach)
    seen = boxes.drop("width", "height").join(views, "image_id")
    corners = F.array(*[F.struct(((F.col("cx") + i * F.col("w") / 2) * F.col("width")).alias("x"),
                                 ((F.col("cy") + j * F.col("h") / 2) * F.col("height")).alias("y")) for i in (-1, 1) for j in (-1, 1)])

    def along(axis: int) -> Column:
        row = lambda i, p: F.col("view")[i][0] * p.x + F.col("view")[i][1] * p.y + F.col("view")[i][2]
        return F.transform("corners", lambda p: row(axis, p) / row(2, p))

    inside = lambda x, side: F.greatest(F.lit(0.0), F.least(x, F.col(side)))
    seen = seen.withColumn("corners", corners).withColumns({"xs": along(0), "ys": along(1)}).withColumns({
        "x1": inside(F.array_min("xs"), "width"), "x2": inside(F.array_max("xs"), "width"),
        "y1": inside(F.array_min("ys"), "height"), "y2": inside(F.array_max("ys"), "height")})
    sides = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    whole = F.col("w") * F.col("width") * F.col("h") * F.col("height") * F.col("zoom") ** 2
    visible = (F.least(*sides) > LEAST_PIXELS) & (sides[0] * sides[1] > LEAST_IN_VIEW * whole) & (F.greatest(*sides) < MOST_SLENDER * F.least(*sides))
    return seen.where(visible).select("image_id", "line_no", "cls", "x1", "y1", "x2", "y2", "view")


def augment_labels(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The labels that remain visible in a random view of each image, in pixels."""
    imgs = read_table(spark, root, "images")
    return augment_boxes(valid_boxes(imgs), seed)


# --- mosaics ---

def mosaic_boxes(images: DataFrame, boxes: DataFrame, size: int = 640, seed: int = 42) -> DataFrame:
    """Each image with three seeded random partners on a 2·size canvas; labels shifted and clipped.

    Partners are found by joining a hashed draw to the images' dense
    positions, so no image is compared with every other one.
    """
    imgs = images.select("image_id", "width", "height")
    pos = global_position(imgs, [], ["image_id"], name="pos")
    n = imgs.count()
    if n == 0:
        return boxes.sparkSession.createDataFrame([], "mosaic_id bigint, slot int, image_id bigint, line_no int, "
                                                      "cls int, x1 double, y1 double, x2 double, y2 double")
    k = F.col("mosaic_id")
    slots = F.array(*[F.lit(i) for i in range(4)])
    anchor = pos.select(F.col("image_id").alias("mosaic_id"), F.explode(slots).alias("slot"))
    partner_pos = F.when(F.col("slot") == 0, F.lit(-1)).otherwise(
        F.floor(uniform(seed, F.concat(k.cast("string"), F.lit(":"), F.col("slot").cast("string")), "partner") * n) + 1)
    anchor = anchor.withColumn("ppos", partner_pos.cast("long"))
    own = anchor.where(F.col("slot") == 0).withColumn("image_id", k).drop("ppos")
    others = anchor.where(F.col("slot") > 0).join(pos.select(F.col("pos").alias("ppos"), "image_id"), "ppos").drop("ppos")
    placed = own.unionByName(others).join(imgs, "image_id")
    # The four tiles touch in one point in the middle half of the canvas, each with a corner.
    centre = [F.lit(float(size)) * (0.5 + uniform(seed, k, axis)) for axis in ("across", "down")]
    scale = F.lit(float(size)) / F.greatest("width", "height")
    tile = [F.col("width") * scale, F.col("height") * scale]
    before = [F.col("slot").isin(0, 2), F.col("slot").isin(0, 1)]
    origin = [F.when(b, c - t).otherwise(c) for b, c, t in zip(before, centre, tile)]
    shifted = placed.select("mosaic_id", "slot", "image_id", *[t.alias(f"size{i}") for i, t in enumerate(tile)],
                            *[o.alias(f"origin{i}") for i, o in enumerate(origin)])

    def corner(axis: int, middle: str, extent: str, side: int) -> Column:
        at = F.col(f"origin{axis}") + F.col(f"size{axis}") * (F.col(middle) + side * F.col(extent) / 2)
        return F.greatest(F.lit(0.0), F.least(F.lit(2.0 * size), at))

    return shifted.join(boxes.select("image_id", "line_no", "cls", "cx", "cy", "w", "h"), "image_id").select(
        "mosaic_id", "slot", "image_id", "line_no", "cls",
        corner(0, "cx", "w", -1).alias("x1"), corner(1, "cy", "h", -1).alias("y1"),
        corner(0, "cx", "w", 1).alias("x2"), corner(1, "cy", "h", 1).alias("y2"))


def mosaic_labels(spark: SparkSession, root: str, size: int = 640, seed: int = 42) -> DataFrame:
    """Four-image mosaic labels for every readable image."""
    imgs = read_table(spark, root, "images").where((F.col("width") >= 1) & (F.col("height") >= 1))
    return mosaic_boxes(imgs, valid_boxes(imgs), size, seed)


# --- cut-out masks ---

MASKS_PER_IMAGE = 12
#: Shortest and longest side of a mask, as shares of the image's.
MASK_SIDES = (0.05, 0.5)


def cutout_masks(images: DataFrame, seed: int = 42) -> DataFrame:
    """Seeded random rectangles that lie inside each image, in pixels."""
    m = images.select("image_id", "width", "height", F.explode(F.sequence(F.lit(0), F.lit(MASKS_PER_IMAGE - 1))).alias("mask"))
    key = F.concat_ws(":", F.col("image_id").cast("string"), F.col("mask").cast("string"))
    shortest, longest = MASK_SIDES

    def edges(side: str) -> tuple[Column, Column]:
        extent = F.col(side) * (shortest + (longest - shortest) * uniform(seed, key, side))
        start = (F.col(side) - extent) * uniform(seed, key, f"start of {side}")
        return start, start + extent

    (x1, x2), (y1, y2) = edges("width"), edges("height")
    return m.select("image_id", "mask", x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))


def drop_occluded_boxes(boxes_px: DataFrame, masks: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Boxes that no single mask covers by ``threshold`` of their area or more.

    An image's few masks meet its boxes in one row.
    """
    of_image = masks.groupBy("image_id").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("masks"))
    area = (F.col("x2") - F.col("x1")) * (F.col("y2") - F.col("y1"))

    def covers(mask: Column) -> Column:
        iw = F.least("x2", mask.x2) - F.greatest("x1", mask.x1)
        ih = F.least("y2", mask.y2) - F.greatest("y1", mask.y1)
        return (iw > 0) & (ih > 0) & (F.try_divide(iw * ih, area) >= threshold)

    # Each image has many masks, so they are more than the optimiser expects from the size of its table: both sides are shuffled.
    return boxes_px.join(of_image.hint("merge"), "image_id", "left") \
        .where(~F.coalesce(F.exists("masks", covers), F.lit(False))).drop("masks")


def drop_occluded(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Labels (pixels) left after removing those a random cut-out mask covers by 60% or more."""
    from tidepool.functions.labels import truth_boxes_px
    imgs = read_table(spark, root, "images").where((F.col("width") >= 1) & (F.col("height") >= 1))
    return drop_occluded_boxes(truth_boxes_px(imgs), cutout_masks(imgs, seed))
