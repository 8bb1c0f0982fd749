"""Box-label text: one ``class cx cy w h`` line per box, normalised coordinates.

Lines are split at newlines and numbered from 1; blank lines are skipped;
fields are separated by any run of blanks or tabs.  A line is valid when it
has exactly five numeric fields (exponent notation allowed), none negative,
a whole class below ``n_classes`` and cx, cy, w, h at most 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Box classes of the catch images, by class index.
CLASS_NAMES = ["Crab", "Lobster", "Shrimp"]
N_CLASSES = 3


def stripped(c: str | Column) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(x, r"^\s+|\s+$", "")


def label_lines(images: DataFrame, n_classes: int = N_CLASSES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-blank label line: image_id, line_no, fields, cls, cx, cy, w, h, valid.

    Also carries ``norm``, the five numbers as a canonical string, for
    duplicate detection.
    """
    lines = images.where(F.col("label_text").isNotNull()).select(
        "image_id", *keep, F.posexplode(F.split(F.col("label_text"), "\n")).alias("pos", "raw"))
    lines = lines.select("image_id", *keep, (F.col("pos") + 1).alias("line_no"), stripped("raw").alias("line")) \
                 .where(F.col("line") != "")
    parts = F.split(F.col("line"), r"[ \t]+")
    nums = F.transform(parts, lambda x: x.try_cast("double"))
    parsed = lines.select("image_id", *keep, "line_no", F.size(parts).alias("fields"), nums.alias("nums"))
    v = [F.try_element_at(F.col("nums"), F.lit(i + 1)) for i in range(5)]
    whole = v[0] == F.floor(v[0])
    out = parsed.select(
        "image_id", *keep, "line_no", "fields",
        F.when(whole, v[0].try_cast("int")).alias("cls"),
        v[1].alias("cx"), v[2].alias("cy"), v[3].alias("w"), v[4].alias("h"),
        (F.col("fields") == 5).alias("five"),
        F.size(F.filter(F.col("nums"), lambda x: x.isNull())).alias("_unreadable"),
        F.exists(F.col("nums"), lambda x: x < 0).alias("negative"),
        F.exists(F.slice(F.col("nums"), 2, 4), lambda x: x > 1).alias("over_1"),
        (v[0] >= n_classes).alias("bad_class"),
        whole.alias("_whole"),
    )
    valid = (F.col("five") & (F.col("_unreadable") == 0) & ~F.col("negative") & ~F.col("over_1")
             & F.coalesce(F.col("_whole"), F.lit(False)) & ~F.coalesce(F.col("bad_class"), F.lit(False)))
    return out.withColumn("valid", valid) \
              .withColumn("norm", F.concat_ws(" ", F.col("cls").cast("string"), *[F.col(c).cast("string")
                                                                                 for c in ("cx", "cy", "w", "h")])) \
              .drop("_unreadable", "_whole")


def valid_boxes(images: DataFrame, readable_only: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid label lines (repeats kept), optionally only of readable images, with image sizes."""
    imgs = images
    if readable_only:
        imgs = imgs.where((F.col("width") >= 1) & (F.col("height") >= 1))
    cols = tuple(dict.fromkeys(("width", "height") + tuple(keep)))
    lines = label_lines(imgs, keep=cols).where("valid")
    return lines.select("image_id", *cols, "line_no", "cls", "cx", "cy", "w", "h")


def truth_boxes_px(images: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid boxes of readable images in pixel corners x1, y1, x2, y2."""
    b = valid_boxes(images, True, keep)
    return b.select("image_id", *keep, "line_no", "cls",
                    ((F.col("cx") - F.col("w") / 2) * F.col("width")).alias("x1"),
                    ((F.col("cy") - F.col("h") / 2) * F.col("height")).alias("y1"),
                    ((F.col("cx") + F.col("w") / 2) * F.col("width")).alias("x2"),
                    ((F.col("cy") + F.col("h") / 2) * F.col("height")).alias("y2"))
