"""Post-processing of stored model outputs, as whole-table column expressions.

Grid decoding, candidate filtering, undoing augmented views, element-wise
ensemble means and logits to probabilities — no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(c: Column) -> Column:
    return 1 / (1 + F.exp(-c))


def decode_grid_outputs(raw: DataFrame, anchors: DataFrame) -> DataFrame:
    """Raw grid outputs to boxes and scores; rows whose values are null give no box.

    ``raw``: stride, anchor, cell_x, cell_y, logits (array: x, y, w, h, objectness, classes...) and any other columns.
    ``anchors``: stride, anchor, aw, ah (pixels) — a few rows, broadcast.
    Centre = (2σ − 0.5 + cell) × stride, size = (2σ)² × anchor, scores σ.
    """
    j = raw.where(F.col("logits").isNotNull()).join(F.broadcast(anchors), ["stride", "anchor"])
    t = F.col("logits")
    sx, sy, sw, sh = (sigmoid(t[i]) for i in range(4))
    return j.select(*[c for c in raw.columns if c != "logits"],
                    ((sx * 2 - 0.5 + F.col("cell_x")) * F.col("stride")).alias("cx"),
                    ((sy * 2 - 0.5 + F.col("cell_y")) * F.col("stride")).alias("cy"),
                    (F.pow(sw * 2, 2) * F.col("aw")).alias("w"), (F.pow(sh * 2, 2) * F.col("ah")).alias("h"),
                    sigmoid(t[4]).alias("obj"),
                    F.transform(F.slice(t, 6, F.size(t) - 5), lambda v: sigmoid(v)).alias("class_scores"))


def detection_candidates(decoded: DataFrame, conf: float = 0.001, classes: Sequence[int] | None = None) -> DataFrame:
    """Candidates with objectness > conf, one row for every class whose obj × score > conf (corner form)."""
    keep = decoded.where(F.col("obj") > conf)
    rows = keep.select("*", F.posexplode("class_scores").alias("cls", "score"))
    rows = rows.withColumn("conf", F.col("obj") * F.col("score")).where(F.col("conf") > conf)
    if classes is not None:
        rows = rows.where(F.col("cls").isin(*classes))
    used = ("cx", "cy", "w", "h", "obj", "class_scores")
    return rows.select(*[c for c in decoded.columns if c not in used], "cls", "conf",
                       (F.col("cx") - F.col("w") / 2).alias("x1"), (F.col("cy") - F.col("h") / 2).alias("y1"),
                       (F.col("cx") + F.col("w") / 2).alias("x2"), (F.col("cy") + F.col("h") / 2).alias("y2"))


def merge_augmented_views(boxes: DataFrame, views: DataFrame) -> DataFrame:
    """Undo each view's scale, then its left-right flip, so that the boxes of all views share one canvas.

    ``boxes``: view, canvas_w (width of the unscaled canvas), cx, cy, w, h (view pixels) and any other columns.
    ``views``: view, scale, flip (boolean) — a handful of rows, broadcast.
    """
    j = boxes.join(F.broadcast(views), "view")
    cx = F.col("cx") / F.col("scale")
    merged = {"cx": F.when(F.col("flip"), F.col("canvas_w") - cx).otherwise(cx),
              **{c: F.col(c) / F.col("scale") for c in ("cy", "w", "h")}}
    return j.withColumns(merged).select(*[c for c in boxes.columns if c != "canvas_w"])


def ensemble_mean(outputs: DataFrame, keys: Sequence[str], values: str = "output") -> DataFrame:
    """Element-wise mean over models of array outputs with the same ``keys``.

    Exploded to (keys, position) so the mean is a plain grouped average with
    partial aggregation, then re-assembled in position order.
    """
    keys = list(keys)
    long = outputs.select(*keys, F.posexplode(values).alias("pos", "v"))
    mean = long.groupBy(*keys, "pos").agg(F.avg("v").alias("v"), F.count("v").alias("models"))
    return mean.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("_l"),
                                   F.max("models").alias("models")) \
               .select(*keys, F.transform("_l", lambda e: e["v"]).alias(values), "models")


def logits_to_predictions(df: DataFrame, logits: str = "logits", positive: int = 1) -> DataFrame:
    """Softmax probabilities (max-shifted for stability), the positive-class probability and first arg-max."""
    m = F.array_max(logits)
    ex = F.transform(logits, lambda v: F.exp(v - m))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, v: acc + v)
    probs = F.transform(ex, lambda v: v / total)
    out = df.withColumn("probs", probs)
    return out.withColumn("positive_prob", F.try_element_at("probs", F.lit(positive + 1))) \
              .withColumn("predicted", (F.array_position(logits, m) - 1).cast("int"))
