"""Box geometry and joins between boxes of the same image.

``overlap_pairs`` finds every pair of boxes with positive overlap without
comparing all pairs of an image: each box is listed once per grid cell it
covers, pairs meet on (group, cell), and a pair is kept only in the cell that
holds the top-left corner of its intersection, so it is emitted once.  A
crowded image is spread over its cells instead of landing in one task.

``greedy_suppress`` is exact greedy non-maximum suppression.  A group's boxes
are swept from the strongest to the weakest and compared with kept ones only,
so a crowd of near copies costs one comparison each.  A task sweeps many
groups side by side, because most images hold a few boxes only.  A group too large for
one task is decided in rounds of joins instead: a box whose stronger
overlapping boxes are all decided is kept when none of them was kept, and
suppressed as soon as one was.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import cut_lineage, ship_package

#: The most boxes of a group that one task sweeps.
SWEPT_BOXES = 200_000
#: About how many boxes, of whole groups, are swept side by side.
BOXES_AT_ONCE = 50_000


def area(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.greatest(x2 - x1, F.lit(0.0)) * F.greatest(y2 - y1, F.lit(0.0))


def pair_metrics(a: str = "a_", b: str = "b_", eps: float = 0.0) -> dict[str, Column]:
    """IoU, GIoU, DIoU and CIoU of two corner boxes given by prefixed columns."""
    ax1, ay1, ax2, ay2 = (F.col(f"{a}{c}") for c in ("x1", "y1", "x2", "y2"))
    bx1, by1, bx2, by2 = (F.col(f"{b}{c}") for c in ("x1", "y1", "x2", "y2"))
    iw = F.greatest(F.least(ax2, bx2) - F.greatest(ax1, bx1), F.lit(0.0))
    ih = F.greatest(F.least(ay2, by2) - F.greatest(ay1, by1), F.lit(0.0))
    inter = iw * ih
    wa, ha, wb, hb = ax2 - ax1, ay2 - ay1, bx2 - bx1, by2 - by1
    union = wa * ha + wb * hb - inter + F.lit(eps)
    iou = F.when(union > 0, inter / union).otherwise(F.lit(0.0))
    cw = F.greatest(ax2, bx2) - F.least(ax1, bx1)
    ch = F.greatest(ay2, by2) - F.least(ay1, by1)
    c_area = cw * ch + F.lit(eps)
    # Boxes without any extent or with no shape to compare are at no distance from themselves.
    none = F.lit(0.0)
    giou = iou - F.coalesce(F.try_divide(c_area - union, c_area), none)
    c2 = cw * cw + ch * ch + F.lit(eps)
    d2 = ((bx1 + bx2 - ax1 - ax2) ** 2 + (by1 + by2 - ay1 - ay2) ** 2) / 4
    diou = iou - F.coalesce(F.try_divide(d2, c2), none)
    v = (4 / math.pi ** 2) * F.pow(F.atan2(wb, hb) - F.atan2(wa, ha), 2)
    alpha = F.coalesce(F.try_divide(v, 1 - iou + v + F.lit(eps)), none)
    ciou = diou - alpha * v
    return {"iou": iou, "giou": giou, "diou": diou, "ciou": ciou}


def _cells(df: DataFrame, cell: float) -> DataFrame:
    gx = F.sequence(F.floor(F.col("x1") / cell).cast("long"), F.floor(F.col("x2") / cell).cast("long"))
    gy = F.sequence(F.floor(F.col("y1") / cell).cast("long"), F.floor(F.col("y2") / cell).cast("long"))
    ok = (F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1"))
    return (df.where(ok).withColumn("_gx", F.explode(gx)).withColumn("_gy", F.explode(gy)))


def overlap_pairs(a: DataFrame, b: DataFrame, group: Sequence[str], a_id: str, b_id: str,
                  cell: float = 128.0) -> DataFrame:
    """Pairs of an ``a`` box and a ``b`` box of the same group with positive intersection.

    Inputs carry ``group`` columns, an id and corners x1, y1, x2, y2.  The
    output has the group, ``a_``/``b_``-prefixed ids and corners.
    """
    group = list(group)
    ca = _cells(a.select(*group, a_id, "x1", "y1", "x2", "y2"), cell)
    cb = _cells(b.select(*group, b_id, "x1", "y1", "x2", "y2"), cell)
    ca = ca.select(*group, "_gx", "_gy", *[F.col(c).alias(f"a_{c}") for c in (a_id, "x1", "y1", "x2", "y2")])
    cb = cb.select(*group, "_gx", "_gy", *[F.col(c).alias(f"b_{c}") for c in (b_id, "x1", "y1", "x2", "y2")])
    # Boxes cover many cells, so neither side is as small as its table lets the optimiser expect: both are shuffled.
    j = ca.join(cb.hint("merge"), group + ["_gx", "_gy"])
    ix1 = F.greatest("a_x1", "b_x1")
    iy1 = F.greatest("a_y1", "b_y1")
    own = (F.floor(ix1 / cell) == F.col("_gx")) & (F.floor(iy1 / cell) == F.col("_gy"))
    pos = (F.least("a_x2", "b_x2") > ix1) & (F.least("a_y2", "b_y2") > iy1)
    return j.where(own & pos).drop("_gx", "_gy")


def swept(boxes: np.ndarray, groups: np.ndarray, iou_threshold: float) -> np.ndarray:
    """Places of the boxes that no stronger kept one of their group overlaps by more than the threshold.

    ``boxes`` (x1, y1, x2, y2) are ordered by group, and from the strongest to the weakest.
    Each pass keeps the strongest box left in every group and drops what it suppresses.
    """
    kept, left = [], np.arange(len(boxes))
    while len(left):
        of = groups[left]
        strongest = np.append(True, of[1:] != of[:-1])
        kept.append(left[strongest])
        best = left[strongest][np.cumsum(strongest) - 1][~strongest]
        left = left[~strongest]
        (x1, y1, x2, y2), others = boxes[best].T, boxes[left].T
        shared = np.clip(np.minimum(x2, others[2]) - np.maximum(x1, others[0]), 0, None) \
            * np.clip(np.minimum(y2, others[3]) - np.maximum(y1, others[1]), 0, None)
        union = (x2 - x1) * (y2 - y1) + (others[2] - others[0]) * (others[3] - others[1]) - shared
        left = left[~((shared > 0) & (shared / np.where(union > 0, union, np.inf) > iou_threshold))]
    return np.concatenate(kept) if kept else left


def greedy_suppress(dets: DataFrame, group: Sequence[str], iou_threshold: float, id_col: str = "det_id", score: str = "conf") -> DataFrame:
    """Ids of the boxes greedy suppression keeps, per ``group``.

    Order is ``score`` descending, then ``id_col`` ascending.  A box is dropped
    when its IoU with an already kept box of its group exceeds the threshold;
    a dropped box suppresses nothing.  Result: (id_col) of kept boxes.
    """
    group = list(group)
    ship_package(dets.sparkSession)
    boxes = dets.select(*group, id_col, score, "x1", "y1", "x2", "y2")
    sizes = boxes.groupBy(*group).count()
    total, largest = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    shares = max(total // BOXES_AT_ONCE, int(dets.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def sweep(share: pd.DataFrame) -> pd.DataFrame:
        share["_group"] = share.groupby(group, sort=False, dropna=False).ngroup()
        ordered = share.sort_values(["_group", score, id_col], ascending=[True, False, True])
        return ordered[[id_col]].iloc[swept(ordered[["x1", "y1", "x2", "y2"]].to_numpy(float), ordered["_group"].to_numpy(), iou_threshold)]

    def sweep_all(some: DataFrame) -> DataFrame:
        id_type = boxes.schema[id_col].dataType.simpleString()
        return some.groupBy(F.pmod(F.xxhash64(*group), F.lit(shares)).alias("_share")).applyInPandas(sweep, f"`{id_col}` {id_type}")

    if largest <= SWEPT_BOXES:
        return sweep_all(boxes)
    crowded = cut_lineage(sizes.where(F.col("count") > SWEPT_BOXES).drop("count"))
    kept = sweep_all(boxes.join(crowded, group, "left_anti"))
    return kept.unionByName(_suppress_in_rounds(boxes.join(crowded, group, "left_semi"), group, iou_threshold, id_col, score))


def _suppress_in_rounds(boxes: DataFrame, group: list[str], iou_threshold: float, id_col: str, score: str,
                        cell: float = 128.0, checkpoint_every: int = 4) -> DataFrame:
    """What :func:`greedy_suppress` keeps, found by joining overlapping boxes."""
    pairs = overlap_pairs(boxes, boxes, group, id_col, id_col, cell)
    scores = boxes.select(F.col(id_col).alias("_id"), F.col(score).alias("_s"))
    pairs = (pairs.join(scores.withColumnRenamed("_id", f"a_{id_col}").withColumnRenamed("_s", "a_s"), f"a_{id_col}")
                  .join(scores.withColumnRenamed("_id", f"b_{id_col}").withColumnRenamed("_s", "b_s"), f"b_{id_col}"))
    before = (F.col("a_s") > F.col("b_s")) | ((F.col("a_s") == F.col("b_s")) & (F.col(f"a_{id_col}") < F.col(f"b_{id_col}")))
    iou = pair_metrics()["iou"]
    edges = pairs.where(before & (iou > F.lit(iou_threshold))) \
                 .select(F.col(f"a_{id_col}").alias("pre"), F.col(f"b_{id_col}").alias("post"))
    edges = cut_lineage(edges)
    # state: 0 undecided, 1 kept, 2 suppressed
    state = cut_lineage(boxes.select(F.col(id_col).alias("id"), F.lit(0).alias("state")))
    rounds = 0
    previous = None
    while True:
        open_n = state.where(F.col("state") == 0).count()
        if previous is not None:
            previous.unpersist()
        if open_n == 0:
            break
        pre_state = state.select(F.col("id").alias("pre"), F.col("state").alias("pre_state"))
        blockers = edges.join(pre_state, "pre").groupBy("post").agg(
            F.max((F.col("pre_state") == 1).cast("int")).alias("any_kept"),
            F.max((F.col("pre_state") == 0).cast("int")).alias("any_open"))
        nxt = state.join(blockers.withColumnRenamed("post", "id"), "id", "left").select(
            "id",
            F.when(F.col("state") != 0, F.col("state"))
             .when(F.coalesce(F.col("any_kept"), F.lit(0)) == 1, F.lit(2))
             .when(F.coalesce(F.col("any_open"), F.lit(0)) == 0, F.lit(1))
             .otherwise(F.lit(0)).alias("state"))
        rounds += 1
        previous = state
        state = cut_lineage(nxt) if rounds % checkpoint_every == 0 else nxt.persist()
    return state.where(F.col("state") == 1).select(F.col("id").alias(id_col))
