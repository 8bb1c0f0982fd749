"""Detector results: suppression, matching to truth boxes, AP and mAP, exports.

Detections and truth boxes are keyed by image.  Pairwise work (IoU, greedy
suppression, matching) only ever touches overlapping pairs found through the
grid join in :mod:`tidepool.operators.boxes`; choices ("best truth box of a
detection", "most confident claimant of a truth box") are ``max_by``
aggregations, which combine partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.labels import CLASS_NAMES, truth_boxes_px
from tidepool.operators.boxes import greedy_suppress, overlap_pairs, pair_metrics
from tidepool.operators.ordering import running_sums, top_k_per_group
from tidepool.plans.models import record_run
from tidepool.session import cut_lineage, output_path
from tidepool.sources.files import write_json
from tidepool.sources.tables import read_table

CONF_THRESHOLD = 0.001
IOU_THRESHOLD = 0.6
MAX_PER_IMAGE = 300
# IoU thresholds of mAP@0.5:0.95.
IOU_THRESHOLDS = [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]
PR_SCORE = 0.1


def _dets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detections")


def _readable_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "images").where((F.col("width") >= 1) & (F.col("height") >= 1))


def _bounded_list(df: DataFrame, limit: int) -> list[tuple]:
    """Rows of a small table (model names, class ids) brought to the driver, refusing more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows, got more")
    return [tuple(r) for r in rows]


def top_detections(dets: DataFrame, k: int = MAX_PER_IMAGE) -> DataFrame:
    """The k most confident detections per model and image (ties by det_id), with rank."""
    return top_k_per_group(dets, ["model", "image_id"], [F.col("conf").desc(), F.col("det_id").asc()], k,
                           rank_name="rank", salt_col="det_id")


def suppressed(dets: DataFrame, agnostic: bool = False, conf: float = CONF_THRESHOLD, iou: float = IOU_THRESHOLD,
               k: int = MAX_PER_IMAGE) -> DataFrame:
    """Greedy suppression per model, image (and class unless agnostic), then the top k per model and image."""
    cand = dets.where(F.col("conf") > conf)
    group = ["model", "image_id"] + ([] if agnostic else ["cls"])
    kept = greedy_suppress(cand, group, iou)
    out = cand.join(kept, "det_id", "left_semi")
    return top_detections(out, k).drop("rank")


def top_detections_per_image(spark: SparkSession, root: str) -> DataFrame:
    """The 300 most confident detections of each model in each image."""
    return top_detections(_dets(spark, root)).select("det_id", "image_id", "model", "conf", F.col("rank").cast("int"))


def suppress_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Per-class greedy suppression of overlapping detections, then the 300 most confident."""
    return suppressed(_dets(spark, root)).select("det_id", "image_id", "model", "cls", "conf")


def class_agnostic_suppression(spark: SparkSession, root: str) -> DataFrame:
    """Greedy suppression across classes, then the 300 most confident."""
    return suppressed(_dets(spark, root), agnostic=True).select("det_id", "image_id", "model", "cls", "conf")


def box_overlap_join(spark: SparkSession, root: str) -> DataFrame:
    """Every overlapping detection / truth-box pair of an image, with IoU, GIoU, DIoU and CIoU."""
    truth = truth_boxes_px(read_table(spark, root, "images"))
    pairs = overlap_pairs(_dets(spark, root), truth, ["image_id"], "det_id", "line_no")
    m = pair_metrics()
    return pairs.select(F.col("a_det_id").alias("det_id"), "image_id", F.col("b_line_no").alias("line_no"),
                        m["iou"].alias("iou"), m["giou"].alias("giou"), m["diou"].alias("diou"),
                        m["ciou"].alias("ciou")).where(F.col("iou") > 0)


def _with_image(spark: SparkSession, root: str) -> DataFrame:
    imgs = _readable_images(spark, root).select("image_id", "width", "height")
    return _dets(spark, root).join(imgs, "image_id")


def normalise_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detection corners as normalised centre boxes, as label files store them."""
    d = _with_image(spark, root)
    return d.select("det_id", "cls", ((F.col("x1") + F.col("x2")) / 2 / F.col("width")).alias("cx"),
                    ((F.col("y1") + F.col("y2")) / 2 / F.col("height")).alias("cy"),
                    ((F.col("x2") - F.col("x1")) / F.col("width")).alias("w"),
                    ((F.col("y2") - F.col("y1")) / F.col("height")).alias("h"))


def clip_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detection boxes clipped to their image."""
    d = _with_image(spark, root)

    def cx(c, hi):
        return F.least(F.greatest(F.col(c), F.lit(0.0)), F.col(hi).cast("double"))

    return d.select("det_id", cx("x1", "width").alias("x1"), cx("y1", "height").alias("y1"),
                    cx("x2", "width").alias("x2"), cx("y2", "height").alias("y2"))


def crop_regions(spark: SparkSession, root: str) -> DataFrame:
    """A square whole-pixel crop around each detection, inside its image."""
    d = _with_image(spark, root)
    side = F.greatest(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")) * 1.3 + 30
    cxx, cyy = (F.col("x1") + F.col("x2")) / 2, (F.col("y1") + F.col("y2")) / 2

    def trunc(v):
        return F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("long")

    def clip(v, hi):
        return F.least(F.greatest(v, F.lit(0)), F.col(hi)).cast("int")

    return d.select("det_id", clip(trunc(cxx - side / 2), "width").alias("x1"),
                    clip(trunc(cyy - side / 2), "height").alias("y1"),
                    clip(trunc(cxx + side / 2), "width").alias("x2"),
                    clip(trunc(cyy + side / 2), "height").alias("y2"))


# --- matching, AP and summary ---

def valid_truth(spark: SparkSession, root: str) -> DataFrame:
    """Truth boxes (pixels) of readable images of split valid."""
    imgs = read_table(spark, root, "images").where(F.col("split") == "valid")
    return truth_boxes_px(imgs)


def match(dets_kept: DataFrame, truth: DataFrame) -> DataFrame:
    """Each kept detection's claimed truth box, IoU and correctness at the ten thresholds; every model is matched alone."""
    pairs = overlap_pairs(dets_kept, truth, ["image_id", "cls"], "det_id", "line_no")
    pairs = pairs.select(F.col("a_det_id").alias("det_id"), "image_id", "cls",
                         F.col("b_line_no").alias("line_no"), pair_metrics()["iou"].alias("iou"))
    best = pairs.groupBy("det_id").agg(
        F.max_by(F.struct("line_no", "iou", "image_id", "cls"), F.struct("iou", -F.col("line_no"))).alias("b"))
    best = best.select("det_id", "b.*").where(F.col("iou") > 0.5)
    conf = dets_kept.select("det_id", "model", "conf")
    claim = best.join(conf, "det_id").groupBy("model", "image_id", "cls", "line_no").agg(
        F.max_by(F.struct("det_id", "iou"), F.struct("conf", -F.col("det_id"))).alias("w"))
    winners = claim.select("w.det_id", "line_no", "w.iou")
    thr = F.array(*[F.lit(t) for t in IOU_THRESHOLDS])
    out = dets_kept.join(winners, "det_id", "left")
    return out.select("det_id", "model", "image_id", "cls", "conf", "line_no", "iou",
                      F.transform(thr, lambda t: F.coalesce(F.col("iou") > t, F.lit(False))).alias("correct"))


def matched_detections(spark: SparkSession, root: str) -> DataFrame:
    valid_ids = read_table(spark, root, "images").where(F.col("split") == "valid").select("image_id")
    kept = cut_lineage(suppressed(_dets(spark, root).join(valid_ids, "image_id", "left_semi")))
    return cut_lineage(match(kept, valid_truth(spark, root)))


def match_detections(spark: SparkSession, root: str) -> DataFrame:
    """Suppressed detections of valid images matched to truth boxes of the same image and class."""
    return matched_detections(spark, root)


def _curves(matched: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Position (``cum_one``) and true positives so far (``cum_tp<k>``) of each detection, per model and class.

    Detections are in order of falling confidence, then det_id; one pass counts for all ``thresholds``.
    """
    hits = matched.select("model", "cls", "det_id", "conf", F.lit(1).alias("one"),
                          *[F.col("correct")[k].cast("long").alias(f"tp{k}") for k in thresholds])
    return running_sums(hits, ["model", "cls"], ["conf", "det_id"], ["one", *[f"tp{k}" for k in thresholds]], descending=[True, False])


def average_precision_table(matched: DataFrame, truth: DataFrame) -> DataFrame:
    """AP per model, truth class and IoU threshold: envelope, 101-point interpolation, trapezoid.

    A point of the curve is one row with the recall and precision at all thresholds.  Only
    where the curve passes one of the 101 recalls does a threshold get a row of its own.
    """
    ks = range(len(IOU_THRESHOLDS))
    key = ["model", "cls"]
    n_gt = cut_lineage(truth.groupBy("cls").agg(F.count(F.lit(1)).alias("n_gt")))
    curve = _curves(matched, ks).join(F.broadcast(n_gt), "cls")
    points = cut_lineage(curve.select(*key, F.col("cum_one").alias("pos"), *[(F.col(f"cum_tp{k}") / F.col("n_gt")).alias(f"r{k}") for k in ks],
                                      *[(F.col(f"cum_tp{k}") / F.col("cum_one")).alias(f"p{k}") for k in ks]))
    last = points.groupBy(*key).agg(F.max("pos").alias("pos"), *[F.max(f"r{k}").alias(f"r{k}") for k in ks])
    start = last.select(*key, F.lit(0).cast("long").alias("pos"), *[F.lit(0.0).alias(f"r{k}") for k in ks], *[F.lit(1.0).alias(f"p{k}") for k in ks])
    end = last.select(*key, F.col("pos") + 1, *[F.least(F.col(f"r{k}") + 0.001, F.lit(1.0)) for k in ks], *[F.lit(0.0) for k in ks]).toDF(*start.columns)
    env = cut_lineage(running_sums(points.unionByName(start).unionByName(end), key, ["pos"], [f"p{k}" for k in ks], descending=True, func="max"))
    following = env.select(*key, (F.col("pos") - 1).alias("pos"), *[F.col(f"r{k}").alias(f"next_r{k}") for k in ks],
                           *[F.col(f"cum_p{k}").alias(f"next_p{k}") for k in ks])
    steps = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"r{k}").alias("r"), F.col(f"cum_p{k}").alias("p"), F.col(f"next_r{k}").alias("r2"),
                               F.col(f"next_p{k}").alias("p2")) for k in ks])
    # The recalls x = j / 100 with r <= x < r2 lie on this step; after the last point the curve stays level.
    first, beyond = F.ceil(F.col("r") * 100 - 1e-6), F.coalesce(F.floor(F.col("r2") * 100 + 1e-6), F.lit(100))
    passed = env.join(following, [*key, "pos"], "left").select(*key, F.inline(F.filter(steps, lambda s: s.r2.isNull() | (s.r2 > s.r)))) \
        .where(first <= beyond).withColumn("j", F.explode(F.sequence(first, beyond)))
    x = F.col("j") / 100
    slope = F.coalesce((F.col("p2") - F.col("p")) / (F.col("r2") - F.col("r")), F.lit(0.0))
    height = F.col("p") + slope * (x - F.col("r"))
    # All trapezoids are equally wide, so inner heights count twice as much as the two outer ones.
    area = passed.where((x >= F.col("r")) & (F.col("r2").isNull() | (x < F.col("r2")))).groupBy(*key, "k").agg(
        (F.sum(height * F.when(F.col("j").isin(0, 100), 0.5).otherwise(1.0)) / 100).alias("ap"))
    # Classes without detections have their rows too; each model meets the few classes on its own row.
    classes = n_gt.agg(F.collect_list(F.struct("cls", "n_gt"))).first()[0]
    every = matched.select("model").distinct().select("model", F.inline(F.array(*[F.struct(F.lit(c.cls).alias("cls"), F.lit(c.n_gt).alias("n_gt")) for c in classes]))) \
        .select("*", F.posexplode(F.array(*map(F.lit, IOU_THRESHOLDS))).alias("k", "iou_threshold"))
    return every.join(area, [*key, "k"], "left").select("model", "cls", "iou_threshold", "n_gt", F.coalesce("ap", F.lit(0.0)).alias("ap"))


def detection_ap(spark: SparkSession, root: str) -> DataFrame:
    """AP per detector model, class and IoU threshold over valid images."""
    return average_precision_table(matched_detections(spark, root), cut_lineage(valid_truth(spark, root)))


def precision_recall_at(matched: DataFrame, truth: DataFrame, score: float = PR_SCORE) -> DataFrame:
    """Precision and recall at confidence ``score`` on each class's curve at IoU 0.5 (linear interpolation)."""
    n_gt = truth.groupBy("cls").agg(F.count(F.lit(1)).alias("n_gt"))
    c = _curves(matched, [0]).join(F.broadcast(n_gt), "cls").select(
        "model", "cls", F.col("cum_one").alias("pos"), "conf", (F.col("cum_tp0") / F.col("n_gt")).alias("r"),
        (F.col("cum_tp0") / F.col("cum_one")).alias("p"))
    j = c.groupBy("model", "cls").agg(F.max(F.when(F.col("conf") >= score, F.col("pos"))).alias("j"),
                                       F.max("pos").alias("n"))
    a = c.select("model", "cls", "pos", F.col("conf").alias("c1"), F.col("r").alias("r1"), F.col("p").alias("p1"))
    b = c.select("model", "cls", (F.col("pos") - 1).alias("pos"), F.col("conf").alias("c2"), F.col("r").alias("r2"),
                 F.col("p").alias("p2"))
    at = j.withColumn("pos", F.coalesce(F.col("j"), F.lit(1))).join(a, ["model", "cls", "pos"], "left") \
          .join(b, ["model", "cls", "pos"], "left")
    x = F.lit(-score)
    t = (x - (-F.col("c1"))) / ((-F.col("c2")) - (-F.col("c1")))

    def interp(v1, v2):
        same = F.col("j").isNull() | F.col("c2").isNull() | (F.col("c2") == F.col("c1"))
        return F.when(same, F.col(v1)).otherwise(F.col(v1) + (F.col(v2) - F.col(v1)) * t)
    return at.select("model", "cls", interp("p1", "p2").alias("p"), interp("r1", "r2").alias("r"))


def summary_table(matched: DataFrame, truth: DataFrame, ap: DataFrame, images: DataFrame) -> DataFrame:
    n_gt = truth.groupBy("cls").agg(F.count(F.lit(1)).alias("n_gt"))
    pr = precision_recall_at(matched, truth)
    models = ap.select("model").distinct()
    classes = [int(c) for c, _ in _bounded_list(n_gt.select("cls", "n_gt"), 10_000)]
    keys = models.select("model", F.explode(F.array(*[F.lit(c) for c in classes])).alias("cls"))
    pr = keys.join(pr, ["model", "cls"], "left").select("model", "cls", F.coalesce("p", F.lit(0.0)).alias("p"),
                                                        F.coalesce("r", F.lit(0.0)).alias("r"))
    per_cls = ap.groupBy("model", "cls").agg(F.avg(F.when(F.col("iou_threshold") == 0.5, F.col("ap"))).alias("ap50"),
                                            F.avg("ap").alias("ap_all"))
    per = per_cls.join(pr, ["model", "cls"], "left").groupBy("model").agg(
        F.avg("p").alias("mp"), F.avg("r").alias("mr"), F.avg("ap50").alias("map50"), F.avg("ap_all").alias("map"))
    n_images = images.count()
    n_targets = truth.count()
    return per.select("model", F.lit(n_images).cast("bigint").alias("images"),
                      F.lit(n_targets).cast("bigint").alias("targets"), "mp", "mr", "map50", "map")


def detection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per detector model: images, targets, mean P and R at conf 0.1, mAP@0.5 and mAP@0.5:0.95."""
    matched = matched_detections(spark, root)
    truth = cut_lineage(valid_truth(spark, root))
    ap = average_precision_table(matched, truth)
    images = _readable_images(spark, root).where(F.col("split") == "valid")
    out = summary_table(matched, truth, ap, images).persist()
    values = out.unpivot("model", ["mp", "mr", "map50", "map"], "metric", "value")
    record_run(spark, "detection_summary", {"split": "valid"}, values.select(F.concat_ws(".", "model", "metric").alias("metric"), "value"))
    return out


def nest_detections(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per readable image and model listing its suppressed detections."""
    imgs = _readable_images(spark, root).select("image_id", "width", "height")
    kept = suppressed(_dets(spark, root))
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])
    r = {c: F.bround(F.col(c), 0) for c in ("x1", "y1", "x2", "y2")}
    d = kept.join(imgs, "image_id").select(
        "image_id", "model", "conf", "det_id",
        F.struct(F.element_at(names, F.col("cls") + 1).alias("name"), F.col("conf").alias("score"),
                 F.array(((r["x1"] + r["x2"]) / 2 / F.col("width")), ((r["y1"] + r["y2"]) / 2 / F.col("height")),
                         ((r["x2"] - r["x1"]) / F.col("width")), ((r["y2"] - r["y1"]) / F.col("height"))).alias("box"))
        .alias("o"))
    per = d.groupBy("image_id", "model").agg(
        F.array_sort(F.collect_list(F.struct("conf", "det_id", "o"))).alias("l"))
    models = [m for (m,) in _bounded_list(_dets(spark, root).select("model").distinct(), 10_000)]
    keys = imgs.select("image_id", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    out = keys.join(per, ["image_id", "model"], "left")
    objs = F.coalesce(F.transform("l", lambda e: e["o"]), F.array().cast("array<struct<name:string,score:double,box:array<double>>>"))
    return out.select("image_id", "model", F.size(objs).cast("int").alias("n"), F.to_json(objs).alias("doc"))


def export_coco_results(spark: SparkSession, root: str) -> DataFrame:
    """Suppressed detections in the common results format, written as one JSON file set per model."""
    imgs = read_table(spark, root, "images").select("image_id", "path")
    kept = suppressed(_dets(spark, root))
    stem = F.regexp_replace(F.regexp_extract(F.col("path"), r"([^/]*)$", 1), r"\.[^.]*$", "")
    out = kept.join(imgs, "image_id").select(
        "det_id", "model", stem.alias("image_id"), F.col("cls").alias("category_id"),
        F.array(F.bround("x1", 3), F.bround("y1", 3), F.bround(F.col("x2") - F.col("x1"), 3),
                F.bround(F.col("y2") - F.col("y1"), 3)).alias("bbox"),
        F.bround("conf", 5).alias("score")).persist()
    # one results file per model: rows of a model go to one writer task
    write_json(out.drop("det_id").repartition("model"), output_path(spark, "export_coco_results"),
               partition_by=["model"])
    return out.drop("model")


def merge_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Kept boxes replaced by the confidence-weighted mean of overlapping candidates (2-2,999 per image)."""
    dets = _dets(spark, root)
    cand = dets.where(F.col("conf") > CONF_THRESHOLD)
    n = cand.groupBy("model", "image_id").agg(F.count(F.lit(1)).alias("n_cand"))
    kept = suppressed(dets).join(n, ["model", "image_id"])
    eligible = kept.where((F.col("n_cand") >= 2) & (F.col("n_cand") < 3000))
    pairs = overlap_pairs(eligible, cand, ["model", "image_id", "cls"], "det_id", "det_id")
    pairs = pairs.where(pair_metrics()["iou"] > IOU_THRESHOLD).join(
        cand.select(F.col("det_id").alias("b_det_id"), F.col("conf").alias("b_conf")), "b_det_id")

    def wsum(c):
        return F.sum(F.col(f"b_{c}") * F.col("b_conf")) / F.sum("b_conf")

    merged = pairs.groupBy(F.col("a_det_id").alias("det_id")).agg(
        F.count(F.lit(1)).alias("k"), *[wsum(c).alias(c) for c in ("x1", "y1", "x2", "y2")])
    merged = merged.where(F.col("k") > 1).join(kept.select("det_id", "conf"), "det_id") \
                   .select("det_id", "x1", "y1", "x2", "y2", "conf")
    others = kept.where(~((F.col("n_cand") >= 2) & (F.col("n_cand") < 3000))) \
                 .select("det_id", "x1", "y1", "x2", "y2", "conf")
    return merged.unionByName(others)


def _crop_features(boxes: DataFrame) -> DataFrame:
    """Shape features of a box relative to its image: centre, size and aspect."""
    bw, bh = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    return boxes.select("*", ((F.col("x1") + F.col("x2")) / 2 / F.col("width")).alias("f_cx"),
                        ((F.col("y1") + F.col("y2")) / 2 / F.col("height")).alias("f_cy"),
                        (bw / F.col("width")).alias("f_w"), (bh / F.col("height")).alias("f_h"),
                        F.log((bw + 1) / (bh + 1)).alias("f_aspect"))


def confirm_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detections whose class a second-stage classifier of the crop region agrees with.

    The second opinion is an MLlib random forest trained on the shapes of the
    training split's truth boxes and applied to each detection's square crop.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    imgs = _readable_images(spark, root)
    feats = ["f_cx", "f_cy", "f_w", "f_h", "f_aspect"]
    truth = truth_boxes_px(imgs.where(F.col("split") == "train"), keep=("width", "height"))
    train = _crop_features(truth).withColumn("label", F.col("cls").cast("double"))
    model = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                             RandomForestClassifier(numTrees=20, maxDepth=6, seed=42)]).fit(train)
    crops = crop_regions(spark, root).join(imgs.select("image_id", "width", "height").join(
        _dets(spark, root).select("det_id", "image_id"), "image_id"), "det_id")
    opinion = model.transform(_crop_features(crops)).select("det_id", F.col("prediction").cast("int").alias("cls"))
    dets = _dets(spark, root)
    return dets.join(opinion, ["det_id", "cls"], "left_semi").select("det_id", "image_id", "model", "cls", "conf")


# --- SQL statements of the same results, for DuckDB over the same tables ---

TOP_DETECTIONS_PER_IMAGE_SQL = """
SELECT det_id, image_id, model, conf, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY model, image_id ORDER BY conf DESC, det_id) AS rank FROM detections)
WHERE rank <= 300
"""

NORMALISE_DETECTIONS_SQL = """
SELECT d.det_id, d.cls, (d.x1 + d.x2) / 2 / i.width AS cx, (d.y1 + d.y2) / 2 / i.height AS cy,
  (d.x2 - d.x1) / i.width AS w, (d.y2 - d.y1) / i.height AS h
FROM detections d JOIN images i USING (image_id) WHERE i.width >= 1 AND i.height >= 1
"""

CLIP_DETECTIONS_SQL = """
SELECT d.det_id, least(greatest(d.x1, 0), i.width) AS x1, least(greatest(d.y1, 0), i.height) AS y1,
  least(greatest(d.x2, 0), i.width) AS x2, least(greatest(d.y2, 0), i.height) AS y2
FROM detections d JOIN images i USING (image_id) WHERE i.width >= 1 AND i.height >= 1
"""

CROP_REGIONS_SQL = """
WITH c AS (SELECT d.det_id, i.width, i.height, (d.x1 + d.x2) / 2 AS cx, (d.y1 + d.y2) / 2 AS cy,
             greatest(d.x2 - d.x1, d.y2 - d.y1) * 1.3 + 30 AS side
           FROM detections d JOIN images i USING (image_id) WHERE i.width >= 1 AND i.height >= 1)
SELECT det_id, least(greatest(trunc(cx - side / 2), 0), width)::INTEGER AS x1,
  least(greatest(trunc(cy - side / 2), 0), height)::INTEGER AS y1,
  least(greatest(trunc(cx + side / 2), 0), width)::INTEGER AS x2,
  least(greatest(trunc(cy + side / 2), 0), height)::INTEGER AS y2 FROM c
"""
