import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.operators import boxes
from tidepool.operators.boxes import greedy_suppress, overlap_pairs, pair_metrics
from tidepool.plans import detection
from tidepool.session import shared_dir


def _iou(a, b):
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = iw * ih
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter / union if union > 0 else 0.0


def _greedy(rows, thr):
    kept = []
    for r in sorted(rows, key=lambda r: (-r["conf"], r["det_id"])):
        box = (r["x1"], r["y1"], r["x2"], r["y2"])
        if all(_iou(box, (k["x1"], k["y1"], k["x2"], k["y2"])) <= thr for k in kept):
            kept.append(r)
    return kept


def test_worked_case_suppression(spark):
    dets = spark.createDataFrame([(1, 0.9, 0.0, 0.0, 10.0, 10.0), (2, 0.8, 3.0, 0.0, 13.0, 10.0),
                                  (3, 0.7, 6.0, 0.0, 16.0, 10.0)],
                                 "det_id long, conf double, x1 double, y1 double, x2 double, y2 double") \
        .withColumn("g", F.lit(1))
    kept = sorted(r["det_id"] for r in greedy_suppress(dets, ["g"], 0.5).collect())
    assert kept == [1, 3]


def test_crowds_of_near_copies(spark, monkeypatch):
    """A hundred thousand near copies of one box, and the same few boxes swept in a task or decided in rounds."""
    crowd = spark.range(100_000).select(F.col("id").alias("det_id"), (F.col("id") % 977 / 1000).alias("conf"), (F.col("id") % 31 / 100).alias("x1"),
                                        F.lit(0.0).alias("y1"), (100 + F.col("id") % 29 / 100).alias("x2"), F.lit(80.0).alias("y2"), F.lit(1).alias("g"))
    assert [r["det_id"] for r in greedy_suppress(crowd, ["g"], 0.5).collect()] == [976]
    rng = np.random.default_rng(2)
    corners = rng.integers(0, 60, (400, 2)).astype(float)
    rows = [(i, float(rng.integers(0, 9)), *c.tolist(), *(c + rng.integers(0, 30, 2)).tolist(), i % 2) for i, c in enumerate(corners)]
    few = spark.createDataFrame(rows, "det_id long, conf double, x1 double, y1 double, x2 double, y2 double, g int")
    whole = {r["det_id"] for r in greedy_suppress(few, ["g"], 0.3).collect()}
    monkeypatch.setattr(boxes, "SWEPT_BOXES", 50)
    assert whole == {r["det_id"] for r in greedy_suppress(few, ["g"], 0.3).collect()}
    assert whole == {r["det_id"] for g in (0, 1) for r in _greedy([r.asDict() for r in few.where(f"g = {g}").collect()], 0.3)}


def test_many_groups_are_swept_side_by_side():
    rng = np.random.default_rng(3)
    rows = [{"g": g, "det_id": 100 * g + i, "conf": float(-i), "x1": x, "y1": y, "x2": x + w, "y2": y + h}
            for g in range(50) for i, (x, y, w, h) in enumerate(rng.integers(0, 40, (g % 7 + 1, 4)).tolist())]
    kept = boxes.swept(np.array([[r[c] for c in ("x1", "y1", "x2", "y2")] for r in rows], float), np.array([r["g"] for r in rows]), 0.2)
    want = [r["det_id"] for g in range(50) for r in _greedy([r for r in rows if r["g"] == g], 0.2)]
    assert sorted(rows[i]["det_id"] for i in kept) == want and len(want) < len(rows)


def test_suppression_equals_plain_greedy_loop(spark, sf01):
    dets = spark.read.parquet(sf01 + "/detections.parquet")
    got = {r["det_id"] for r in detection.suppress_overlaps(spark, sf01).collect()}
    rows = [r.asDict() for r in dets.where("conf > 0.001").collect()]
    groups = {}
    for r in rows:
        groups.setdefault((r["model"], r["image_id"], r["cls"]), []).append(r)
    kept = []
    for g in groups.values():
        kept += _greedy(g, 0.6)
    per_image = {}
    for r in kept:
        per_image.setdefault((r["model"], r["image_id"]), []).append(r)
    want = set()
    for g in per_image.values():
        want |= {r["det_id"] for r in sorted(g, key=lambda r: (-r["conf"], r["det_id"]))[:300]}
    assert got == want


def test_suppression_is_idempotent(spark, sf01):
    first = detection.suppressed(spark.read.parquet(sf01 + "/detections.parquet"))
    again = detection.suppressed(first)
    assert {r["det_id"] for r in first.collect()} == {r["det_id"] for r in again.collect()}


def test_worked_case_overlap_metrics(spark):
    a = spark.createDataFrame([(1, 1, 0.0, 0.0, 2.0, 2.0)], "g int, id long, x1 double, y1 double, x2 double, y2 double")
    b = spark.createDataFrame([(1, 2, 1.0, 1.0, 3.0, 3.0)], "g int, id long, x1 double, y1 double, x2 double, y2 double")
    m = pair_metrics()
    r = overlap_pairs(a, b, ["g"], "id", "id", cell=1.0).select(*[m[k].alias(k) for k in m]).collect()
    assert len(r) == 1
    assert r[0]["iou"] == pytest.approx(1 / 7)
    assert r[0]["giou"] == pytest.approx(-5 / 63)
    assert r[0]["diou"] == pytest.approx(2 / 63)


def test_overlap_pairs_equal_brute_force(spark, sf01):
    got = {(r["det_id"], r["line_no"]) for r in detection.box_overlap_join(spark, sf01).collect()}
    from tidepool.functions.labels import truth_boxes_px
    truth = truth_boxes_px(spark.read.parquet(sf01 + "/images.parquet")).collect()
    dets = spark.read.parquet(sf01 + "/detections.parquet").collect()
    by_img = {}
    for t in truth:
        by_img.setdefault(t["image_id"], []).append(t)
    want = set()
    for d in dets:
        for t in by_img.get(d["image_id"], []):
            if _iou((d["x1"], d["y1"], d["x2"], d["y2"]), (t["x1"], t["y1"], t["x2"], t["y2"])) > 0:
                want.add((d["det_id"], t["line_no"]))
    assert got == want


def _area_under_best_precision(hits, conf, n_truth):
    """Mean over steps between 101 recalls of the best precision still to come, on straight lines between detections."""
    ranked = [h for _, _, h in sorted((-c, i, h) for i, (c, h) in enumerate(zip(conf, hits)))]
    curve, found = [(0.0, 1.0)], 0
    for n, hit in enumerate(ranked, 1):
        found += hit
        curve.append((found / n_truth, found / n))
    curve.append((min(curve[-1][0] + 0.001, 1.0), 0.0))
    best = [(r, max(p for _, p in curve[i:])) for i, (r, _) in enumerate(curve)]

    def at(recall):
        after = next((i for i, (r, _) in enumerate(best) if r > recall), None)
        if after is None:
            return best[-1][1]
        (r0, p0), (r1, p1) = best[after - 1], best[after]
        return p0 + (p1 - p0) * (recall - r0) / (r1 - r0)

    heights = [at(i / 100) for i in range(101)]
    return sum((a + b) / 200 for a, b in zip(heights, heights[1:]))


def test_average_precision_matches_a_plain_loop(spark):
    import random
    rnd = random.Random(3)
    n = 60
    rows = [(i, "m", 0, rnd.choice([0.2, 0.5, 0.7, 0.9, rnd.random()]), [rnd.random() < 0.6] * 10) for i in range(n)]
    matched = spark.createDataFrame(rows, "det_id long, model string, cls int, conf double, correct array<boolean>")
    truth = spark.createDataFrame([(0, i) for i in range(50)], "cls int, line_no int")
    ap = detection.average_precision_table(matched, truth).where("iou_threshold = 0.5").first()["ap"]
    want = _area_under_best_precision([r[4][0] for r in rows], [r[3] for r in rows], 50)
    assert ap == pytest.approx(want, abs=1e-9)


def test_perfect_detector_scores_0995(spark):
    matched = spark.createDataFrame([(1, "m", 0, 0.9, [True] * 10)],
                                    "det_id long, model string, cls int, conf double, correct array<boolean>")
    truth = spark.createDataFrame([(0, 1)], "cls int, line_no int")
    aps = [r["ap"] for r in detection.average_precision_table(matched, truth).collect()]
    assert len(aps) == 10 and all(a == pytest.approx(0.995) for a in aps)


def test_precision_recall_at_conf_matches_numpy(spark):
    import random
    rnd = random.Random(11)
    rows = [(i, "m", c, round(rnd.random(), 2), [rnd.random() < 0.5] * 10) for i in range(80) for c in (0, 1)
            if rnd.random() < 0.7]
    matched = spark.createDataFrame(rows, "det_id long, model string, cls int, conf double, correct array<boolean>")
    truth = spark.createDataFrame([(c, i) for c in (0, 1) for i in range(40)], "cls int, line_no int")
    got = {r["cls"]: r for r in detection.precision_recall_at(matched, truth).collect()}
    for c in (0, 1):
        mine = sorted([r for r in rows if r[2] == c], key=lambda r: (-r[3], r[0]))
        tp = np.cumsum([r[4][0] for r in mine])
        conf = np.array([r[3] for r in mine])
        recall = tp / 40
        precision = tp / np.arange(1, len(mine) + 1)
        assert got[c]["r"] == pytest.approx(np.interp(-0.1, -conf, recall))
        assert got[c]["p"] == pytest.approx(np.interp(-0.1, -conf, precision))


def _kept_by_loop(rows, agnostic):
    groups = {}
    for r in rows:
        key = (r["model"], r["image_id"]) if agnostic else (r["model"], r["image_id"], r["cls"])
        groups.setdefault(key, []).append(r)
    kept = []
    for g in groups.values():
        kept += _greedy(g, 0.6)
    per_image = {}
    for r in kept:
        per_image.setdefault((r["model"], r["image_id"]), []).append(r)
    out = []
    for g in per_image.values():
        out += sorted(g, key=lambda r: (-r["conf"], r["det_id"]))[:300]
    return out


def test_agnostic_suppression_equals_loop(spark, sf01):
    rows = [r.asDict() for r in spark.read.parquet(sf01 + "/detections.parquet").where("conf > 0.001").collect()]
    got = {r["det_id"] for r in detection.class_agnostic_suppression(spark, sf01).collect()}
    assert got == {r["det_id"] for r in _kept_by_loop(rows, True)}


def test_merge_overlaps_equals_loop(spark, sf01):
    rows = [r.asDict() for r in spark.read.parquet(sf01 + "/detections.parquet").where("conf > 0.001").collect()]
    kept = _kept_by_loop(rows, False)
    n_cand = {}
    for r in rows:
        n_cand[(r["model"], r["image_id"])] = n_cand.get((r["model"], r["image_id"]), 0) + 1
    want = {}
    for k in kept:
        if not 2 <= n_cand[(k["model"], k["image_id"])] < 3000:
            want[k["det_id"]] = (k["x1"], k["y1"], k["x2"], k["y2"])
            continue
        box = (k["x1"], k["y1"], k["x2"], k["y2"])
        group = [r for r in rows if r["model"] == k["model"] and r["image_id"] == k["image_id"] and r["cls"] == k["cls"]
                 and _iou(box, (r["x1"], r["y1"], r["x2"], r["y2"])) > 0.6]
        if len(group) <= 1:
            continue
        w = sum(r["conf"] for r in group)
        want[k["det_id"]] = tuple(sum(r[c] * r["conf"] for r in group) / w for c in ("x1", "y1", "x2", "y2"))
    got = {r["det_id"]: (r["x1"], r["y1"], r["x2"], r["y2"]) for r in detection.merge_overlaps(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k])


def test_match_detections_equals_loop(spark, sf01):
    from tidepool.functions.labels import truth_boxes_px
    imgs = spark.read.parquet(sf01 + "/images.parquet")
    valid_ids = {r["image_id"] for r in imgs.where("split = 'valid'").collect()}
    truth = [r.asDict() for r in truth_boxes_px(imgs.where("split = 'valid'")).collect()]
    rows = [r.asDict() for r in spark.read.parquet(sf01 + "/detections.parquet").where("conf > 0.001").collect()
            if r["image_id"] in valid_ids]
    kept = _kept_by_loop(rows, False)
    best = {}
    for d in kept:
        cands = [(_iou((d["x1"], d["y1"], d["x2"], d["y2"]), (t["x1"], t["y1"], t["x2"], t["y2"])), -t["line_no"], t)
                 for t in truth if t["image_id"] == d["image_id"] and t["cls"] == d["cls"]]
        cands = [c for c in cands if c[0] > 0]
        if cands:
            iou, _, t = max(cands, key=lambda c: (c[0], c[1]))
            if iou > 0.5:
                best[d["det_id"]] = (t["line_no"], iou)
    winners = {}
    for d in sorted(kept, key=lambda d: (-d["conf"], d["det_id"])):
        if d["det_id"] in best:
            key = (d["model"], d["image_id"], d["cls"], best[d["det_id"]][0])
            if key not in winners:
                winners[key] = d["det_id"]
    won = {v: best[v] for v in winners.values()}
    got = {r["det_id"]: r for r in detection.match_detections(spark, sf01).collect()}
    assert got.keys() == {d["det_id"] for d in kept}
    thresholds = detection.IOU_THRESHOLDS
    for det_id, r in got.items():
        if det_id in won:
            line_no, iou = won[det_id]
            assert r["line_no"] == line_no and r["iou"] == pytest.approx(iou)
            assert r["correct"] == [iou > t for t in thresholds]
        else:
            assert r["line_no"] is None and not any(r["correct"])


def test_detection_ap_and_summary_match_numpy(spark, sf01):
    matched = [r.asDict() for r in detection.matched_detections(spark, sf01).collect()]
    truth = detection.valid_truth(spark, sf01).collect()
    n_gt = {}
    for t in truth:
        n_gt[t["cls"]] = n_gt.get(t["cls"], 0) + 1
    ap = {(r["model"], r["cls"], r["iou_threshold"]): r["ap"] for r in detection.detection_ap(spark, sf01).collect()}
    models = {m["model"] for m in matched}
    for m in models:
        for c, n in n_gt.items():
            dets = [d for d in matched if d["model"] == m and d["cls"] == c]
            for k, thr in enumerate(detection.IOU_THRESHOLDS):
                want = _area_under_best_precision([d["correct"][k] for d in dets], [d["conf"] for d in dets], n) if dets else 0.0
                assert ap[(m, c, thr)] == pytest.approx(want, abs=1e-9)
    summary = {r["model"]: r for r in detection.detection_summary(spark, sf01).collect()}
    for m in models:
        per_cls = [np.mean([ap[(m, c, t)] for t in detection.IOU_THRESHOLDS]) for c in n_gt]
        assert summary[m]["map"] == pytest.approx(float(np.mean(per_cls)))
        assert summary[m]["map50"] == pytest.approx(float(np.mean([ap[(m, c, 0.5)] for c in n_gt])))
        assert summary[m]["targets"] == len(truth)


def test_exact_and_flat_boxes_have_overlap_measures(spark):
    from tidepool.operators.boxes import pair_metrics
    rows = [(1.0, 1.0, 4.0, 5.0) * 2, (1.0, 1.0, 1.0, 1.0) * 2]
    df = spark.createDataFrame(rows, ", ".join(f"{p}{c} double" for p in ("a_", "b_") for c in ("x1", "y1", "x2", "y2")))
    exact, flat = df.select(*[v.alias(k) for k, v in pair_metrics().items()]).collect()
    assert set(exact) == {1.0} and set(flat) == {0.0}


def test_summary_is_recorded_and_results_are_exported(spark, sf001):
    summary = detection.detection_summary(spark, sf001).collect()
    runs = spark.read.parquet(f"{shared_dir(spark)}/tidepool-runs").where("run_id like 'detection_summary-%' and text is null")
    recorded = dict(runs.select("metric", "value").collect())
    assert recorded == {f"{r['model']}.{m}": r[m] for r in summary for m in ("mp", "mr", "map50", "map")}
    kept = {r["det_id"]: r for r in detection.suppress_overlaps(spark, sf001).join(spark.read.parquet(sf001 + "/detections.parquet"), "det_id", "left_semi").collect()}
    exported = detection.export_coco_results(spark, sf001).collect()
    assert len(exported) == len(kept)
    nested = detection.nest_detections(spark, sf001).collect()
    readable = spark.read.parquet(sf001 + "/images.parquet").where("width > 0 and height > 0").count()
    models = spark.read.parquet(sf001 + "/detections.parquet").select("model").distinct().count()
    assert len(nested) == readable * models and all(len(json.loads(r["doc"])) == r["n"] for r in nested)


def test_confirmed_detections_are_some_of_all(spark, sf001):
    confirmed = detection.confirm_detections(spark, sf001)
    everything = spark.read.parquet(sf001 + "/detections.parquet").select(*confirmed.columns)
    assert 0 < confirmed.count() < everything.count() and confirmed.exceptAll(everything).isEmpty()
