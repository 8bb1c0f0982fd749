import math

import pytest
from pyspark.sql import functions as F

from tidepool.plans import grid_outputs as G


def test_restored_corners_are_clipped_to_the_image(spark):
    imgs = spark.createDataFrame([(1, 1280, 960)], "image_id bigint, width int, height int")
    boxes = spark.createDataFrame([(1, 100.0, 116.0, 700.0, 216.0), (1, -50.0, 0.0, -10.0, 10.0)],
                                  "image_id bigint, x1 double, y1 double, x2 double, y2 double")
    got = sorted(tuple(r)[1:] for r in G.to_original_pixels(boxes, imgs).collect())
    assert got == [(0.0, 0.0, 0.0, 0.0), (200.0, 200.0, 1280.0, 400.0)]


def test_views_of_one_object_agree(spark, sf01):
    boxes = G.merge_augmented_views(spark, sf01).where("obj > 0.9 and model = 'det-v1'").select("image_id", "view", "cx", "cy")
    mirrored, plain = boxes.where("view = 1").alias("m"), boxes.where("view = 0").alias("p")
    gap = F.min(F.hypot(F.col("m.cx") - F.col("p.cx"), F.col("m.cy") - F.col("p.cy"))).alias("gap")
    gaps = mirrored.join(plain, "image_id").groupBy("image_id").agg(gap)
    assert gaps.approxQuantile("gap", [0.5], 0.01)[0] < 10


def _iou(a, b):
    w = min(a[2], b[2]) - max(a[0], b[0])
    h = min(a[3], b[3]) - max(a[1], b[1])
    inter = max(w, 0) * max(h, 0)
    return inter / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter)


def test_objects_match_a_plain_loop(spark, sf01):
    groups = {}
    for r in G.merge_augmented_views(spark, sf01).collect():
        box = (r["cx"] - r["w"] / 2, r["cy"] - r["h"] / 2, r["cx"] + r["w"] / 2, r["cy"] + r["h"] / 2)
        for k, score in enumerate(r["class_scores"]):
            if r["obj"] > 0.6 and r["obj"] * score > 0.6:
                groups.setdefault((r["model"], r["image_id"]), []).append((-r["obj"] * score, r["output_id"], k, box))
    want = set()
    for found in groups.values():
        kept = []
        for c in sorted(found):
            if all(_iou(c[3], other[3]) <= 0.5 for other in kept):
                kept.append(c)
        want |= {(c[1], c[2]) for c in kept[:300]}
    rows = G.detect_objects(spark, sf01).collect()
    assert len(rows) == len(want) and {(r["output_id"], r["cls"]) for r in rows} == want


def test_lost_answers_give_no_box(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/grid_outputs.parquet")
    assert G.decode_grid_outputs(spark, f"{data_root}/odd").count() == raw.where("logits is not null").count()


def test_mean_of_versions(spark, tmp_path):
    rows = [(1, 5, "a", 0, 8, 0, 1, 1, [1.0, 2.0]), (2, 5, "b", 0, 8, 0, 1, 1, [3.0, 6.0]), (3, 6, "a", 0, 8, 0, 1, 1, None)]
    spark.createDataFrame(rows, "output_id bigint, image_id bigint, model string, view int, stride int, anchor int, "
                                "cell_x int, cell_y int, logits array<double>").write.parquet(f"{tmp_path}/grid_outputs.parquet")
    got = G.ensemble_mean(spark, str(tmp_path)).collect()
    assert [(r["image_id"], r["logits"], r["models"]) for r in got] == [(5, [2.0, 4.0], 2)]


def test_centre_follows_cell_and_stride(spark, tmp_path):
    rows = [(1, 5, "a", 0, 16, 1, 3, 4, [0.0] * 8)]
    spark.createDataFrame(rows, "output_id bigint, image_id bigint, model string, view int, stride int, anchor int, "
                                "cell_x int, cell_y int, logits array<double>").write.parquet(f"{tmp_path}/grid_outputs.parquet")
    r = G.decode_grid_outputs(spark, str(tmp_path)).first()
    assert (r["cx"], r["cy"], r["w"], r["h"]) == (3.5 * 16, 4.5 * 16, 62.0, 45.0)
    assert r["obj"] == pytest.approx(1 / (1 + math.exp(0)))
