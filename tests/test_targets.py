"""Detector targets and random views against the same rules applied box by box."""

import math

import numpy as np

from tidepool.plans import targets

BOXES = "image_id long, line_no int, cls int, width int, height int, cx double, cy double, w double, h double"


def made_up_boxes(spark, n=300):
    rng = np.random.default_rng(4)
    rows = [(i // 3, i % 3, i % 2, 640, 480, *rng.random(2).tolist(), *(0.5 * rng.random(2) ** 2).tolist()) for i in range(n)]
    return rows, spark.createDataFrame(rows, BOXES)


def test_boxes_in_random_views(spark):
    rows, df = made_up_boxes(spark)
    views = {r.image_id: np.array(r["view"]) for r in targets.random_views(df.select("image_id", "width", "height").distinct(), tilt=0.0004).collect()}
    got = {(r.image_id, r.line_no): (r.x1, r.y1, r.x2, r.y2) for r in targets.augment_boxes(df, tilt=0.0004).collect()}
    zoom = {i: math.sqrt(abs(np.linalg.det(v))) for i, v in views.items()}
    assert 0.45 < min(zoom.values()) < 0.7 and 1.3 < max(zoom.values()) < 1.55
    for image, line, _, width, height, cx, cy, w, h in rows:
        corners = np.array([[(cx + i * w / 2) * width, (cy + j * h / 2) * height, 1] for i in (-1, 1) for j in (-1, 1)]) @ views[image].T
        corners = corners[:, :2] / corners[:, 2:]
        low, high = np.clip(corners.min(axis=0), 0, [width, height]), np.clip(corners.max(axis=0), 0, [width, height])
        sides = high - low
        kept = (image, line) in got
        if kept:
            assert np.allclose(got[image, line], [*low, *high])
            assert min(sides) > 2 and max(sides) < 20 * min(sides)
        else:
            assert min(sides) <= 2 or max(sides) >= 20 * min(sides) or sides.prod() <= 0.102 * w * width * h * height * zoom[image] ** 2


def test_an_unmoved_view_changes_nothing(spark):
    rows, df = made_up_boxes(spark, 30)
    still = targets.augment_boxes(df, degrees=0.0, shift=0.0, zoom=0.0, shear=0.0, mirrored=0.0).collect()
    for r in still:
        _, _, _, width, height, cx, cy, w, h = rows[3 * r.image_id + r.line_no]
        assert np.allclose([r.x1, r.x2], np.clip([(cx - w / 2) * width, (cx + w / 2) * width], 0, width))
    mirrored = {(r.image_id, r.line_no): r for r in targets.augment_boxes(df, degrees=0.0, shift=0.0, zoom=0.0, shear=0.0, mirrored=1.0).collect()}
    assert all(np.isclose(mirrored[r.image_id, r.line_no].x1, 640 - r.x2) for r in still) and len(still) == len(mirrored) > 10


def test_occluded_boxes_without_sending_masks_to_every_task(spark):
    rng = np.random.default_rng(4)
    corners = lambda n, longest: [[*map(float, c), *map(float, c + rng.integers(0, longest, 2))] for c in rng.integers(0, 500, (n, 2))]
    rows = [(i % 9, i, *c) for i, c in enumerate(corners(300, 60))]
    hiding = [(i % 8, i, *c) for i, c in enumerate(corners(60, 400))]
    boxes = spark.createDataFrame(rows, "image_id long, line_no int, x1 double, y1 double, x2 double, y2 double")
    masks = spark.createDataFrame(hiding, "image_id long, mask int, x1 double, y1 double, x2 double, y2 double")
    left = targets.drop_occluded_boxes(boxes, masks)
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()

    def hidden(box, mask) -> bool:
        (image, _, *b), (masked, _, *m) = box, mask
        sides = [min(b[k + 2], m[k + 2]) - max(b[k], m[k]) for k in (0, 1)]
        return image == masked and min(sides) > 0 and sides[0] * sides[1] / ((b[2] - b[0]) * (b[3] - b[1])) >= 0.6

    want = {box[1] for box in rows if not any(hidden(box, mask) for mask in hiding)}
    assert {r.line_no for r in left.collect()} == want and 0 < len(want) < 300
