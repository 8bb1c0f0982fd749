import pytest

from oracle import assert_same
from tidepool.plans import detection
DETECTION_QUERIES = ["top_detections_per_image", "normalise_detections", "clip_detections", "crop_regions"]


@pytest.mark.parametrize("name", DETECTION_QUERIES)
def test_detection_queries_match_sql(spark, sf01, name):
    assert_same(getattr(detection, name)(spark, sf01), sf01, getattr(detection, name.upper() + "_SQL"))
