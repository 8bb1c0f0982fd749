import pytest

from oracle import assert_same
from tidepool.plans import monitoring
from tidepool.plans.monitoring import CHURN_REQUEST_FIELDS, parse_bodies

NAMES = ["parse_churn_requests", "parse_shell_requests", "credit_score_lookup", "baseline_histograms"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_monitoring_queries_match_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    assert_same(getattr(monitoring, name)(spark, root), root, getattr(monitoring, name.upper() + "_SQL"))


def test_body_rules(spark):
    # request bodies made up for the test: quoted numbers, booleans, a cut-off body and a JSON array
    bodies = [("a", '{"State": "NY", "Area_Code": "415", "Intl_Plan": true, "Day_Mins": "12.5", "Day_Calls": 3.5}'),
              ("b", '{"State": "NY", "Area_Code": 41'), ("c", "[1, 2]"), ("d", '{"area_code": 408}')]
    df = spark.createDataFrame(bodies, "request_id string, body string")
    rows = {r["request_id"]: r for r in parse_bodies(df, CHURN_REQUEST_FIELDS).collect()}
    a = rows["a"]
    assert (a["state"], a["area_code"], a["intl_plan"], a["day_mins"], a["day_calls"], a["error"]) == \
        ("NY", 415, 1, 12.5, None, None)
    assert rows["b"]["error"] is not None and rows["b"]["state"] is None
    assert rows["c"]["error"] is not None
    assert rows["d"]["error"] is None and rows["d"]["area_code"] is None


def test_drift_is_zero_against_itself(spark):
    counts = spark.createDataFrame([("f", 1, 5), ("f", 2, 5), ("g", 3, 2)], "feature string, bin int, n long")
    out = {r["feature"]: r for r in monitoring.drift_measures(counts, counts).collect()}
    assert out["f"]["psi"] == pytest.approx(0.0) and out["f"]["max_cdf_gap"] == pytest.approx(0.0)
    assert out["g"]["missing_share"] == 0.0


def test_drift_finds_a_shift(spark):
    base = spark.createDataFrame([("f", 1, 50), ("f", 2, 50)], "feature string, bin int, n long")
    live = spark.createDataFrame([("f", 1, 10), ("f", 2, 80), ("f", -1, 10)], "feature string, bin int, n long")
    r = monitoring.drift_measures(base, live).first()
    assert r["live_n"] == 100 and r["missing_share"] == pytest.approx(0.1)
    assert r["max_cdf_gap"] == pytest.approx(0.4)
    assert r["psi"] > 0.3
