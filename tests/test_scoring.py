import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidepool.operators import metrics as M
from tidepool.plans import scoring

NAMES = ["binary_metrics", "confusion_matrix", "classification_report", "roc_curve", "pr_curve", "roc_auc",
         "average_precision", "log_loss", "daily_model_quality", "multiclass_metrics", "one_vs_rest_metrics",
         "micro_average_metrics", "regression_metrics", "regression_fairness", "classification_fairness",
         "execution_dates", "label_probabilities"]


@pytest.mark.parametrize("name", NAMES)
def test_scoring_queries_match_sql(spark, sf01, name):
    assert_same(getattr(scoring, name)(spark, sf01), sf01, getattr(scoring, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["binary_metrics", "roc_auc", "average_precision", "label_probabilities"])
def test_scoring_queries_on_odd_tables(spark, data_root, name):
    odd = data_root + "/odd"
    assert_same(getattr(scoring, name)(spark, odd), odd, getattr(scoring, name.upper() + "_SQL"))


def test_worked_case_auc_and_ap(spark):
    rows = spark.createDataFrame([("m", 1, 0.9), ("m", 0, 0.6), ("m", 1, 0.6), ("m", 0, 0.2)],
                                 "g string, label int, prob double")
    assert M.roc_auc(rows, ["g"]).first()["roc_auc"] == pytest.approx(0.875)
    assert M.average_precision(rows, ["g"]).first()["average_precision"] == pytest.approx(5 / 6)


def test_one_class_gives_null_auc(spark):
    rows = spark.createDataFrame([("m", 1, 0.9), ("m", 1, 0.4)], "g string, label int, prob double")
    assert M.roc_auc(rows, ["g"]).first()["roc_auc"] is None


def test_running_sums_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    data = [(rnd.choice("ab"), rnd.randint(0, 30) / 10.0, i, rnd.randint(0, 5)) for i in range(400)]
    df = spark.createDataFrame(data, "g string, k double, id int, v int")
    from tidepool.operators.ordering import running_sums
    got = {r["id"]: r["cum_v"] for r in running_sums(df, ["g"], ["k", "id"], ["v"], descending=[True, False],
                                                      n_ranges=7).collect()}
    for g in "ab":
        rows = sorted([d for d in data if d[0] == g], key=lambda d: (-d[1], d[2]))
        total = 0
        for d in rows:
            total += d[3]
            assert got[d[2]] == total


def test_running_sums_with_a_dominant_value(spark):
    import random
    from tidepool.operators.ordering import running_sums
    rnd = random.Random(5)
    # a third of the rows share one value of the leading order column
    data = [("a", 0.5 if i % 3 == 0 else rnd.random(), i, rnd.randint(0, 3)) for i in range(900)]
    df = spark.createDataFrame(data, "g string, k double, id long, v int")
    out = running_sums(df, ["g"], ["k", "id"], ["v"], descending=[True, False], n_ranges=8)
    got = {r["id"]: r["cum_v"] for r in out.collect()}
    total = 0
    for d in sorted(data, key=lambda d: (-d[1], d[2])):
        total += d[3]
        assert got[d[2]] == total
    parts = out.groupBy().count().first()[0]
    assert parts == 900


def test_calibration_matches_sql(spark, sf01):
    assert_same(scoring.calibration_table(spark, sf01), sf01, scoring.CALIBRATION_TABLE_SQL)


def test_latency_percentiles_match_numpy(spark, sf01):
    import numpy as np
    p = spark.read.parquet(sf01 + "/predictions.parquet").dropDuplicates(["request_id"]) \
        .select("endpoint", "model_version", F.to_date(F.col("received_at")).alias("day"), "latency_ms").toPandas()
    got = {(r["endpoint"], r["model_version"], r["day"]): r for r in scoring.latency_percentiles(spark, sf01).collect()}
    for (e, m, d), g in p.groupby(["endpoint", "model_version", "day"]):
        r = got[(e, m, d)]
        x = g["latency_ms"].to_numpy()
        assert r["requests"] == len(x)
        for q, col in ((50, "p50_ms"), (90, "p90_ms"), (99, "p99_ms")):
            assert r[col] == pytest.approx(np.percentile(x, q, method="inverted_cdf"))
