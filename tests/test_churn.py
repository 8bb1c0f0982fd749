import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tidepool.plans import churn


@pytest.mark.parametrize("name", ["call_usage_pivot", "churn_features", "churn_by_state", "custserv_value_counts",
                                  "churn_holdout_split", "churn_three_way_split", "subscriber_sample"])
def test_churn_queries_match_sql(spark, sf01, name):
    sql = {"churn_holdout_split": churn.HOLDOUT_SPLIT_SQL, "churn_three_way_split": churn.THREE_WAY_SPLIT_SQL}.get(
        name, getattr(churn, name.upper() + "_SQL", None))
    assert_same(getattr(churn, name)(spark, sf01), sf01, sql)


def test_odd_tables_match_sql(spark, data_root):
    odd = data_root + "/odd"
    assert_same(churn.churn_features(spark, odd), odd, churn.CHURN_FEATURES_SQL)
    assert_same(churn.call_usage_pivot(spark, odd), odd, churn.CALL_USAGE_PIVOT_SQL)


def test_flags_and_usage_rules(spark):
    subs = spark.createDataFrame(
        [(1, " ny ", 408, "Yes ", "no", None, 2, "YES"), (2, None, 415, None, "yes", 3, None, "no"),
         (3, "ZZ", 999, "maybe", None, 1, 1, None)],
        "user_id bigint, state string, area_code int, intl_plan string, vmail_plan string, vmail_message int, "
        "custserv_calls int, churn string")
    calls = spark.createDataFrame(
        [(1, "Day", 2.0), (1, "Day", 2.0), (1, "Day", float("nan")), (1, "DAY", 5.0), (1, None, 1.0),
         (1, "Intl", None), (9, "Eve", 1.0)], "user_id bigint, call_type string, duration double")
    wide = {r["user_id"]: r for r in churn.churn_feature_table(subs, calls).collect()}
    a = wide[1]
    assert (a["churn"], a["intl_plan"], a["vmail_plan"], a["vmail_message"]) == (1, 1, 0, 0)
    assert (a["day_mins"], a["day_calls"]) == (4.0, 2)
    assert (a["intl_mins"], a["intl_calls"]) == (0.0, 0)
    assert a["state_NY"] == 1 and a["area_code_408"] == 1
    c = wide[3]
    assert sum(c[f"state_{s}"] for s in churn.STATES) == 0
    assert sum(c[f"area_code_{x}"] for x in churn.AREA_CODES) == 0
    assert 9 not in wide
    pivot = {r["user_id"]: r for r in churn.call_usage(calls).collect()}
    assert pivot[1]["intl_calls"] is None and pivot[1]["intl_mins"] is None
    assert pivot[9]["eve_calls"] == 1


def test_split_is_disjoint_complete_and_layout_independent(spark, sf01):
    a = churn.churn_holdout_split(spark, sf01)
    rows = a.collect()
    n = len(rows)
    assert len({r["user_id"] for r in rows}) == n
    assert sum(r["split"] == "test" for r in rows) == -(-n // 5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["user_id"]: r["split"] for r in churn.churn_holdout_split(spark, sf01).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert b == {r["user_id"]: r["split"] for r in rows}


def test_usage_histogram_counts_every_subscriber(spark, sf01):
    h = churn.usage_distribution_by_churn(spark, sf01)
    n_subs = spark.read.parquet(sf01 + "/subscribers.parquet").count()
    per_feature = h.groupBy("feature").agg(F.sum("n").alias("n")).collect()
    assert len(per_feature) == 4 and all(r["n"] == n_subs for r in per_feature)
    assert h.where("bin < 1 or bin > 10").count() == 0


def test_usage_histogram_matches_numpy(spark, sf01):
    import numpy as np
    wide = churn.churn_feature_table(spark.read.parquet(sf01 + "/subscribers.parquet"),
                                     spark.read.parquet(sf01 + "/calls.parquet")).toPandas()
    got = {(r["feature"], r["churn"], r["bin"]): r for r in churn.usage_distribution_by_churn(spark, sf01).collect()}
    for f in churn.CONTINUOUS_USAGE:
        lo, hi = wide[f].min(), wide[f].max()
        edges = np.linspace(lo, hi, 11)
        for c in (0, 1):
            v = wide.loc[wide["churn"] == c, f].to_numpy()
            counts, _ = np.histogram(v, edges)
            for b in range(10):
                r = got[(f, c, b + 1)]
                assert r["n"] == counts[b]
            if len(v):
                assert got[(f, c, 1)]["mean"] == pytest.approx(v.mean())
                assert got[(f, c, 1)]["std"] == pytest.approx(v.std())


def test_large_sample_path_equals_top_n(spark, sf01):
    small = {r["user_id"] for r in churn.subscriber_sample(spark, sf01, n=300).collect()}
    import tidepool.plans.churn as c
    hashed = spark.read.parquet(sf01 + "/subscribers.parquet").withColumn("_h", c.seeded_hash(42, "user_id"))
    big = {r["user_id"] for r in c.global_position(hashed, [], ["_h", "user_id"], name="_pos")
           .where("_pos <= 300").collect()}
    assert small == big
