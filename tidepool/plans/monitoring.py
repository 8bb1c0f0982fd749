"""Request bodies to typed features, training baselines, and live-against-training drift.

Bins are frozen from the training baseline (a handful of rows per feature),
so live data is binned with a broadcast of a proven-small table and every
comparison is a grouped aggregate plus a join on (feature, bin).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.churn import CONTINUOUS_USAGE, churn_feature_table, equal_width_bin
from tidepool.sources.tables import read_table

# Churn request body fields, their column names and types, in model order.
CHURN_REQUEST_FIELDS = [
    ("State", "state", "string"), ("Area_Code", "area_code", "int"), ("Intl_Plan", "intl_plan", "int"),
    ("VMail_Plan", "vmail_plan", "int"), ("VMail_Message", "vmail_message", "int"),
    ("CustServ_Calls", "custserv_calls", "int"),
    ("Day_Mins", "day_mins", "double"), ("Day_Calls", "day_calls", "int"),
    ("Eve_Mins", "eve_mins", "double"), ("Eve_Calls", "eve_calls", "int"),
    ("Night_Mins", "night_mins", "double"), ("Night_Calls", "night_calls", "int"),
    ("Intl_Mins", "intl_mins", "double"), ("Intl_Calls", "intl_calls", "int"),
]
# Shell scoring request fields and their column names.
SHELL_REQUEST_FIELDS = [
    ("Type", "type", "string"), ("LongestShell", "longest_shell", "double"), ("Diameter", "diameter", "double"),
    ("Height", "height", "double"), ("WholeWeight", "whole_weight", "double"),
    ("ShuckedWeight", "shucked_weight", "double"), ("VisceraWeight", "viscera_weight", "double"),
    ("ShellWeight", "shell_weight", "double"),
]
DISCRETE = ["custserv_calls", "area_code"]
BASELINE_FEATURES = CONTINUOUS_USAGE + DISCRETE
N_BINS = 10


def typed_text(raw: Column, typ: str) -> Column:
    """A JSON field's text as ``typ``; numbers may be quoted, true/false read as 1/0."""
    if typ == "string":
        return raw
    num = (F.when(F.lower(raw) == "true", F.lit(1.0)).when(F.lower(raw) == "false", F.lit(0.0))
            .otherwise(raw.try_cast("double")))
    num = F.when(F.isnan(num), F.lit(None).cast("double")).otherwise(num)
    if typ == "int":
        return F.when(num == F.floor(num), num.try_cast("int"))
    return num


def parse_bodies(df: DataFrame, fields, body: str = "body", keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Typed columns from JSON bodies; bodies that are not a JSON object get an error and null fields.

    Each body is parsed once (``json_tuple`` pulls every field's text in one
    pass); the typed columns are then plain casts of those texts.
    """
    b = F.col(body)
    raw_names = [f"_raw{i}" for i in range(len(fields))]
    texts = df.select(*keep, F.json_object_keys(b).isNotNull().alias("_ok"),
                      F.json_tuple(b, *[src for src, _, _ in fields]).alias(*raw_names))
    cols = [F.when(F.col("_ok"), typed_text(F.col(r), typ)).alias(dst) for r, (_, dst, typ) in zip(raw_names, fields)]
    return texts.select(*keep, *cols, F.when(~F.col("_ok"), F.lit("body is not a readable JSON object")).alias("error"))


def _requests(spark: SparkSession, root: str, endpoints) -> DataFrame:
    p = read_table(spark, root, "predictions").where(F.col("endpoint").isin(*endpoints))
    return p.dropDuplicates(["request_id"])


def parse_churn_requests(spark: SparkSession, root: str) -> DataFrame:
    """Churn request bodies as typed feature columns in model order, with an error column."""
    return parse_bodies(_requests(spark, root, ["churn"]).select("request_id", "body"), CHURN_REQUEST_FIELDS)


def shell_requests(spark: SparkSession, root: str) -> DataFrame:
    return _requests(spark, root, ["shell_type", "shell_weight"]).select("request_id", "endpoint", "body")


def parse_shell_requests(spark: SparkSession, root: str) -> DataFrame:
    """Shell request bodies (numbers bare or quoted) as typed measurement columns."""
    return parse_bodies(shell_requests(spark, root), SHELL_REQUEST_FIELDS)


def requested_applicant(body: str = "body") -> Column:
    """The applicant id in a credit request's body, bare or quoted; null if it can't be read."""
    raw = F.when(F.json_object_keys(body).isNotNull(), F.get_json_object(F.col(body), "$.sk_id"))
    return F.when(F.regexp_like(raw, F.lit(r"^-?[0-9]+$")), raw.try_cast("bigint"))


def credit_score_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Applicant id asked for by each credit request and whether the feature store holds it."""
    ids = _requests(spark, root, ["credit"]).select("request_id", requested_applicant().alias("sk_id"))
    store = read_table(spark, root, "applications").select(F.col("sk_id_curr").alias("sk_id")).distinct() \
        .withColumn("found", F.lit(True))
    return ids.join(store, "sk_id", "left").select("request_id", "sk_id", F.coalesce("found", F.lit(False)).alias("found"))


# --- baselines and drift ---

def baseline_values(spark: SparkSession, root: str) -> DataFrame:
    """Training rows as (feature, value): the four minutes features and the two discrete ones."""
    subs = read_table(spark, root, "subscribers")
    wide = churn_feature_table(subs, read_table(spark, root, "calls")) \
        .join(subs.select("user_id", "area_code"), "user_id")
    return wide.select(*[F.col(c).cast("double").alias(c) for c in BASELINE_FEATURES]) \
               .unpivot([], BASELINE_FEATURES, "feature", "value")


def baseline_edges(values: DataFrame) -> DataFrame:
    """Per continuous feature its minimum and maximum (six rows at most)."""
    return values.where(F.col("feature").isin(*CONTINUOUS_USAGE)).groupBy("feature") \
                 .agg(F.min("value").alias("lo_all"), F.max("value").alias("hi_all"))


def bin_values(values: DataFrame, edges: DataFrame, bins: int = N_BINS) -> DataFrame:
    """Bin index per value: 1..bins inside the baseline range, 0 below, bins+1 above, -1 missing;
    discrete features use the value itself."""
    # edges has one row per continuous feature: a proven-small broadcast side.
    j = values.join(F.broadcast(edges), "feature", "left")
    v, lo, hi = F.col("value"), F.col("lo_all"), F.col("hi_all")
    cont = (F.when(v.isNull(), F.lit(-1)).when(v < lo, F.lit(0)).when(v > hi, F.lit(bins + 1))
             .otherwise(equal_width_bin(v, lo, hi, bins)))
    disc = F.when(v.isNull(), F.lit(-1)).otherwise(v.cast("int"))
    return j.withColumn("bin", F.when(lo.isNotNull(), cont).otherwise(disc).cast("int"))


def baseline_histogram_table(values: DataFrame, bins: int = N_BINS) -> DataFrame:
    edges = baseline_edges(values)
    b = bin_values(values, edges, bins)
    counts = b.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = edges.select("feature", "lo_all", "hi_all", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi_all") - F.col("lo_all")) / F.lit(float(bins))
    cont = grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", (F.col("lo_all") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, F.col("hi_all")).otherwise(F.col("lo_all") + F.col("bin") * width).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    disc = counts.where(F.col("feature").isin(*DISCRETE)).select(
        "feature", "bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), "n")
    return cont.unionByName(disc)


def value_histograms(values: DataFrame, bins: int = N_BINS) -> DataFrame:
    """Counts of each feature's values (feature, value) in equal bins between its least and greatest one.

    Missing values are counted in bin -1, whose edges are those of the whole range.
    """
    ranges = values.groupBy("feature").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    found = F.when(F.col("value").isNull(), -1).otherwise(equal_width_bin(F.col("value"), F.col("low"), F.col("high"), bins))
    width = (F.col("high") - F.col("low")) / bins
    inside = F.col("bin") > 0
    return values.join(ranges, "feature").withColumn("bin", found.cast("int")).groupBy("feature", "bin", "low", "high").agg(F.count("*").alias("n")) \
        .select("feature", "bin", F.when(inside, F.col("low") + (F.col("bin") - 1) * width).otherwise(F.col("low")).alias("lo"),
                F.when(inside, F.col("low") + F.col("bin") * width).otherwise(F.col("high")).alias("hi"), "n")


def baseline_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Training distribution of churn features: per value for discrete ones, per equal-width bin otherwise."""
    return baseline_histogram_table(baseline_values(spark, root))


def live_churn_values(spark: SparkSession, root: str) -> DataFrame:
    """Features of readable churn requests answered with status 200, as (feature, value)."""
    p = read_table(spark, root, "predictions").where((F.col("endpoint") == "churn") & (F.col("status") == 200))
    parsed = parse_bodies(p.dropDuplicates(["request_id"]), CHURN_REQUEST_FIELDS).where(F.col("error").isNull())
    return parsed.select(*[F.col(c).cast("double").alias(c) for c in BASELINE_FEATURES]) \
                 .unpivot([], BASELINE_FEATURES, "feature", "value")


def drift_measures(base_counts: DataFrame, live_counts: DataFrame, by: list[str] | None = None,
                   floor: float = 1e-6) -> DataFrame:
    """PSI, largest CDF gap and missing share from (by, feature, bin, n) counts of both sides."""
    by = list(by or [])
    bt = base_counts.groupBy("feature").agg(F.sum("n").alias("bn_tot"))
    lt = live_counts.groupBy(*by, "feature").agg(F.sum("n").alias("live_n"))
    b = base_counts.join(bt, "feature").select("feature", "bin", (F.col("n") / F.col("bn_tot")).alias("b"))
    lv = live_counts.join(lt, by + ["feature"]).select(*by, "feature", "bin", "live_n",
                                                      (F.col("n") / F.col("live_n")).alias("l"))
    keys = lt.select(*by, "feature", "live_n")
    # union of bins per (window, feature): baseline bins (small) against each live group.
    base_side = keys.join(b, "feature")
    both = base_side.join(lv.drop("live_n"), by + ["feature", "bin"], "full_outer")
    both = both.join(keys.withColumnRenamed("live_n", "_ln"), by + ["feature"], "left")
    bb = F.coalesce("b", F.lit(0.0))
    ll = F.coalesce("l", F.lit(0.0))
    rows = both.select(*by, "feature", "bin", F.col("_ln").alias("live_n"), bb.alias("b"), ll.alias("l"))
    live_share, base_share = F.greatest(F.col("l"), F.lit(floor)), F.greatest(F.col("b"), F.lit(floor))
    psi_term = (live_share - base_share) * F.log(live_share / base_share)
    w = Window.partitionBy(*by, "feature").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    cdf = rows.where(F.col("bin") != -1).select(*by, "feature", F.abs(F.sum("l").over(w) - F.sum("b").over(w)).alias("gap"))
    gaps = cdf.groupBy(*by, "feature").agg(F.max("gap").alias("max_cdf_gap"))
    agg = rows.groupBy(*by, "feature").agg(
        F.first("live_n").cast("bigint").alias("live_n"),
        F.sum(F.when(F.greatest(F.col("l"), F.col("b")) > 0, psi_term)).alias("psi"),
        F.sum(F.when(F.col("bin") == -1, F.col("l")).otherwise(F.lit(0.0))).alias("missing_share"))
    return agg.join(gaps, by + ["feature"], "left").select(*by, "feature", "live_n", "psi",
                                                           F.coalesce("max_cdf_gap", F.lit(0.0)).alias("max_cdf_gap"),
                                                           "missing_share")


def distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Whole live request log against the training baseline: PSI, largest CDF gap, missing share."""
    values = baseline_values(spark, root).persist()
    edges = baseline_edges(values)
    base = bin_values(values, edges).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    live = bin_values(live_churn_values(spark, root), edges).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    feats = spark.createDataFrame([(f,) for f in BASELINE_FEATURES], "feature string")
    out = drift_measures(base, live)
    return feats.join(out, "feature", "left").select(
        "feature", F.coalesce("live_n", F.lit(0)).cast("bigint").alias("live_n"), "psi", "max_cdf_gap", "missing_share")


# --- SQL statements of the same results, for DuckDB over the same tables ---

def _json_sql(field: str, typ: str) -> str:
    raw = f"json_extract_string(body, '$.{field}')"
    if typ == "string":
        return f"CASE WHEN ok THEN {raw} END"
    num = (f"(CASE WHEN lower({raw}) = 'true' THEN 1.0 WHEN lower({raw}) = 'false' THEN 0.0 "
           f"ELSE TRY_CAST({raw} AS DOUBLE) END)")
    num = f"(CASE WHEN ok AND NOT isnan({num}) THEN {num} END)"
    if typ == "int":
        return f"CASE WHEN {num} = floor({num}) THEN {num}::INTEGER END"
    return num


def _parse_sql(endpoints: str, fields) -> str:
    cols = ",\n  ".join(f"{_json_sql(src, typ)} AS {dst}" for src, dst, typ in fields)
    return f"""
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn FROM predictions
    WHERE endpoint IN ({endpoints})) WHERE rn = 1),
o AS (SELECT request_id, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS ok
      FROM p),
v AS (SELECT request_id, ok, CASE WHEN ok THEN body ELSE '{{}}' END AS body FROM o)
SELECT request_id,
  {cols},
  CASE WHEN NOT ok THEN 'body is not a readable JSON object' END AS error
FROM v
"""


PARSE_CHURN_REQUESTS_SQL = _parse_sql("'churn'", CHURN_REQUEST_FIELDS)
PARSE_SHELL_REQUESTS_SQL = _parse_sql("'shell_type', 'shell_weight'", SHELL_REQUEST_FIELDS)

CREDIT_SCORE_LOOKUP_SQL = """
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn FROM predictions
    WHERE endpoint = 'credit') WHERE rn = 1),
o AS (SELECT request_id, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS ok,
             body FROM p),
x AS (SELECT request_id, json_extract_string(CASE WHEN ok THEN body ELSE '{}' END, '$.sk_id') AS raw FROM o),
y AS (SELECT request_id, CASE WHEN regexp_matches(raw, '^-?[0-9]+$') THEN TRY_CAST(raw AS BIGINT) END AS sk_id FROM x)
SELECT request_id, sk_id, sk_id IS NOT NULL AND sk_id IN (SELECT sk_id_curr FROM applications) AS found FROM y
"""


def _baseline_sql() -> str:
    from tidepool.plans.churn import CHURN_FEATURE_WIDE_SQL
    cont = ", ".join(f"'{c}'" for c in CONTINUOUS_USAGE)
    return f"""
WITH wide AS ({CHURN_FEATURE_WIDE_SQL}),
t AS (SELECT {", ".join(f"w.{c}::DOUBLE AS {c}" for c in CONTINUOUS_USAGE)}, w.custserv_calls::DOUBLE AS custserv_calls,
             s.area_code::DOUBLE AS area_code FROM wide w JOIN subscribers s USING (user_id)),
v AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(BASELINE_FEATURES)}))),
e AS (SELECT feature, min(value) AS lo_all, max(value) AS hi_all FROM v WHERE feature IN ({cont}) GROUP BY feature),
b AS (SELECT v.feature, CASE WHEN e.hi_all = e.lo_all THEN 1
                  ELSE least(floor((v.value - e.lo_all) / ((e.hi_all - e.lo_all) / 10.0))::INTEGER + 1, 10) END AS bin
      FROM v JOIN e USING (feature)),
grid AS (SELECT feature, lo_all, hi_all, range::INTEGER AS bin FROM e, range(1, 11)),
cont AS (SELECT g.feature, g.bin, g.lo_all + (g.bin - 1) * (g.hi_all - g.lo_all) / 10.0 AS lo,
           CASE WHEN g.bin = 10 THEN g.hi_all ELSE g.lo_all + g.bin * (g.hi_all - g.lo_all) / 10.0 END AS hi,
           (SELECT count(*) FROM b WHERE b.feature = g.feature AND b.bin = g.bin) AS n FROM grid g),
disc AS (SELECT feature, value::INTEGER AS bin, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi, count(*) AS n FROM v
         WHERE feature IN ('custserv_calls', 'area_code') GROUP BY ALL)
SELECT * FROM cont UNION ALL SELECT * FROM disc
"""


BASELINE_HISTOGRAMS_SQL = _baseline_sql()
