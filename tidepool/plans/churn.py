"""Churn: subscriber and call tables to the churn label and 66 model features.

The call table is the big one.  It is aggregated per caller first (one
conditional-aggregate pass with map-side partial aggregation, so a caller
with a tenth of all calls costs nothing extra), and only then joined to the
subscriber table, one row to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import clean_double, seeded_hash, yes_flag
from tidepool.operators.encode import indicator
from tidepool.operators.ordering import global_position
from tidepool.operators.reshape import to_long
from tidepool.session import shared_dir
from tidepool.sources.files import write_parquet
from tidepool.sources.tables import read_table, tables_version

# Call types pivoted into usage features, as spelled in the call records.
CALL_TYPES = ["Day", "Eve", "Night", "Intl"]
# Area codes of the subscriber base.
AREA_CODES = [408, 415, 510]
# Two-letter codes of the 50 US states and DC, alphabetical.
STATES = (
    "AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS MT NC ND "
    "NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY"
).split()

USAGE_COLUMNS = [f"{t.lower()}_{m}" for t in CALL_TYPES for m in ("mins", "calls")]
MODEL_FEATURES = (
    ["intl_plan", "vmail_plan", "vmail_message", "custserv_calls"]
    + USAGE_COLUMNS
    + [f"area_code_{a}" for a in AREA_CODES]
    + [f"state_{s}" for s in STATES]
)
LABEL = "churn"
FEATURES_WITH_LABEL = [LABEL] + MODEL_FEATURES
CONTINUOUS_USAGE = [f"{t.lower()}_mins" for t in CALL_TYPES]


def call_usage(calls: DataFrame, fill_zero: bool = False) -> DataFrame:
    """Per caller: total minutes and number of non-null durations per call type.

    Undeclared or null call types add nothing, but their caller keeps a row.
    NaN durations count as missing.  Without ``fill_zero`` a caller with no
    usable call of a type gets null in both columns.
    """
    dur = clean_double("duration")
    aggs = []
    for t in CALL_TYPES:
        of_type = F.col("call_type") == F.lit(t)
        d = F.when(of_type, dur)
        total = F.sum(d)
        n = F.count(d)
        if fill_zero:
            aggs += [F.coalesce(total, F.lit(0.0)).alias(f"{t.lower()}_mins"), n.alias(f"{t.lower()}_calls")]
        else:
            aggs += [total.alias(f"{t.lower()}_mins"),
                     F.when(n > 0, n).alias(f"{t.lower()}_calls")]
    return calls.groupBy("user_id").agg(*aggs)


def encode_subscriber_columns(df: DataFrame, state: str = "state", area: str = "area_code") -> list:
    """State and area-code indicator expressions (state trimmed and upper-cased)."""
    st = F.upper(F.trim(F.col(state)))
    return ([indicator(area, a).alias(f"area_code_{a}") for a in AREA_CODES]
            + [indicator(st, s).alias(f"state_{s}") for s in STATES])


def churn_feature_table(subscribers: DataFrame, calls: DataFrame) -> DataFrame:
    """Wide churn table: user_id, the label and the 66 features in model order."""
    usage = call_usage(calls.select("user_id", "call_type", "duration"), fill_zero=True)
    subs = subscribers.select("user_id", "state", "area_code", "intl_plan", "vmail_plan",
                              "vmail_message", "custserv_calls", "churn")
    joined = subs.join(usage, "user_id", "left")
    return joined.select(
        "user_id",
        yes_flag("churn").alias("churn"),
        yes_flag("intl_plan").alias("intl_plan"),
        yes_flag("vmail_plan").alias("vmail_plan"),
        F.coalesce(F.col("vmail_message"), F.lit(0)).alias("vmail_message"),
        F.coalesce(F.col("custserv_calls"), F.lit(0)).alias("custserv_calls"),
        *[F.coalesce(F.col(c), F.lit(0.0 if c.endswith("mins") else 0)).alias(c) for c in USAGE_COLUMNS],
        *encode_subscriber_columns(joined),
    )


def churn_features(spark: SparkSession, root: str) -> DataFrame:
    """Churn label and 66 features per subscriber, long layout, written as Parquet in place of the last output for these tables."""
    wide = churn_feature_table(read_table(spark, root, "subscribers"), read_table(spark, root, "calls"))
    long = to_long(wide, "user_id", FEATURES_WITH_LABEL)
    path = write_parquet(long, f"{shared_dir(spark).rstrip('/')}/tidepool-output/churn_features/{tables_version(spark, root)}")
    return spark.read.parquet(path)


def dedupe_calls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct call rows (nulls equal nulls, NaN equals NaN) with how often each occurred."""
    calls = read_table(spark, root, "calls")
    return calls.groupBy("user_id", "call_type", "duration", "started_at").agg(F.count(F.lit(1)).alias("n"))


def call_usage_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Minutes and call counts per caller and declared call type (no zero fill)."""
    return call_usage(read_table(spark, root, "calls"))


def churn_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers and churners per cleaned state; states without a churner vanish."""
    subs = read_table(spark, root, "subscribers")
    per_state = subs.groupBy(F.upper(F.trim("state")).alias("state")).agg(
        F.count(F.lit(1)).alias("total"), F.sum(yes_flag("churn")).cast("bigint").alias("churned"))
    return (per_state.where(F.col("churned") > 0)
            .withColumn("churn_rate", F.col("churned") / F.col("total")))


def custserv_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each customer-service call count, zero-filled from 0 to the maximum."""
    subs = read_table(spark, root, "subscribers").select("custserv_calls").where(F.col("custserv_calls").isNotNull())
    counts = subs.groupBy("custserv_calls").agg(F.count(F.lit(1)).alias("n"))
    stats = subs.agg(F.max("custserv_calls").alias("mx"), F.count(F.lit(1)).alias("total")).first()
    if stats["mx"] is None:
        return spark.createDataFrame([], "custserv_calls int, n bigint, share double")
    domain = spark.range(0, int(stats["mx"]) + 1).select(F.col("id").cast("int").alias("custserv_calls"))
    total = int(stats["total"])
    return (domain.join(counts, "custserv_calls", "left")
            .select("custserv_calls", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .withColumn("share", F.col("n") / F.lit(float(total))))


def equal_width_bin(x, lo, hi, bins: int = 10):
    """Bin 1..bins of equal width over [lo, hi]; the maximum falls in the last bin.

    A constant range (lo == hi) puts every value in bin 1.
    """
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) / width).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))


def usage_distribution_by_churn(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width histograms of the four minutes features split by churn outcome."""
    wide = churn_feature_table(read_table(spark, root, "subscribers"), read_table(spark, root, "calls"))
    long = wide.select("churn", *CONTINUOUS_USAGE).unpivot("churn", CONTINUOUS_USAGE, "feature", "value")
    long = long.persist()
    ranges = long.groupBy("feature").agg(F.min("value").alias("lo_all"), F.max("value").alias("hi_all"))
    # Four rows, one per feature: a proven-small broadcast side.
    binned = long.join(F.broadcast(ranges), "feature").withColumn(
        "bin", equal_width_bin(F.col("value"), F.col("lo_all"), F.col("hi_all"), bins))
    counts = binned.groupBy("feature", "churn", "bin").agg(F.count(F.lit(1)).alias("n"))
    moments = long.groupBy("feature", "churn").agg(F.avg("value").alias("mean"),
                                                    F.stddev_pop("value").alias("std"))
    grid = (ranges.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("churn"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    width = (F.col("hi_all") - F.col("lo_all")) / F.lit(float(bins))
    out = (grid.join(counts, ["feature", "churn", "bin"], "left")
           .join(moments, ["feature", "churn"], "left")
           .select("feature", "churn", "bin",
                   (F.col("lo_all") + (F.col("bin") - 1) * width).alias("lo"),
                   F.when(F.col("bin") == bins, F.col("hi_all"))
                    .otherwise(F.col("lo_all") + F.col("bin") * width).alias("hi"),
                   F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "std"))
    return out


def _split_positions(spark: SparkSession, root: str, seed: int):
    subs = read_table(spark, root, "subscribers").select("user_id")
    hashed = subs.withColumn("_h", seeded_hash(seed, "user_id"))
    pos = global_position(hashed, [], ["_h", "user_id"], name="_pos")
    n = subs.count()
    return pos, n


def churn_holdout_split(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.2) -> DataFrame:
    """Seeded, partitioning-independent train/test split with ceil(fraction n) held out."""
    import math
    pos, n = _split_positions(spark, root, seed)
    n_test = math.ceil(fraction * n)
    return pos.select("user_id", F.when(F.col("_pos") <= n_test, "test").otherwise("train").alias("split"))


def churn_three_way_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded shuffle cut into train / valid / test at 70% and 90% of the count."""
    import math
    pos, n = _split_positions(spark, root, seed)
    a, b = math.floor(0.7 * n), math.floor(0.9 * n)
    return pos.select("user_id", F.when(F.col("_pos") <= a, "train")
                      .when(F.col("_pos") <= b, "valid").otherwise("test").alias("split"))


def subscriber_sample(spark: SparkSession, root: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Exactly n subscribers without replacement (all when fewer), by seeded hash."""
    subs = read_table(spark, root, "subscribers")
    hashed = subs.withColumn("_h", seeded_hash(seed, "user_id"))
    if n <= 100_000:
        # The sample size is the feature.  Spark plans this as a per-partition
        # top-n followed by one merge of at most n rows per partition.
        return hashed.orderBy("_h", "user_id").limit(n).drop("_h")
    # Large samples: keep positions 1..n of the range-split running count.
    return global_position(hashed, [], ["_h", "user_id"], name="_pos").where(F.col("_pos") <= n).drop("_h", "_pos")


# --- SQL statements of the same results, for DuckDB over the same tables ---

def _usage_sql_aggs(fill_zero: bool) -> str:
    parts = []
    for t in CALL_TYPES:
        d = f"CASE WHEN call_type = '{t}' AND NOT isnan(duration) THEN duration END"
        if fill_zero:
            parts.append(f"coalesce(sum({d}), 0) AS {t.lower()}_mins, count({d}) AS {t.lower()}_calls")
        else:
            parts.append(f"sum({d}) AS {t.lower()}_mins, nullif(count({d}), 0) AS {t.lower()}_calls")
    return ",\n  ".join(parts)


CALL_USAGE_PIVOT_SQL = f"""
SELECT user_id,
  {_usage_sql_aggs(False)}
FROM calls GROUP BY user_id
"""

CHURN_FEATURE_WIDE_SQL = f"""
WITH usage AS (SELECT user_id, {_usage_sql_aggs(True)} FROM calls GROUP BY user_id)
SELECT s.user_id,
  CASE WHEN lower(trim(s.churn)) = 'yes' THEN 1 ELSE 0 END AS churn,
  CASE WHEN lower(trim(s.intl_plan)) = 'yes' THEN 1 ELSE 0 END AS intl_plan,
  CASE WHEN lower(trim(s.vmail_plan)) = 'yes' THEN 1 ELSE 0 END AS vmail_plan,
  coalesce(s.vmail_message, 0) AS vmail_message,
  coalesce(s.custserv_calls, 0) AS custserv_calls,
  {", ".join(f"coalesce(u.{c}, 0) AS {c}" for c in USAGE_COLUMNS)},
  {", ".join(f"CASE WHEN s.area_code = {a} THEN 1 ELSE 0 END AS area_code_{a}" for a in AREA_CODES)},
  {", ".join(f"CASE WHEN upper(trim(s.state)) = '{st}' THEN 1 ELSE 0 END AS state_{st}" for st in STATES)}
FROM subscribers s LEFT JOIN usage u USING (user_id)
"""

CHURN_FEATURES_SQL = f"""
SELECT user_id, feature, CAST(value AS DOUBLE) AS value FROM (
  UNPIVOT ({CHURN_FEATURE_WIDE_SQL}) ON {", ".join(FEATURES_WITH_LABEL)} INTO NAME feature VALUE value)
"""

DEDUPE_CALLS_SQL = """
SELECT user_id, call_type, duration, started_at, count(*) AS n FROM calls
GROUP BY user_id, call_type, duration, started_at
"""

CHURN_BY_STATE_SQL = """
SELECT upper(trim(state)) AS state, count(*) AS total,
  sum(CASE WHEN lower(trim(churn)) = 'yes' THEN 1 ELSE 0 END)::BIGINT AS churned,
  sum(CASE WHEN lower(trim(churn)) = 'yes' THEN 1 ELSE 0 END) / count(*) AS churn_rate
FROM subscribers GROUP BY 1
HAVING sum(CASE WHEN lower(trim(churn)) = 'yes' THEN 1 ELSE 0 END) > 0
"""

CUSTSERV_VALUE_COUNTS_SQL = """
WITH v AS (SELECT custserv_calls FROM subscribers WHERE custserv_calls IS NOT NULL),
dom AS (SELECT range::INTEGER AS custserv_calls FROM range(0, (SELECT max(custserv_calls) + 1 FROM v)))
SELECT d.custserv_calls, count(v.custserv_calls)::BIGINT AS n,
  count(v.custserv_calls) / (SELECT count(*) FROM v) AS share
FROM dom d LEFT JOIN v USING (custserv_calls) GROUP BY d.custserv_calls
"""

HOLDOUT_SPLIT_SQL = """
WITH h AS (SELECT user_id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || user_id::VARCHAR), 1, 8))::BIGINT, user_id) AS pos
           FROM subscribers)
SELECT user_id, CASE WHEN pos <= ceil(0.2 * (SELECT count(*) FROM subscribers)) THEN 'test' ELSE 'train' END AS split FROM h
"""

THREE_WAY_SPLIT_SQL = """
WITH h AS (SELECT user_id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || user_id::VARCHAR), 1, 8))::BIGINT, user_id) AS pos
           FROM subscribers), n AS (SELECT count(*) AS n FROM subscribers)
SELECT user_id, CASE WHEN pos <= floor(0.7 * n) THEN 'train' WHEN pos <= floor(0.9 * n) THEN 'valid' ELSE 'test' END AS split
FROM h, n
"""

SUBSCRIBER_SAMPLE_SQL = """
SELECT * EXCLUDE (h) FROM (
  SELECT *, ('0x' || substr(md5('42:' || user_id::VARCHAR), 1, 8))::BIGINT AS h FROM subscribers)
ORDER BY h, user_id LIMIT 2000
"""
