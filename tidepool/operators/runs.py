"""Run histories: per-step metrics of training runs, and hyper-parameter trials.

A history is a table (run_id, step, metric, value); runs are independent, so
every window is partitioned by run (and epoch), whose length is the number of
recorded steps of one run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def final_metrics(history: DataFrame) -> DataFrame:
    """Each run's metrics at its last recorded step."""
    last = history.groupBy("run_id").agg(F.max("step").alias("step"))
    return history.join(last, ["run_id", "step"]).select("run_id", "step", "metric", "value")


def running_mean(history: DataFrame, by: Sequence[str] = ("run_id", "epoch"), order: str = "step",
                 value: str = "value") -> DataFrame:
    """Cumulative mean of ``value`` in step order, restarting for each ``by`` group (e.g. each epoch)."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return history.withColumn("running_mean", F.avg(value).over(w))


def best_step(history: DataFrame, metric: str, patience: int = 3, higher_is_better: bool = False) -> DataFrame:
    """Per run and step: best value so far, the step that reached it, and the step where
    ``patience`` steps in a row brought no strict improvement (null if it never happens)."""
    h = history.where(F.col("metric") == metric).select("run_id", "step", "value")
    w_prev = Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    best_before = F.max("value").over(w_prev) if higher_is_better else F.min("value").over(w_prev)
    better = (F.col("value") > best_before) if higher_is_better else (F.col("value") < best_before)
    h = h.withColumn("improved", F.col("value").isNotNull() & F.coalesce(better, F.lit(True)))
    h = h.withColumn("best_so_far", F.max("value").over(w_all) if higher_is_better else F.min("value").over(w_all))
    h = h.withColumn("best_step", F.max(F.when(F.col("improved"), F.col("step"))).over(w_all))
    streak_w = Window.partitionBy("run_id", "best_step").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    h = h.withColumn("streak", F.sum(F.when(F.col("improved"), 0).otherwise(1)).over(streak_w)).drop("since_best")
    stop = h.where(F.col("streak") >= patience).groupBy("run_id").agg(F.min("step").alias("stop_step"))
    return h.join(stop, "run_id", "left").select("run_id", "step", "value", "best_so_far", "best_step", "streak",
                                                 "stop_step")


def rank_trials(trials: DataFrame, weights: dict[str, float], params: Sequence[str], k: int = 5) -> DataFrame:
    """Distinct trials ranked by a weighted fitness; the top k, and their settings blended with
    weights equal to fitness above the lowest fitness among them."""
    fitness = sum(F.coalesce(F.col(m).cast("double"), F.lit(0.0)) * float(w) for m, w in weights.items())
    t = trials.distinct().withColumn("fitness", fitness)
    # a top-k report: the limit is the feature
    top = t.orderBy(F.col("fitness").desc(), *[F.col(p) for p in params]).limit(k)
    w = Window.orderBy(F.col("fitness").desc(), *[F.col(p) for p in params])
    ranked = top.withColumn("rank", F.row_number().over(w))
    lo = ranked.agg(F.min("fitness")).first()[0]
    wt = F.col("fitness") - F.lit(lo)
    blend = ranked.agg(*[F.try_divide(F.sum(wt * F.col(p)), F.sum(wt)).alias(p) for p in params], F.sum(wt).alias("_sw"))
    blend = blend.select(F.lit(0).alias("rank"), F.lit(None).cast("double").alias("fitness"),
                         *[F.when(F.col("_sw") > 0, F.col(p)).alias(p) for p in params])
    return ranked.select("rank", "fitness", *[F.col(p).cast("double").alias(p) for p in params]) \
                 .unionByName(blend.select("rank", "fitness", *[F.col(p).cast("double").alias(p) for p in params]))
