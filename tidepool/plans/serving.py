"""Batch inference with a caller's model: pre-process, predict in Arrow batches, post-process.

``predict_batch_udf`` loads the model once per Python worker and feeds it
NumPy batches, so an externally trained network plugs in the same way as the
built-in example below (the shell-type logistic model as plain matrices).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.plans.models import SHELL_MEASURES, _shell_type_fit
from tidepool.plans.monitoring import SHELL_REQUEST_FIELDS, parse_bodies
from tidepool.sources.tables import read_table


def batch_predict(df: DataFrame, make_predict_fn: Callable, input_cols: list[str], return_type: T.DataType,
                  batch_size: int = 1024, output: str = "raw") -> DataFrame:
    """Add ``output``: the caller's model applied to the matrix of ``input_cols`` in batches of ``batch_size`` rows."""
    udf = predict_batch_udf(make_predict_fn, return_type=return_type, batch_size=batch_size,
                            input_tensor_shapes=[[len(input_cols)]])
    return df.withColumn(output, udf(F.array(*[F.col(c).cast("double") for c in input_cols])))


def batch_predict_shell_requests(spark: SparkSession, root: str) -> DataFrame:
    """Shell-type probabilities and label for every readable shell request, scored in batches."""
    from tidepool.session import ship_package
    ship_package(spark)
    model, data, train, test, zcols = _shell_type_fit(spark, root)
    labels = list(model.stages[0].labels)
    lr = model.stages[-1]
    coef = lr.coefficientMatrix.toArray()
    icpt = lr.interceptVector.toArray()
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in SHELL_MEASURES],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in SHELL_MEASURES]).first()
    mean = np.array([stats[f"m_{c}"] for c in SHELL_MEASURES])
    std = np.array([stats[f"s_{c}"] or 0.0 for c in SHELL_MEASURES])

    def make_predict_fn():
        w, b, mu, sd = coef.copy(), icpt.copy(), mean.copy(), std.copy()

        def predict(x):
            z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1.0), 0.0)
            s = z @ w.T + b
            s = s - s.max(axis=1, keepdims=True)
            e = np.exp(s)
            return e / e.sum(axis=1, keepdims=True)

        return predict

    req = read_table(spark, root, "predictions").where(F.col("endpoint").isin("shell_type", "shell_weight")) \
        .dropDuplicates(["request_id"])
    parsed = parse_bodies(req.select("request_id", "body"), SHELL_REQUEST_FIELDS).where(F.col("error").isNull())
    complete = parsed.where(F.greatest(*[F.col(c).isNull().cast("int") for c in SHELL_MEASURES]) == 0)
    out = batch_predict(complete, make_predict_fn, SHELL_MEASURES, T.ArrayType(T.DoubleType()), output="probs")
    names = F.array(*[F.lit(x) for x in labels])
    best = F.array_position("probs", F.array_max("probs")).cast("int")
    return out.select("request_id", F.map_from_arrays(names, F.col("probs")).alias("class_probs"),
                      F.element_at(names, best).alias("predicted"))
