"""Training, saving and evaluating the delivery-time model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import delivery

SPLIT = dt.date(2025, 1, 1)


def delivery_time_model(
    spark: SparkSession, orders: DataFrame, items: DataFrame, out_dir: str, split: dt.date = SPLIT
) -> DataFrame:
    """Train on orders created before ``split``, predict the rest, report the error.

    Writes the fitted model to ``out_dir/model``, the test predictions to
    ``out_dir/predictions`` and (model MAE, median-baseline MAE) to
    ``out_dir/metrics``; returns the predictions.
    """
    delivery.delivery_examples(orders, items).write.mode("overwrite").parquet(f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples")
    train, test = delivery.split_by_time(examples, split)
    model = delivery.train_delivery_model(train)
    model.write().overwrite().save(f"{out_dir}/model")
    delivery.predict_delivery(model, test).write.mode("overwrite").parquet(f"{out_dir}/predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions")
    median = train.agg(F.percentile_approx("actual_days", 0.5, 100_000)).scalar()
    scored.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias("mae"),
        F.avg(F.abs(median - F.col("actual_days"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n"),
    ).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return scored
