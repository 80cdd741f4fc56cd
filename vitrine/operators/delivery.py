"""Learning delivery time: days from order to delivery, predicted from the order.

Examples are delivered orders at their latest version with valid creation
and delivery times. Features come only from what is known when the order is
placed: creation month, the number of listed items, the order's line-item
count and units, and its total. The model (Spark ML) is trained on the older
orders and scored on the newer ones; both run as distributed Spark jobs.

The model is a ridge-regularised linear regression over the one-hot
creation month (seasonal peaks) and the order's size (listed items, lines,
units, total): few parameters, so it generalises from small histories and
trains in one pass of distributed summary statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import norm_status, parse_minute_time
from vitrine.operators.versions import latest_orders

FEATURES = ("month_v", "n_listed", "n_lines", "units", "total_d")


def delivery_examples(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, created, features..., actual_days) for delivered orders."""
    created = parse_minute_time("created_at")
    delivered = parse_minute_time("shipping_status_date_delivered")
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    listed = F.size(F.filter(F.split(F.coalesce("items", F.lit("")), ","), lambda p: F.trim(p) != ""))
    base = (
        latest_orders(orders)
        .select(
            "order_id",
            created.alias("created"),
            delivered.alias("delivered"),
            norm_status("shipping_status").alias("status"),
            listed.alias("n_listed"),
            F.col("total").cast("double").alias("total_d"),
        )
        .filter((F.col("status") == "delivered") & F.col("created").isNotNull() & F.col("delivered").isNotNull())
    )
    return (
        base.join(per_order, "order_id", "left")
        .fillna(0, subset=["n_lines", "units"])
        .fillna(0.0, subset=["total_d"])
        .select(
            "order_id",
            "created",
            F.month("created").alias("month"),
            "n_listed",
            "n_lines",
            "units",
            "total_d",
            (F.timestamp_diff("MINUTE", F.col("created"), F.col("delivered")) / F.lit(1440.0)).alias("actual_days"),
        )
    )


def delivery_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=["month"], outputCols=["month_v"], handleInvalid="keep"),
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="actual_days", regParam=0.01),
        ]
    )


def train_delivery_model(examples: DataFrame) -> PipelineModel:
    return delivery_pipeline().fit(examples)


def split_by_time(examples: DataFrame, split: dt.date) -> tuple[DataFrame, DataFrame]:
    boundary = F.lit(dt.datetime.combine(split, dt.time())).cast("timestamp_ntz")
    return examples.filter(F.col("created") < boundary), examples.filter(F.col("created") >= boundary)


def predict_delivery(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """(order_id, predicted_days, actual_days) for the given examples."""
    return model.transform(examples).select(
        "order_id", F.col("prediction").alias("predicted_days"), "actual_days"
    )

