"""Forecasting how many units each catalog product will sell in a quarter.

All products share one linear model. For each product and quarter, it weighs
the units of the four quarters before, as shares of the year's total, and so
learns how much the last quarter counts against the others and how sales grow.
Products with more sales count for more in the fit. It learns from every
quarter, starting at any month, that ended before the forecast begins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUARTERS = ("q1", "q2", "q3", "q4")


def quarter_examples(catalog: DataFrame, monthly: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each product and quarter from ``first`` to ``last`` (first months): its units and those of the four before.

    ``monthly`` holds units by product and month. ``q1`` is the quarter just
    before. A product without sales has zeros.
    """
    starts = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    ahead = F.months_between("start", "month").cast("int")  # months from a sale to the quarter's first month
    counted = (
        monthly.withColumn("start", F.explode(F.filter(starts, lambda s: s.between(F.add_months("month", -2), F.add_months("month", 12)))))
        .groupBy("product_id", "start")
        .agg(
            F.sum(F.when(ahead <= 0, F.col("units"))).alias("units"),
            *(F.sum(F.when(ahead.between(3 * i + 1, 3 * i + 3), F.col("units"))).alias(c) for i, c in enumerate(QUARTERS)),
        )
    )
    grid = catalog.select("product_id").distinct().withColumn("start", F.explode(starts))
    return grid.join(counted, ["product_id", "start"], "left").fillna(0, subset=["units", *QUARTERS])


def _shares(examples: DataFrame) -> DataFrame:
    year = F.greatest(sum((F.col(c) for c in QUARTERS), F.lit(0)), F.lit(0))
    shares = {f"{c}_share": F.col(c) / (F.col("year") + 1) for c in QUARTERS}
    return examples.withColumn("year", year).withColumns(shares).withColumn("share", F.col("units") / (F.col("year") + 1))


def train_demand_model(examples: DataFrame) -> PipelineModel:
    features = VectorAssembler(inputCols=[f"{c}_share" for c in QUARTERS], outputCol="features")
    line = LinearRegression(labelCol="share", weightCol="year", fitIntercept=False, regParam=1e-4, predictionCol="predicted_share")
    return Pipeline(stages=[features, line]).fit(_shares(examples))


def product_demand_forecast(spark: SparkSession, catalog: DataFrame, monthly: DataFrame, out_dir: str, quarter: dt.date) -> DataFrame:
    """(product_id, predicted_units, actual_units) in the quarter from ``quarter`` for every catalog product.

    The forecast only uses months before it. Writes the model to ``model``,
    the forecast to ``forecast`` and its mean absolute error, with that of
    repeating the quarter before, to ``metrics`` under ``out_dir``.
    """
    begun = monthly.agg(F.min("month")).first()[0]
    first = min((dt.date(begun.year + 1, begun.month, 1) if begun else quarter), quarter)
    quarter_examples(catalog, monthly, first, quarter).write.parquet(f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples")
    past = examples.filter(F.add_months("start", 3) <= F.lit(quarter)).filter(" + ".join(QUARTERS) + " > 0")
    asked = _shares(examples.filter(F.col("start") == F.lit(quarter)))
    if past.isEmpty():  # nothing to learn from: the quarter before is repeated
        predicted = asked.withColumn("predicted_units", F.col("q1").cast("double"))
    else:
        model = train_demand_model(past)
        model.write().overwrite().save(f"{out_dir}/model")
        predicted = model.transform(asked).withColumn("predicted_units", F.greatest(F.col("predicted_share") * (F.col("year") + 1), F.lit(0.0)))
    predicted.select("product_id", "predicted_units", F.col("units").alias("actual_units"), "q1").write.parquet(f"{out_dir}/forecast")
    forecast = spark.read.parquet(f"{out_dir}/forecast")
    errors = (F.avg(F.abs(F.col(c) - F.col("actual_units"))).alias(n) for c, n in (("predicted_units", "mae"), ("q1", "baseline_mae")))
    forecast.agg(*errors).write.parquet(f"{out_dir}/metrics")
    return forecast.drop("q1")
