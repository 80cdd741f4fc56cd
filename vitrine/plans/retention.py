"""Learning which buyers will order again in the next quarter.

Each buyer's orders before a quarter (how many, how recent, how much) are set
against whether they ordered in it. A logistic regression learns this from the
four quarters before the one that is asked for, so it never sees that quarter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import month_start, parse_minute_time
from vitrine.operators.versions import latest_orders

FEATURES = ("log_orders", "log_half_year", "log_quarter", "log_revenue", "log_days_since")


def buyer_examples(orders: DataFrame, quarter: dt.date, earlier: int = 4) -> DataFrame:
    """For each buyer and quarter, what was known before it and whether they ordered in it.

    The quarters are the one from ``quarter`` and ``earlier`` ones before it.
    A buyer counts from their first order on. Orders without a buyer or a
    valid creation time are left out.
    """
    created = parse_minute_time("created_at")
    # A row for each buyer and month, so a buyer with very many orders weighs no more than others.
    monthly = (
        latest_orders(orders)
        .select("user_id", month_start(created).alias("month"), F.to_date(created).alias("day"), F.col("total").cast("double").alias("total"))
        .filter("user_id is not null and month is not null")
        .groupBy("user_id", "month")
        .agg(F.count("*").alias("n"), F.sum("total").alias("revenue"), F.max("day").alias("last_day"))
    )
    starts = F.array(*(F.add_months(F.lit(quarter), -3 * i) for i in range(earlier + 1)))
    ahead = F.months_between("start", "month").cast("int")  # months from an order to the quarter's first month
    before = ahead > 0

    def log_sum(of: str, *within: int) -> Column:
        counted = before & (ahead <= within[0]) if within else before
        return F.log1p(F.greatest(F.coalesce(F.sum(F.when(counted, F.col(of))), F.lit(0)), F.lit(0)).cast("double"))

    return (
        monthly.withColumn("start", F.explode(starts))
        .groupBy("user_id", "start")
        .agg(
            log_sum("n").alias("log_orders"),
            log_sum("n", 6).alias("log_half_year"),
            log_sum("n", 3).alias("log_quarter"),
            log_sum("revenue").alias("log_revenue"),
            F.log1p(F.datediff("start", F.max(F.when(before, F.col("last_day")))).cast("double")).alias("log_days_since"),
            F.bool_or(ahead.between(-2, 0)).alias("returned"),
        )
        .filter("log_orders > 0")
    )


def train_retention_model(examples: DataFrame) -> PipelineModel:
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = examples.withColumn("label", F.col("returned").cast("double"))
    return Pipeline(stages=[features, LogisticRegression(regParam=0.001, probabilityCol="chances")]).fit(labelled)


def repeat_purchase_model(spark: SparkSession, orders: DataFrame, out_dir: str, quarter: dt.date) -> DataFrame:
    """(user_id, probability, returned) for every buyer with an order before ``quarter``.

    Writes the model to ``model``, the result to ``buyers`` and, if some buyers
    returned and some did not, the share of such pairs that the probabilities
    rank rightly to ``metrics`` under ``out_dir``. Without any buyer in the
    quarters before, all probabilities are one half.
    """
    buyer_examples(orders, quarter).write.parquet(f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples")
    past, asked = examples.filter(F.col("start") < F.lit(quarter)), examples.filter(F.col("start") == F.lit(quarter))
    if past.isEmpty():
        scored = asked.withColumn("probability", F.lit(0.5))
    else:
        model = train_retention_model(past)
        model.write().save(f"{out_dir}/model")
        scored = model.transform(asked).withColumn("probability", vector_to_array("chances")[1])
    scored.select("user_id", "probability", "returned").write.parquet(f"{out_dir}/buyers")
    buyers = spark.read.parquet(f"{out_dir}/buyers")
    if buyers.select("returned").distinct().count() == 2:
        area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)
        ranked = area.evaluate(buyers.withColumn("label", F.col("returned").cast("double")))
        spark.createDataFrame([(ranked,)], "ranked_rightly double").write.parquet(f"{out_dir}/metrics")
    return buyers
