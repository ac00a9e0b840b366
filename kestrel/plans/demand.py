"""Forecast of the units that each catalogue product will sell in the month after the known sales."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.sales import current_valid_sales, products, sales
from kestrel.session import scratch_path, write_once

FORECAST_MONTH = dt.date(2024, 12, 1)

# Each forecast looks back over a year, and the model learns from the forecasts of a year of earlier months.
MONTHS_BACK = 12
MONTHS_LEARNED = 12

# Mean monthly units over the last so many months.
SPANS = (3, 6, 12)


def month_examples(lines: DataFrame, catalogue: DataFrame, month: dt.date) -> DataFrame:
    """Per product and ``months_before`` the forecast month (0: that month itself): mean units of earlier months, and ``units``.

    Only sales dated before ``month`` count, so ``units`` is 0 for the month itself. Products and months without sales have 0.
    """
    ahead = F.lit(month.year * 12 + month.month) - (F.year("sale_date") * 12 + F.month("sale_date"))
    monthly = (
        lines.filter(F.col("sale_date") < F.lit(month))
        .withColumn("ahead", ahead)
        .filter(F.col("ahead") <= MONTHS_BACK + MONTHS_LEARNED)
        .groupBy("product_id", "ahead")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("sold"))
    )
    # A month's units tell about itself and about each of the months that look back on it.
    uses = monthly.withColumn("months_before", F.explode(F.sequence(F.greatest(F.lit(0), F.col("ahead") - MONTHS_BACK), "ahead")))
    age = F.col("ahead") - F.col("months_before")
    known = uses.groupBy("product_id", "months_before").agg(
        F.sum(F.when(age == 0, F.col("sold"))).alias("units"),
        *[F.sum(F.when((age > 0) & (age <= span), F.col("sold")) / span).alias(f"mean_{span}") for span in SPANS],
    )
    every = catalogue.select("product_id", F.explode(F.sequence(F.lit(0), F.lit(MONTHS_LEARNED))).alias("months_before"))
    numbers = ["units", *[f"mean_{span}" for span in SPANS]]
    return every.join(known, ["product_id", "months_before"], "left").select(
        "product_id", "months_before", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numbers]
    )


def forecast_units(lines: DataFrame, catalogue: DataFrame, month: dt.date, model_path: str) -> DataFrame:
    """``product_id`` and ``forecast_units`` for ``month``, by a regression saved under ``model_path`` and read back.

    The loss grows linearly for large errors, so that single large orders do not bend the model. With no units sold in any
    month learned from there is nothing to learn, and every forecast is 0.
    """
    examples = write_once(month_examples(lines, catalogue, month), "demand-examples")
    learned = examples.filter("months_before > 0")
    if learned.filter("units != 0").isEmpty():
        return examples.filter("months_before = 0").select("product_id", F.lit(0.0).alias("forecast_units"))
    features = VectorAssembler(inputCols=[f"mean_{span}" for span in SPANS], outputCol="features")
    regression = LinearRegression(labelCol="units", predictionCol="forecast_units", loss="huber", maxIter=100)
    Pipeline(stages=[features, regression]).fit(learned).save(model_path)
    return PipelineModel.load(model_path).transform(examples.filter("months_before = 0")).select("product_id", "forecast_units")


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that each catalogue product will sell in December 2024, forecast from the sales before it."""
    lines = current_valid_sales(sales(spark, data_dir))
    return forecast_units(lines, products(spark, data_dir), FORECAST_MONTH, scratch_path(spark, "demand-model"))
