"""How many days an order will take to arrive, told at purchase.

Delivery times are skewed: most orders take a few days, some take weeks. The
model is linear in their logarithm, so it predicts the middle of what is likely
and not a mean that the slow ones pull up. Fitting adds up one small matrix over
all learning orders, whatever their number.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import elapsed_seconds
from orderlens.operators.shipping import great_circle_km, zip_places

NUMBERS = ["promised", "distance", "sellers"]


def purchase_facts(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """What is known of each order when it is placed, as features of a model.

    Returns ``order_id``, ``state`` (of the customer), ``month`` (of purchase, 1 to
    12), and as logarithms the ``promised`` days, the ``distance`` in km to the
    farthest seller and the number of ``sellers``. A missing state is "unknown", and numbers are
    NULL where something is missing. Only the customer, the purchase time and the
    promised date of an order row are read, taken over all its versions, so later
    news of an order changes nothing.
    """
    placed = orders.groupBy("order_id").agg(F.max("customer_id").alias("customer_id"), F.min("order_purchase_timestamp").alias("purchased"),
                                            F.max("order_estimated_delivery_date").alias("promised_at"))
    places = zip_places(geolocation)
    homes = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip"), F.upper(F.trim("customer_state")).alias("state")).distinct()
    homes = homes.join(places.toDF("zip", "lat", "lng"), "zip", "left").drop("zip")
    shops = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).distinct().join(places.toDF("zip", "from_lat", "from_lng"), "zip", "left").drop("zip")
    shipped = items.select("order_id", "seller_id").distinct().join(shops, "seller_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("sellers"), F.collect_set(F.when(F.col("from_lat").isNotNull(), F.struct("from_lat", "from_lng"))).alias("origins"))
    known = placed.join(shipped, "order_id", "left").join(homes, "customer_id", "left")
    farthest = F.array_max(F.transform("origins", lambda at: great_circle_km(at["from_lat"], at["from_lng"], F.col("lat"), F.col("lng"))))
    return known.select(
        "order_id", F.coalesce(F.nullif("state", F.lit("")), F.lit("unknown")).alias("state"), F.month("purchased").cast("string").alias("month"),
        _log(elapsed_seconds("purchased", "promised_at") / 86400).alias("promised"), _log(farthest).alias("distance"), _log(F.col("sellers")).alias("sellers"))


def _log(number: Column) -> Column:
    return F.log1p(F.greatest(number.cast("double"), F.lit(0.0)))


def _filled(facts: DataFrame) -> DataFrame:
    """Missing numbers as 0, each with a mark that it was missing."""
    return facts.withColumns({**{f"no_{n}": F.col(n).isNull().cast("double") for n in NUMBERS}, **{n: F.coalesce(n, F.lit(0.0)) for n in NUMBERS}})


def learn_delivery_times(facts: DataFrame, delivered: DataFrame, cutoff: datetime) -> PipelineModel:
    """A model of delivery days from orders that were both placed and delivered before ``cutoff``.

    ``facts`` is what :func:`purchase_facts` returns; ``delivered`` has ``order_id``
    and the times of purchase and delivery. Store the model with ``save`` and read
    it with ``PipelineModel.load``.
    """
    cut = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    past = delivered.filter((F.col("order_purchase_timestamp") < cut) & (F.col("order_delivered_customer_date") < cut))
    rows = _filled(facts).join(past.select("order_id", _log(F.col("delivery_time_days")).alias("days")), "order_id")
    if rows.isEmpty():
        raise ValueError(f"no order was delivered before {cutoff}, so there is nothing to learn from")
    texts = ["state", "month"]
    return Pipeline(stages=[
        StringIndexer(inputCols=texts, outputCols=[f"{t}_number" for t in texts], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{t}_number" for t in texts], outputCols=[f"{t}_flags" for t in texts], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, *(f"no_{n}" for n in NUMBERS), *(f"{t}_flags" for t in texts)], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="days", predictionCol="log_days", regParam=1e-3, solver="normal"),
    ]).fit(rows)


def predict_delivery_times(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """``order_id`` and ``predicted_days`` (never missing or below 0) of each order."""
    return model.transform(_filled(facts)).select("order_id", F.greatest(F.expm1("log_days"), F.lit(0.0)).alias("predicted_days"))
