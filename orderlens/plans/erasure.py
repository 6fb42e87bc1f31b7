"""Erase the personal data of people who have not bought for a long time.

The stored tables keep every row, customer id and state, so the reports keep
their figures. A later load from raw tables that still hold the data brings it back.
"""

from __future__ import annotations

from datetime import datetime
from hashlib import blake2b
from secrets import token_bytes

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.schemas import SPEC_BY_STORED
from orderlens.session import checkpointed
from orderlens.sources.csv import write_csv
from orderlens.sources.warehouse import Warehouse

ERASED = "erased-"  # how the pseudonyms of erased people begin
COMMENTS = ("review_comment_title", "review_comment_message")


def pseudonym(person: Column) -> Column:
    """A new name for each person; people who have one keep it.

    Names are hashed with a key that only this run's tasks know. It is part of a
    function, not of the plan, so it doesn't appear in plans or event logs either.
    """
    key = token_bytes(32)

    @F.pandas_udf(StringType())
    def hashed(people: pd.Series) -> pd.Series:
        return people.map(lambda p: ERASED + blake2b(p.encode(), key=key, digest_size=16).hexdigest(), na_action="ignore")

    return F.when(person.startswith(ERASED), person).otherwise(hashed(person))


def expired_customers(customers: DataFrame, orders: DataFrame, cutoff: datetime) -> DataFrame:
    """``customer_id`` and ``expired``: whether its person bought nothing at or after the cutoff, under any customer id.

    A customer id without a person is a person of its own.
    """
    recent = orders.filter(F.col("order_purchase_timestamp") >= F.lit(cutoff.isoformat()).cast("timestamp_ntz")).select("customer_id").distinct()
    ids = customers.select("customer_id", F.coalesce("customer_unique_id", "customer_id").alias("person")).distinct()
    active = ids.join(recent, "customer_id", "left_semi").select("person").distinct().withColumn("active", F.lit(True))
    return ids.join(active, "person", "left").groupBy("customer_id").agg(F.max("active").isNull().alias("expired"))


def _changed(table: DataFrame, listed: DataFrame, changes: dict[str, Column]) -> DataFrame:
    """The table with some columns changed in the rows whose key is listed."""
    marked = table.join(listed.withColumn("_listed", F.lit(True)), listed.columns[0], "left")
    return marked.withColumns({c: F.when(F.col("_listed"), new).otherwise(F.col(c)) for c, new in changes.items()}).select(table.columns)


def personal_data_erasure(spark: SparkSession, warehouse_root: str, cutoff: datetime, exports_root: str | None = None) -> DataFrame:
    """Erase the data of expired people in the stored customers and reviews, and in their CSV exports.

    Their zip prefix and city become NULL, their person id becomes a pseudonym, and
    reviews of their orders lose title and message. Returns each customer id with
    ``expired``, its place as now stored, and ``erased_reviews``. Running it again
    changes nothing, and after a stop it ends what was begun.
    """
    wh = Warehouse(spark, warehouse_root)
    customers, reviews = wh.recovered("customers_dim"), wh.recovered("reviews_fact")
    orders = wh.read("orders_fact")
    buyers = orders.select("order_id", "customer_id").distinct()
    commented = reviews.filter(" or ".join(f"{c} is not null" for c in COMMENTS)).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    comments = buyers.join(commented, "order_id").groupBy("customer_id").agg(F.sum("n").alias("n"))
    # Kept, as it can't be computed again once the tables are replaced. It holds no personal data.
    found = expired_customers(customers, orders, cutoff).join(comments, "customer_id", "left").select(
        "customer_id", "expired", F.when(F.col("expired"), F.coalesce("n", F.lit(0))).otherwise(0).alias("erased_reviews")).transform(checkpointed)

    expired = found.filter("expired").select("customer_id")
    nothing = F.lit(None)
    erased = {
        "reviews_fact": _changed(reviews, buyers.join(expired, "customer_id", "left_semi").select("order_id").distinct(), dict.fromkeys(COMMENTS, nothing)),
        "customers_dim": _changed(customers, expired, {"customer_unique_id": pseudonym(F.col("customer_unique_id")),
                                                       "customer_zip_code_prefix": nothing, "customer_city": nothing}),
    }
    for name, table in erased.items():
        write_csv(wh.rewrite(name, table), f"{exports_root or f'{warehouse_root}/_exports'}/{SPEC_BY_STORED[name].export}")
    stored = wh.read("customers_dim")
    if wh.has("customers"):  # the copy that was reloaded from the export
        wh.write("customers", stored)
    places = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    now = stored.groupBy("customer_id").agg(F.max(F.struct(*places)).alias("now"))
    return found.join(now, "customer_id").select("customer_id", "expired", *(f"now.{c}" for c in places), "erased_reviews")
