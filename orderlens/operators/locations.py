"""One clean row for each zip prefix.

The raw points name a place many times and in many spellings, so a report that
joins them counts its rows again and again. Joined to this table, every customer
and seller stays one row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.operators.shipping import zip_places


@F.pandas_udf(StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Each accented letter as its letter followed by its accents."""
    return text.str.normalize("NFD")


def plain_city(city: Column) -> Column:
    """A city's name in lower case, without accents, surrounding spaces or repeated inner spaces."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(decomposed(city), r"\p{M}+", "")), " +", " "))


def location_dim(geolocation: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """City, state, position, customers and sellers of every zip prefix in any of the three tables.

    City and state are the pair on most of the prefix's points; where it has no
    point, on most of its customers and sellers with a state. Ties go to the first
    city, then state. The position is the median of the distinct points. All four
    are NULL where nothing tells them. Repeated rows count once; rows without a
    zip prefix are left out.
    """
    points = geolocation.distinct().select(F.col("geolocation_zip_code_prefix").alias("zip"), F.lit(0).alias("source"), F.col("geolocation_city").alias("city"),
                                           F.col("geolocation_state").alias("state"), F.lit(None).cast("string").alias("customer_id"), F.lit(None).cast("string").alias("seller_id"))
    homes = customers.distinct().select("customer_zip_code_prefix", F.lit(1), "customer_city", "customer_state", "customer_id", F.lit(None).cast("string"))
    shops = sellers.distinct().select("seller_zip_code_prefix", F.lit(1), "seller_city", "seller_state", F.lit(None).cast("string"), "seller_id")
    people = homes.union(shops).toDF(*points.columns)

    spellings = points.union(people.filter("state is not null")).groupBy("zip", "source", "city", "state").agg(F.count(F.lit(1)).alias("n"))
    names = spellings.groupBy("zip", "source", plain_city(F.col("city")).alias("city"), F.upper(F.trim("state")).alias("state")).agg(F.sum("n").alias("n"))
    named = names.groupBy("zip").agg(F.min(F.struct("source", -F.col("n"), "city", "state")).alias("name"))
    # Without repeated ids, so that the counts below are distinct ones.
    ids = points.union(people).select("zip", "customer_id", "seller_id").distinct()
    counts = ids.filter("zip is not null").groupBy("zip").agg(F.count("customer_id").alias("customers"), F.count("seller_id").alias("sellers"))
    return counts.join(named, "zip", "left").join(zip_places(geolocation), "zip", "left").select(
        F.col("zip").alias("zip_code_prefix"), "name.city", "name.state", F.col("lat").alias("latitude"), F.col("lng").alias("longitude"), "customers", "sellers")


# The same table in DuckDB's dialect, for tests.
LOCATION_DIM_SQL = """
WITH points AS (SELECT DISTINCT * FROM geolocation), homes AS (SELECT DISTINCT * FROM shop_customers), shops AS (SELECT DISTINCT * FROM shop_sellers),
named AS (
  SELECT geolocation_zip_code_prefix AS zip, 0 AS source, geolocation_city AS city, geolocation_state AS state FROM points
  UNION ALL SELECT customer_zip_code_prefix, 1, customer_city, customer_state FROM homes WHERE customer_state IS NOT NULL
  UNION ALL SELECT seller_zip_code_prefix, 1, seller_city, seller_state FROM shops WHERE seller_state IS NOT NULL
), counted AS (
  SELECT zip, source, trim(regexp_replace(lower(strip_accents(city)), ' +', ' ', 'g')) AS city, upper(trim(state)) AS state, count(*) AS n
  FROM named GROUP BY ALL
), best AS (
  SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY zip ORDER BY source, n DESC, city, state) = 1
), places AS (
  SELECT zip, median(lat) AS lat, median(lng) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation) GROUP BY zip
), zips AS (
  SELECT geolocation_zip_code_prefix AS zip FROM points UNION SELECT customer_zip_code_prefix FROM homes UNION SELECT seller_zip_code_prefix FROM shops
)
SELECT zip AS zip_code_prefix, city, state, lat AS latitude, lng AS longitude,
       (SELECT count(DISTINCT customer_id) FROM homes WHERE customer_zip_code_prefix = zips.zip) AS customers,
       (SELECT count(DISTINCT seller_id) FROM shops WHERE seller_zip_code_prefix = zips.zip) AS sellers
FROM zips LEFT JOIN best USING (zip) LEFT JOIN places USING (zip)
"""
