"""The sellers nearest to each area where customers live.

Areas are zip prefixes. These have at most five digits, so however many
customers and sellers there are, no more than 100,000 places are compared. That
is why the sellers' places can be sent to every task, which compares them with
its share of the customers' places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.shipping import EARTH_RADIUS_KM, zip_places


def nearest_sellers(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sellers nearest to each zip prefix of customers, by great-circle distance.

    Returns ``customer_zip_code_prefix``, ``seller_rank`` from 1 (equal distances
    by seller id), ``seller_id``, ``distance_km`` and ``customers``, the distinct
    customers there. A prefix lies at the median position of its points. Prefixes
    without one are left out on both sides. Fewer than ``k`` sellers are all listed.
    """
    places = zip_places(geolocation)
    shops = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).dropna().distinct()
    # Of the sellers in one place, only the first k by id can be among the nearest k.
    place = Window.partitionBy("zip").orderBy("seller_id")
    shops = shops.withColumn("n", F.row_number().over(place)).filter(F.col("n") <= k).groupBy("zip").agg(F.collect_list("seller_id").alias("ids"))
    rows = shops.join(places, "zip").select("lat", "lng", "ids").collect()  # a row for each zip prefix at most
    found = customers.sparkSession.sparkContext.broadcast((np.radians([[r.lat, r.lng] for r in rows]).reshape(-1, 2), [r.ids for r in rows]))

    def nearest(lat: float, lng: float) -> list[tuple[float, str]]:
        at, ids = found.value
        north, east = (at[:, 0] - np.radians(lat)) / 2, (at[:, 1] - np.radians(lng)) / 2
        chord = np.sin(north) ** 2 + np.cos(np.radians(lat)) * np.cos(at[:, 0]) * np.sin(east) ** 2
        away = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(chord, 1)))
        farthest = np.partition(away, k - 1)[k - 1] if len(away) > k else np.inf
        return sorted((float(away[n]), seller) for n in np.flatnonzero(away <= farthest) for seller in ids[n])[:k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = [(row["zip"], n, seller, away, row["customers"]) for row in batch.to_pylist()
                      for n, (away, seller) in enumerate(nearest(row["lat"], row["lng"]), 1)]
            columns = zip(*listed, strict=True) if listed else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.int64()), strict=True)],
                                             ["customer_zip_code_prefix", "seller_rank", "seller_id", "distance_km", "customers"])

    homes = customers.groupBy(F.col("customer_zip_code_prefix").alias("zip")).agg(F.count_distinct("customer_id").alias("customers")).join(places, "zip")
    spread = homes.repartition(customers.sparkSession.sparkContext.defaultParallelism)  # few rows, but much work in each
    return spread.mapInArrow(run, "customer_zip_code_prefix int, seller_rank int, seller_id string, distance_km double, customers long")


# The same list in DuckDB's dialect, for tests: every distance computed.
NEAREST_SELLERS_SQL = """
WITH places AS (
  SELECT zip, median(lat) AS lat, median(lng) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation)
  WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY zip
), homes AS (
  SELECT customer_zip_code_prefix AS zip, count(DISTINCT customer_id) AS customers FROM shop_customers GROUP BY 1
), pairs AS (
  SELECT h.zip, s.seller_id, h.customers,
         2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)) AS km
  FROM homes h JOIN places a ON a.zip = h.zip, shop_sellers s JOIN places b ON b.zip = s.seller_zip_code_prefix
)
SELECT zip AS customer_zip_code_prefix, CAST(row_number() OVER (PARTITION BY zip ORDER BY km, seller_id) AS INT) AS seller_rank,
       seller_id, km AS distance_km, customers
FROM pairs QUALIFY seller_rank <= 5
"""
