"""Where delivery time goes: by stage of an order, and by distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import elapsed_seconds, month_of
from orderlens.functions.ranks import medians
from orderlens.operators.orders import ORDERS_TRANSFORMED_SQL

STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transport": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}
EARTH_RADIUS_KM = 6371
BAND_KM = 100


def order_stage_times(current: DataFrame) -> DataFrame:
    """Orders, mean and median hours for each purchase month and stage of delivery.

    ``current`` has one row per order. An order counts in a stage when both its
    times are known; a stage that ends before it starts has a negative length.
    """
    stages = F.array(*(F.struct(F.lit(name).alias("stage"), elapsed_seconds(start, end).alias("seconds")) for name, (start, end) in STAGES.items()))
    lengths = (current.filter("order_purchase_timestamp is not null")
               .select(month_of("order_purchase_timestamp").alias("month"), F.explode(stages).alias("s")).select("month", "s.*"))
    found = medians(lengths, ["month", "stage"], "seconds", step=3600)
    return found.select("month", "stage", F.col("n").alias("orders"), (F.col("mean") / 3600).alias("mean_hours"), (F.col("median") / 3600).alias("median_hours"))


def zip_places(geolocation: DataFrame) -> DataFrame:
    """``zip``, ``lat`` and ``lng``: the median latitude and longitude of the distinct points of each zip prefix."""
    points = geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip"), "geolocation_lat", "geolocation_lng").dropna().distinct()
    axes = F.array(*(F.struct(F.lit(axis).alias("axis"), F.col(f"geolocation_{axis}").alias("degrees")) for axis in ("lat", "lng")))
    middle = medians(points.select("zip", F.explode(axes).alias("p")).select("zip", "p.*"), ["zip", "axis"], "degrees", step=0.01)
    return middle.groupBy("zip").agg(*(F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis) for axis in ("lat", "lng")))


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Distance on a sphere between two places given in degrees."""
    north, east = F.radians(other_lat - lat) / 2, F.radians(other_lng - lng) / 2
    chord = F.sin(north) ** 2 + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(east) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def delivery_by_distance(items: DataFrame, ot: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Shipments, delivery days, late share and freight for each 100 km between seller and customer.

    A shipment is a delivered order and one of its sellers. Repeated line rows
    count once. The band is NULL where a place is unknown. Shipments are summed
    per customer and seller, then per pair of zip prefixes, before they meet the
    next table, so a busy customer or seller is a few rows there.
    """
    lines = items.select("order_id", "order_item_id", "seller_id", "freight_value").distinct()
    freight = lines.groupBy("order_id", "seller_id").agg(F.sum("freight_value").alias("freight"))
    delivered = ot.filter("delivered_flag = 1").select("order_id", "customer_id", "delivery_time_days", "late_delivery_flag")
    measures = ["shipments", "days", "late", "freight", "priced"]
    pairs = freight.join(delivered, "order_id").groupBy("customer_id", "seller_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("delivery_time_days").alias("days"), F.sum("late_delivery_flag").alias("late"),
        F.sum("freight").alias("freight"), F.count("freight").alias("priced"))
    homes = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_zip")).distinct()
    shops = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from_zip")).distinct()
    routes = (pairs.join(homes, "customer_id", "left").join(shops, "seller_id", "left")
              .groupBy("from_zip", "to_zip").agg(*(F.sum(m).alias(m) for m in measures)))
    places = zip_places(geolocation)
    placed = (routes.join(places.toDF("from_zip", "from_lat", "from_lng"), "from_zip", "left")
              .join(places.toDF("to_zip", "to_lat", "to_lng"), "to_zip", "left"))
    distance = great_circle_km(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    bands = placed.groupBy((F.floor(distance / BAND_KM) * BAND_KM).cast("int").alias("band_km")).agg(*(F.sum(m).alias(m) for m in measures))
    return bands.select("band_km", "shipments", (F.col("days") / F.col("shipments")).alias("avg_delivery_days"),
                        (100.0 * F.col("late") / F.col("shipments")).alias("late_pct"),
                        F.try_divide(F.col("freight").cast("double"), F.col("priced")).alias("avg_freight"))


# The same reports in DuckDB's dialect, for tests.
ORDER_STAGE_TIMES_SQL = f"""
WITH stages AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, unnest(['approval', 'handover', 'transport']) AS stage,
         unnest([epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp),
                 epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at),
                 epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)]) / 3.6e9 AS hours
  FROM ({ORDERS_TRANSFORMED_SQL})
)
SELECT month, stage, count(*) AS orders, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM stages WHERE hours IS NOT NULL AND month IS NOT NULL GROUP BY month, stage
"""

DELIVERY_BY_DISTANCE_SQL = f"""
WITH places AS (
  SELECT zip, median(lat) AS lat, median(lng) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation)
  WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY zip
), freight AS (
  SELECT order_id, seller_id, sum(freight_value) AS freight
  FROM (SELECT DISTINCT order_id, order_item_id, seller_id, freight_value FROM order_lines) GROUP BY ALL
), shipments AS (
  SELECT o.delivery_time_days AS days, o.late_delivery_flag AS late, f.freight,
         2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)) AS km
  FROM ({ORDERS_TRANSFORMED_SQL}) o JOIN freight f ON f.order_id = o.order_id
  LEFT JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix AS zip FROM shop_customers) c ON c.customer_id = o.customer_id
  LEFT JOIN (SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip FROM shop_sellers) s ON s.seller_id = f.seller_id
  LEFT JOIN places a ON a.zip = s.zip LEFT JOIN places b ON b.zip = c.zip
  WHERE o.delivered_flag = 1
)
SELECT CAST(100 * floor(km / 100) AS INT) AS band_km, count(*) AS shipments, avg(days) AS avg_delivery_days,
       100.0 * sum(late) / count(*) AS late_pct, CAST(avg(freight) AS DOUBLE) AS avg_freight
FROM shipments GROUP BY ALL
"""
