"""The table of zip prefixes: which name wins, and that joins keep every row once."""

from __future__ import annotations

from orderlens import run
from orderlens.operators.locations import location_dim
from orderlens.schemas import CUSTOMERS, GEOLOCATION, SELLERS
from orderlens.sources.raw import MarketData


def test_names_come_from_points_before_people(spark):
    # Made-up places: prefix 1 has points, 2 only people with a tie, 3 only a customer without a state.
    points = spark.createDataFrame([(1, -23.0, -46.0, "São  Paulo ", "sp"), (1, -23.0, -46.0, "São  Paulo ", "sp"), (1, -25.0, -48.0, "SAO PAULO", "SP"),
                                    (1, -24.0, -40.0, "osasco", "SP")], GEOLOCATION)
    customers = spark.createDataFrame([(f"c{n}", f"u{n}", zip_code, city, state) for n, (zip_code, city, state) in enumerate(
        [(1, "santos", "SP"), (1, "santos", "SP"), (1, "santos", "SP"), (2, "Óbidos", "PA"), (3, "nowhere", None)])], CUSTOMERS)
    sellers = spark.createDataFrame([("s", 2, "belem", "PA")], SELLERS)
    found = {r.zip_code_prefix: tuple(r)[1:] for r in location_dim(points, customers, sellers).collect()}
    assert found == {1: ("sao paulo", "SP", -24.0, -46.0, 3, 0), 2: ("belem", "PA", None, None, 1, 1), 3: (None, None, None, None, 1, 0)}
    assert location_dim(points.limit(0), customers.limit(0), sellers.limit(0)).collect() == []


def test_joins_keep_each_customer_once(spark, odd_dir):
    places, customers = run.location_dim_load(spark, odd_dir), MarketData(spark, odd_dir).customers
    assert customers.join(places, customers.customer_zip_code_prefix == places.zip_code_prefix).count() == customers.count()
