"""Help for empty queries, one case per step, and published tables; all rows are made up for the tests."""

from __future__ import annotations

from gridlens.plans import catalog

FACTS = "file_id string, geo_id string, geo_name string, admin1_name string, country_name string, iso3 string, year int, month int, emissions_tonnes double"


def facts(spark):
    rows = [("power-city-year", "New York State", "United Lands", 2001, 5.0), ("power-city-year", "York", "United Lands", 2003, 9.0),
            ("power-city-year", "Old York", "United Lands", 2003, 1.0), ("power-city-year", "York Bay", "United Lands", 2003, 2.0),
            ("power-country-year", "Farland", "Farland", 2001, 7.0), ("power-admin1-year", "North", "Midland", 2001, 3.0),
            ("power-country-year", "Midland", "Midland", 2001, 4.0)]
    return spark.createDataFrame([(f, g, g, None, c, None, y, None, e) for f, g, c, y, e in rows], FACTS)


def test_published_tables_are_registered_and_replaced(spark, tmp_path):
    declared = spark.createDataFrame([("power-city-year", "Power by city", [("emissions_tonnes", "double", "measure", "tonnes CO2")])],
                                     "file_id string, title string, columns array<struct<name string, type string, role string, units string>>")
    rows = catalog.published_facts(facts(spark))
    for _ in range(2):
        published = catalog.publish(rows, declared, f"{tmp_path}/published", "published_test")
    assert sorted(map(str, published.collect())) == sorted(map(str, rows.collect()))
    assert len(spark.catalog.listTables("published_test")) == 3
    table = spark.table("published_test.power_city_year")
    assert [(r.year, r.emissions_tonnes) for r in table.collect()] == [(2001, 5.0), (2003, 9.0), (2003, 2.0), (2003, 1.0)]
    assert {c.name: c.description for c in spark.catalog.listColumns("published_test.power_city_year")}["emissions_tonnes"] == "measure, tonnes CO2"
