"""Cache replay, answer scoring, anomalies and the map layer on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from gridlens.plans import metrics, questions, regions

FACTS = "file_id string, geo_id string, geo_name string, year int, month int, emissions_tonnes double"


def test_answers_are_scored_by_the_longest_served_name(spark, monkeypatch, tmp_path):
    """The questions and answers are made up for this test."""
    facts = spark.createDataFrame([
        ("power-country-year", "N", "Nor", 2010, None, 2e6), ("power-country-year", "N", "Nor", 2010, None, 2e6),
        ("power-city-year", "C", "﻿Nor Bay", 2010, None, 4e6), ("power-city-year", "D", "Nor Bay", 2010, None, 1e6),
        ("power-admin1-year", "Z", "Zero", 2010, None, 0.0), ("waste-country-year", "N", "Norland", 2010, None, 9e6)], FACTS)
    runs = [("simple", "power", "Power in Nor Bay in 2010?", "It was 2010: about 1,004.5 MtCO2, not 3 MtCO2"),
            ("simple", "power", "Power in Nor, 2010", "3 MtCO2"), ("simple", "power", "Power in Norland 2010", "3 MtCO2"),
            ("temporal", "power", "Nor 2010 and 2011", "3 MtCO2"), ("complex", "power", "Nor 2010", "3 MtCO2"),
            ("temporal", "power", "NOR in 2010 or 2010", None), ("simple", "power", "Nor 2012", "none"), ("simple", "power", "zero 2010", "1 MtCO2")]
    table = spark.createDataFrame([(k, "s", *r) for k, r in enumerate(runs)],
                                  "run_id long, system string, category string, sector string, question string, response string")
    monkeypatch.setattr(questions.tables, "question_runs", lambda spark, base: table)
    monkeypatch.setattr(questions.tables, "emission_facts", lambda spark, base: facts)
    got = {r.run_id: tuple(r)[2:] for r in questions.answer_scoring(spark, str(tmp_path)).collect()}
    none = (None,) * 6
    assert got == {
        0: ("scored", "power-city-year", "Nor Bay", 2010, 5.0, 1004.5, 19990.0), 1: ("scored", "power-country-year", "Nor", 2010, 2.0, 3.0, 50.0),
        2: ("no_data", None, None, 2010, None, 3.0, None), 3: ("manual", *none), 4: ("manual", *none),
        5: ("no_answer", "power-country-year", "Nor", 2010, 2.0, None, None), 6: ("no_data", "power-country-year", "Nor", 2012, None, None, None),
        7: ("scored", "power-admin1-year", "Zero", 2010, 0.0, 1.0, None)}


def test_a_spike_is_an_anomaly_in_any_unit(spark):
    def months(scale: float) -> set:
        rows = [("f", "g", 2000 + t // 12, t % 12 + 1, scale * (100 + t + 10 * (t % 12) + (500 if t in (40, 61) else 0))) for t in range(72)]
        df = spark.createDataFrame(rows, "file_id string, geo_id string, year int, month int, value double")
        return {(r.year, r.month) for r in metrics.anomalies(df, ["file_id", "geo_id"]).collect()}
    assert len(months(1.0)) == 3 and {(2003, 5), (2005, 2)} <= months(1.0) == months(1e-7)


def test_map_layer_keeps_served_outlines(spark):
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 1.0)]
    rings = spark.createDataFrame([("country", "N", "Nor", square), ("country", "N", "Aor", [(5.0, -1.0)]), ("city", "N", "Nor City", square),
                                   ("admin1", "A", "Away", square)], "layer string, region_id string, geo_name string, vertices array<struct<x:double,y:double>>")
    facts = spark.createDataFrame([("power-country-year", "N", "x", 2023, None, 2.0), ("power-country-year", "N", "x", 2023, None, 2.0),
                                   ("waste-country-year", "N", "x", 2023, None, 3.0), ("waste-country-year", "A", "x", 2023, None, 3.0),
                                   ("waste-admin1-month", "A", "x", 2023, 1, 3.0)], FACTS)
    got = {tuple(r) for r in regions.layer_of_served_regions(rings, facts, 2023).collect()}
    assert got == {("country", "N", "Aor", 2, 0.0, -1.0, 5.0, 1.0, 5.0), ("admin1", "A", "Away", 1, 0.0, 0.0, 2.0, 1.0, None)}
