"""Users' formulas against Python's own arithmetic."""

from __future__ import annotations

import math

import pytest

from gridlens.functions.formulas import FormulaError, add_formulas

ROWS = [(1, 2000.0, 3.0), (2, -7.0, 2.0), (3, 7.0, -3.0), (4, 0.0, 5.0), (5, 5.5, 0.25), (6, 1e17, 3.0), (7, 0.3, 0.1)]
TEXTS = ["a * 2 // 1000", "(a + b) // 2", "-2 ** 2 + a % 7 * 3", "-a % b", "a / b - 1", "a // b", "a - b - 1", "2 ** 3 ** 2 / b",
         "abs(a - b) * 2", "min(a, b, 1) + max(a, 2)", "int(a / b)", "float(a) + 1e3", "a * 2 >= b", "-b < a < 100", "(a > b) * 2",
         "a // (b // (a % b + 10.5) + 0.5)"]


def test_formulas_equal_python(spark):
    df = spark.createDataFrame(ROWS, "k int, a double, b double")
    got = {r.k: r for r in add_formulas(df, {f"f{i}": t for i, t in enumerate(TEXTS)}).collect()}
    for k, a, b in ROWS:
        for i, text in enumerate(TEXTS):
            value = got[k][f"f{i}"]
            want = eval(text, {"a": a, "b": b})
            assert value is want or math.isclose(value, want, rel_tol=1e-12, abs_tol=1e-12), (text, a, b, value, want)


def test_totals_nulls_and_zero_divisors(spark):
    df = spark.createDataFrame([(1, 1.0, 0.0), (2, -1.0, 2.0), (3, None, 2.0)], "k int, a double, b double")
    formulas = {"s": "sum(a) + 1", "top": "max(a) - min(a)", "scaled": "sum(a * b)", "ratio": "a / b", "whole": "a // b", "rest": "a % b",
                "least": "min(a, b)", "share": "a / sum(a)", "halves": "round(b + 0.5)", "zero": "b ** -1"}
    got = {r.k: r.asDict() for r in add_formulas(df, formulas).collect()}
    assert got[1] == {"k": 1, "a": 1.0, "b": 0.0, "s": 1.0, "top": 2.0, "scaled": -2.0, "ratio": None, "whole": None, "rest": None,
                      "least": 0.0, "share": None, "halves": 1.0, "zero": None}
    assert got[3] == {"k": 3, "a": None, "b": 2.0, "s": 1.0, "top": 2.0, "scaled": -2.0, "ratio": None, "whole": None, "rest": None,
                      "least": None, "share": None, "halves": 3.0, "zero": 0.5}


@pytest.mark.parametrize("text", ["a +", "c + 1", "name + 1", "a if b else 1", "a.real", "[a]", "'x'", "exec(a)", "a and b", "True + 1", "a << 2",
                                  "sum(sum(a))", "abs(a, b)", "round(a, b)", "a in b", "a + " * 200 + "1", "__import__('os')", ""])
def test_other_formulas_are_rejected(spark, text):
    df = spark.createDataFrame([(1.0, 2.0, "x")], "a double, b double, name string")
    with pytest.raises(FormulaError):
        add_formulas(df, {"f": text})
