"""Users' formulas over the columns of a result, as Spark columns.

A formula is arithmetic text such as ``tonnes / sum(tonnes) * 100``. Python's
parser gives its structure, so precedence and brackets are the usual ones, and
only the listed operations are translated. Every number is a double. A null
operand or a zero divisor gives null.
"""

from __future__ import annotations

import ast
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.attach import attach_row

MAX_LENGTH = 500
TOTALS = {"sum": F.sum, "min": F.min, "max": F.max}
COMPARISONS = {ast.Lt: Column.__lt__, ast.LtE: Column.__le__, ast.Gt: Column.__gt__, ast.GtE: Column.__ge__,
               ast.Eq: Column.__eq__, ast.NotEq: Column.__ne__}
#: From here on every double is a whole number.
WHOLE_FROM = float(2 ** 53)


class FormulaError(ValueError):
    """A formula that is too long, does not parse, or uses a name or operation that is not allowed."""


def let(values: list[Column], body: Callable[..., Column]) -> Column:
    """body(*values) with each value computed once, however often body uses it."""
    bound = F.struct(*[v.alias(f"v{i}") for i, v in enumerate(values)])
    return F.transform(F.array(bound), lambda s: body(*[s[f"v{i}"] for i in range(len(values))]))[0]


def floor(x: Column) -> Column:
    return let([x], lambda v: F.when(F.abs(v) < WHOLE_FROM, F.floor(v).cast("double")).otherwise(v))


def modulo(a: Column, b: Column) -> Column:
    """Remainder with the sign of the divisor."""
    return let([F.try_mod(a, b), b], lambda r, n: F.when((r != 0) & ((r < 0) != (n < 0)), r + n).otherwise(r))


def floor_divide(a: Column, b: Column) -> Column:
    """Largest whole number not above a / b, also where the division itself would round up to the next one."""
    return let([a, b], lambda x, n: let([F.try_divide(x - modulo(x, n), n)], lambda q: F.when(F.abs(q) < WHOLE_FROM, F.rint(q)).otherwise(q)))


def power(a: Column, b: Column) -> Column:
    return let([a, b], lambda x, n: F.when((x != 0) | (n >= 0), F.pow(x, n)))


def extreme(pick: Callable[..., Column], values: list[Column]) -> Column:
    """Least or greatest of several values; null if one is null."""
    def body(*bound: Column) -> Column:
        known = bound[0].isNotNull()
        for v in bound[1:]:
            known = known & v.isNotNull()
        return F.when(known, pick(*bound))
    return let(values, body)


OPERATIONS = {ast.Add: Column.__add__, ast.Sub: Column.__sub__, ast.Mult: Column.__mul__, ast.Div: F.try_divide,
              ast.FloorDiv: floor_divide, ast.Mod: modulo, ast.Pow: power}


class Translator:
    """Turns formulas into columns and gathers the totals over all rows that they need."""

    def __init__(self, df: DataFrame):
        self.numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
        self.totals: dict[str, Column] = {}

    def translate(self, text: str) -> Column:
        if len(text) > MAX_LENGTH:
            raise FormulaError(f"formula has more than {MAX_LENGTH} characters")
        try:
            node = ast.parse(text.strip(), mode="eval").body
        except (SyntaxError, ValueError, RecursionError, MemoryError) as e:
            raise FormulaError(f"formula does not parse: {text!r}") from e
        return self.comparison(node) if isinstance(node, ast.Compare) else self.number(node)

    def comparison(self, node: ast.Compare) -> Column:
        """A comparison; a chain such as a < b < c holds if all of its parts do."""
        sides = [self.number(n) for n in (node.left, *node.comparators)]
        out = None
        for op, left, right in zip(node.ops, sides, sides[1:]):
            if type(op) not in COMPARISONS:
                raise FormulaError(f"{type(op).__name__} is not allowed in a formula")
            part = COMPARISONS[type(op)](left, right)
            out = part if out is None else out & part
        return out

    def number(self, node: ast.expr) -> Column:
        match node:
            case ast.Constant(value=int() | float()) if not isinstance(node.value, bool):
                try:
                    return F.lit(float(node.value))
                except OverflowError as e:
                    raise FormulaError("number too large") from e
            case ast.Name(id=name):
                if name not in self.numeric:
                    raise FormulaError(f"unknown or non-numeric column {name!r}")
                return F.col(f"`{name}`").cast("double")
            case ast.UnaryOp(op=ast.USub(), operand=x):
                return -self.number(x)
            case ast.UnaryOp(op=ast.UAdd(), operand=x):
                return self.number(x)
            case ast.BinOp(left=left, op=op, right=right) if type(op) in OPERATIONS:
                return OPERATIONS[type(op)](self.number(left), self.number(right))
            case ast.Compare():
                return self.comparison(node).cast("double")
            case ast.Call(func=ast.Name(id=name), args=args, keywords=[]) if args:
                return self.call(name, args)
        raise FormulaError(f"{type(node).__name__} is not allowed in a formula")

    def call(self, name: str, args: list[ast.expr]) -> Column:
        if name in TOTALS and len(args) == 1:
            if any(isinstance(n, ast.Call) and n.func.id in TOTALS for n in ast.walk(args[0]) if isinstance(getattr(n, "func", None), ast.Name)):
                raise FormulaError("a total may not contain another one")
            key = f"_total_{name}_{ast.unparse(args[0])}".replace("`", "").replace(".", "_")
            self.totals[key] = TOTALS[name](self.number(args[0])).alias(key)
            return F.col(f"`{key}`")
        if name == "round" and len(args) == 2:
            match args[1]:
                case ast.Constant(value=int() as places) if not isinstance(places, bool):
                    return F.round(self.number(args[0]), places)
            raise FormulaError("round takes a whole number of places")
        values = [self.number(a) for a in args]
        match name, len(values):
            case "min", _:
                return extreme(F.least, values)
            case "max", _:
                return extreme(F.greatest, values)
            case "abs", 1:
                return F.abs(values[0])
            case "round", 1:
                return F.round(values[0], 0)
            case "float", 1:
                return values[0]
            case "int", 1:
                return let(values, lambda v: F.signum(v) * floor(F.abs(v)))
        raise FormulaError(f"{name!r} is not allowed in a formula, or not with {len(values)} values")


def add_formulas(df: DataFrame, formulas: dict[str, str]) -> DataFrame:
    """Add one column per formula: a double, or a boolean for a comparison.

    Allowed are + - * / // % **, brackets, comparisons, numbers, numeric
    columns, abs, round (halves away from zero), int, float, and min and max of
    several values. sum, min and max of a single value run over all rows of df,
    nulls skipped: one partial aggregate, attached to every row.
    """
    translator = Translator(df)
    columns = {name: translator.translate(text) for name, text in formulas.items()}
    if translator.totals:
        df = attach_row(df, df.agg(*translator.totals.values()))
    return df.withColumns(columns).drop(*translator.totals)
