"""Label cleaning expressions (byte-order marks, padding, missing names)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def clean(col: Column | str) -> Column:
    """Remove every U+FEFF and leading/trailing spaces and tabs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, BOM, ""), r"^[ \t]+|[ \t]+$", "")


def clean_or(col: Column | str, fill: str) -> Column:
    """clean(col), with null or empty text replaced by ``fill``."""
    c = clean(col)
    return F.when(c.isNull() | (c == ""), F.lit(fill)).otherwise(c)


def strip_blanks(col: Column | str) -> Column:
    """Trim spaces and tabs at both ends (codes are not BOM-cleaned)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def strip_ws(col: Column | str) -> Column:
    """Trim any white space at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def iso_code(col: Column | str) -> Column:
    """Upper-case trimmed code, '' when missing."""
    c = F.upper(strip_blanks(col))
    return F.when(c.isNull() | (c == ""), F.lit("")).otherwise(c)


def unknown_if_missing(col: Column | str) -> Column:
    return clean_or(col, "Unknown")
