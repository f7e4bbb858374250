"""Dataset ids, sector codes and request-body fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw sector codes of the delivered grid files and the sector ids used in
# dataset ids, in the order the inventory lists them.
RAW_SECTOR_IDS = {
    "TRANSPORT": "transport",
    "POWER_INDUSTRY": "power",
    "AGRICULTURE": "agriculture",
    "BUILDINGS": "buildings",
    "FUEL_EXPLOITATION": "fuel-exploitation",
    "IND_COMBUSTION": "ind-combustion",
    "IND_PROCESSES": "ind-processes",
    "WASTE": "waste",
}

LEVELS = ("city", "admin1", "country")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sector_id(raw: Column | str) -> Column:
    """Raw grid sector code to sector id (unknown codes are lower-cased)."""
    mapping = F.create_map(*[F.lit(x) for kv in RAW_SECTOR_IDS.items() for x in kv])
    c = _c(raw)
    return F.coalesce(mapping[c], F.lower(c))


def normalise_file_id(col: Column | str) -> Column:
    """Trim, lower-case and turn '_' into '-' (null stays null)."""
    c = F.regexp_replace(F.lower(F.regexp_replace(_c(col), r"^\s+|\s+$", "")), "_", "-")
    return c


def file_level(file_id: Column | str) -> Column:
    """Middle part of '{sector}-{level}-{grain}'."""
    return F.regexp_extract(_c(file_id), r"-(city|admin1|country)-(year|month)$", 1)


def file_sector(file_id: Column | str) -> Column:
    return F.regexp_extract(_c(file_id), r"^(.*)-(city|admin1|country)-(year|month)$", 1)


def file_grain(file_id: Column | str) -> Column:
    return F.regexp_extract(_c(file_id), r"-(city|admin1|country)-(year|month)$", 2)


# ---- request bodies (JSON text) -------------------------------------------

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_body(body: Column | str) -> Column:
    """VARIANT of a body that parses as one JSON object, else null."""
    v = F.try_parse_json(_c(body))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def body_ok(body: Column | str) -> Column:
    return parse_body(body).isNotNull()


def json_string(v: Column, path: str) -> Column:
    """String at ``path`` when it is a JSON string, else null."""
    item = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(item) == "STRING", F.variant_get(item, "$", "string"))


def json_int(v: Column, path: str) -> Column:
    """Integer at ``path`` when it is a JSON integer, else null."""
    item = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(item).isin(*_INT_TYPES), F.try_variant_get(item, "$", "int"))


def json_present(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant").isNotNull()
