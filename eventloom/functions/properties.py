"""Schema-on-read access to the free-form JSON ``properties`` column.

The JSON text is parsed once per row into a VARIANT; each known key is then
read with its JSON type checked, so a number never masquerades as a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_properties(col: Column | str) -> Column:
    """JSON text -> VARIANT; null for unparsable text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c)


def key_path(key: str) -> str:
    """JSON path for a top-level key, safe for keys starting with ``$``."""
    return '$["' + key.replace('"', '\\"') + '"]'


def variant_type(v: Column, key: str) -> Column:
    """Type name of the key's value (STRING, BIGINT, DECIMAL(3,1), VOID, ...);
    null when the key is absent or ``v`` is not an object."""
    return F.schema_of_variant(F.try_variant_get(v, key_path(key), "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def string_prop(v: Column, key: str) -> Column:
    """The key's value when it is a JSON string, else ''."""
    return F.when(variant_type(v, key) == "STRING",
                  F.try_variant_get(v, key_path(key), "string")).otherwise(F.lit(""))


def is_numeric_type(t: Column) -> Column:
    return t.isin(*NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL")


def number_prop(v: Column, key: str) -> Column:
    """The key's value as a double when it is a JSON number, else null."""
    return F.when(is_numeric_type(variant_type(v, key)),
                  F.try_variant_get(v, key_path(key), "double"))


def decimal_prop(v: Column, key: str, precision: int = 20, scale: int = 6) -> Column:
    """The key's JSON number as an exact decimal (money), else null."""
    return F.when(is_numeric_type(variant_type(v, key)),
                  F.try_variant_get(v, key_path(key), f"decimal({precision},{scale})"))


def has_key(v: Column, key: str) -> Column:
    """Whether the object holds the key, whatever its value (null included)."""
    return F.coalesce(variant_type(v, key).isNotNull(), F.lit(False))
