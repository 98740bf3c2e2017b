"""Type tests on JSON values held as Spark variants.

``schema_of_variant`` names a value's JSON type: NULL when the key is absent,
``VOID`` for an explicit ``null``, ``STRING``, ``BIGINT``/``INT``/...,
``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``ARRAY<...>`` or ``OBJECT<...>``.
The ``is_*`` tests are false, never NULL, for an absent key, so a failed test
can always drive a reject.
That lets a record be checked the way a strict schema validator would, which
``from_json`` cannot do (it coerces types and cannot tell absent from null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def field(value: Column, name: str) -> Column:
    """The variant at key ``name`` (NULL when absent)."""
    return F.variant_get(value, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON type name of a variant (NULL for SQL NULL, ``VOID`` for JSON null)."""
    return F.schema_of_variant(value)


def _is_kind(value: Column, prefix: str) -> Column:
    """Whether the value's JSON type starts with ``prefix``; false when absent."""
    return F.coalesce(kind(value).startswith(prefix), F.lit(False))


def is_object(value: Column) -> Column:
    return _is_kind(value, "OBJECT")


def is_absent(value: Column) -> Column:
    return value.isNull()


def is_null(value: Column) -> Column:
    return kind(value).eqNullSafe(F.lit("VOID"))


def is_string(value: Column) -> Column:
    return kind(value).eqNullSafe(F.lit("STRING"))


def is_number(value: Column) -> Column:
    k = kind(value)
    return F.coalesce(
        k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | k.startswith("DECIMAL"), F.lit(False)
    )


def is_string_array(value: Column) -> Column:
    """A JSON array whose elements are all strings (an empty array qualifies)."""
    items = F.try_variant_get(value, "$", "array<variant>")
    return _is_kind(value, "ARRAY") & F.coalesce(F.forall(items, lambda x: is_string(x)), F.lit(False))


def string_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<string>")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def whole_number(value: Column, target: str) -> Column:
    """An integer value from a JSON integer, a whole-number float, or a string
    holding an integer; NULL when it is none of these or does not fit ``target``."""
    as_double = F.try_variant_get(value, "$", "double")
    numeric = F.when(
        is_number(value) & (as_double == F.floor(as_double)),
        F.try_variant_get(value, "$", "decimal(38,0)"),
    )
    text = as_string(value)
    from_text = F.when(is_string(value) & text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("decimal(38,0)"))
    return F.coalesce(numeric, from_text).try_cast(target)


def number_value(value: Column) -> Column:
    """A float from a JSON number or a string holding one; NULL otherwise."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double")).when(
        is_string(value) & as_string(value).rlike(_NUMBER_TEXT), F.trim(as_string(value)).try_cast("double")
    )
