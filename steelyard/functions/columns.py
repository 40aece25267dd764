"""Column helpers: JSON argument access, text clean-up and decimal rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from steelyard.sources.schemas import NUM, PRICE

_NUMERIC_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

# White space stripped by JavaScript's trim: any Unicode white space, line
# terminators and the byte-order mark (Java regex syntax).
_WHITE = r"[\p{IsWhite_Space}\uFEFF]"


def parse_args(args: Column) -> Column:
    """The command's JSON arguments as a variant; NULL when not valid JSON."""
    return F.try_parse_json(args)


def jfield(v: Column, key: str) -> Column:
    """Sub-variant at ``key``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$['{key}']", "variant")


def jkind(v: Column, key: str) -> Column:
    """JSON type name of ``key``: NULL absent, VOID for JSON null, else STRING, BIGINT, ..."""
    return F.schema_of_variant(jfield(v, key))


def jpresent(v: Column, key: str) -> Column:
    """True when ``key`` holds a non-null JSON value."""
    k = jkind(v, key)
    return k.isNotNull() & (k != F.lit("VOID"))


def jnumber(v: Column, key: str, dtype=NUM) -> Column:
    """Decimal value of a JSON number, or of a string holding a decimal number.

    Booleans, arrays, objects, junk text and 'NaN' give NULL.
    """
    k = jkind(v, key)
    return (F.when(k.rlike(_NUMERIC_KINDS), F.try_variant_get(v, f"$['{key}']", dtype.simpleString()))
            .when(k == F.lit("STRING"),
                  F.try_variant_get(v, f"$['{key}']", "string").try_cast(dtype.simpleString())))


def jnumber_ok(v: Column, key: str, dtype=NUM) -> Column:
    """True when ``key`` is absent, JSON null, or a valid number."""
    return ~jpresent(v, key) | jnumber(v, key, dtype).isNotNull()


def jtext(v: Column, key: str) -> Column:
    """Text of a JSON scalar at ``key`` (numbers and booleans as their text)."""
    return F.try_variant_get(v, f"$['{key}']", "string")


def jstring(v: Column, key: str) -> Column:
    """The value only when it is a JSON string; NULL otherwise."""
    return F.when(jkind(v, key) == F.lit("STRING"), jtext(v, key))


def jis_true(v: Column, key: str) -> Column:
    """True only for JSON true; false, null, absent or any other value is false."""
    return F.coalesce((jkind(v, key) == F.lit("BOOLEAN"))
                      & F.try_variant_get(v, f"$['{key}']", "boolean"), F.lit(False))


def jraw(v: Column, key: str) -> Column:
    """The JSON text of ``key``; NULL when absent or JSON null."""
    return F.when(jpresent(v, key), F.to_json(jfield(v, key)))


def trim_spaces(c: Column) -> Column:
    """SQL ``trim``: strip leading and trailing spaces only."""
    return F.btrim(c, F.lit(" "))


def trim_white(c: Column) -> Column:
    """Strip leading and trailing white space of any kind, as JavaScript's trim."""
    return F.regexp_replace(c, f"^{_WHITE}+|{_WHITE}+$", "")


def blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def is_blank(c: Column) -> Column:
    """NULL or empty once spaces are trimmed."""
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def clamp0(c: Column) -> Column:
    """``greatest(coalesce(x, 0), 0)``."""
    return F.greatest(F.coalesce(c, F.lit(0).cast(NUM)), F.lit(0).cast(NUM))


def selling_price(materials: Column, labour: Column, overhead: Column, margin: Column) -> Column:
    """Price with the margin applied as a markup on cost, rounded half away from zero.

    Inputs are clamped first. ``cost * (100 + margin) / 100`` is written as a
    multiplication by 0.01 so the decimal scale stays exact.
    """
    cost = (clamp0(materials) + clamp0(labour) + clamp0(overhead)).cast("decimal(20,6)")
    pct = (F.lit(100).cast("decimal(9,4)") + clamp0(margin).cast("decimal(9,4)")).cast("decimal(10,4)")
    return F.round(cost * pct * F.lit("0.01").cast("decimal(3,2)"), 2).cast(PRICE)


def plain_decimal(c: Column) -> Column:
    """Decimal as plain text without trailing zeros or a trailing point."""
    s = c.cast("string")
    return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)
