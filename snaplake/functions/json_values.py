"""Typed reads from untyped JSON text, with the warehouse's strict integer rule.

Documents are parsed once into Spark's VARIANT type. A member is then checked by its JSON type
(``schema_of_variant``), so a JSON string ``"12"`` or ``true`` is never silently taken as a number,
which a plain ``from_json`` or ``variant_get(..., 'int')`` would do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# JSON numbers come out of the variant parser as one of these types.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Wide enough for every int plus a fractional part to round exactly.
_EXACT_DECIMAL = "decimal(38,18)"


def parse_document(text: Column) -> Column:
    """JSON text to VARIANT; NULL for NULL or unparseable text."""
    return F.try_parse_json(text)


def json_member(doc: Column, name: str) -> Column:
    """A top-level member of a VARIANT object as VARIANT (SQL NULL when missing or not an object)."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(value)


def _is_number(value: Column) -> Column:
    return json_type(value).rlike(_NUMBER_TYPES)


def json_rounded(value: Column) -> Column:
    """A JSON number rounded half away from zero to DECIMAL(38,0); NULL for anything else
    (strings such as ``"12"``, booleans, JSON null, missing members, numbers beyond 10**20)."""
    return F.when(_is_number(value), F.round(F.try_variant_get(value, "$", _EXACT_DECIMAL), 0))


def int_in_range(rounded: Column) -> Column:
    """An integral DECIMAL as INT when it fits the int range, else NULL."""
    return F.when(rounded.between(INT_MIN, INT_MAX), rounded.cast("int"))


def json_int(value: Column) -> Column:
    """The integer rule for a VARIANT value.

    A JSON integer within the int range is taken; a number with a fraction is rounded half away
    from zero (2.5 gives 3, -2.5 gives -3) and taken when in range. Strings, booleans, JSON null,
    missing members and out-of-range numbers give NULL. For many values per row prefer
    :func:`json_rounded` then :func:`int_in_range` in two projections, so each value is read once.
    """
    return int_in_range(json_rounded(value))


def json_double(value: Column) -> Column:
    """A JSON number as double; NULL for anything else."""
    return F.when(_is_number(value), F.try_variant_get(value, "$", "double"))
