"""Orderable keys packed into one DECIMAL(38,0).

"Pick the latest row per key, ties broken by another column" is a ``max_by`` over a tuple. A
struct-typed ordering forces a sort-based aggregate; packing the tuple into one exact decimal keeps
the aggregate hash-based with map-side partial aggregation, so a hot key is reduced before the
shuffle instead of landing whole in one task.

Each part is a non-negative integer below ``10**width``; NULL maps to 0, the lowest value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Part = tuple[Column, int]

_TS_OFFSET = 10**16  # unix micros of years 1653..2286 become positive, 17 digits
_DATE_OFFSET = 10**6  # unix days of years -770..4707 become positive, 7 digits
_INT_OFFSET = 2**31 + 1  # every int becomes 1..2**32, 10 digits


def ts_part(ts: Column) -> Part:
    """A TIMESTAMP as an ordering part (microsecond precision)."""
    micros = F.unix_micros(ts)
    return F.coalesce(micros.cast("decimal(38,0)") + F.lit(_TS_OFFSET), F.lit(0)), 17


def wall_clock_part(ts: Column) -> Part:
    """A TIMESTAMP_NTZ as an ordering part: its own microseconds, free of any time zone."""
    day = F.unix_date(F.to_date(ts)).cast("decimal(38,0)") * F.lit(86_400)
    second = day + F.hour(ts) * 3600 + F.minute(ts) * 60
    micros = (second + F.date_part(F.lit("SECOND"), ts)) * F.lit(1_000_000)
    return F.coalesce(micros.cast("decimal(38,0)") + F.lit(_TS_OFFSET), F.lit(0)), 17


def date_part(day: Column) -> Part:
    """A DATE as an ordering part."""
    return F.coalesce(F.unix_date(day).cast("decimal(38,0)") + F.lit(_DATE_OFFSET), F.lit(0)), 7


def int_part(value: Column) -> Part:
    """An INT as an ordering part."""
    return F.coalesce(value.cast("decimal(38,0)") + F.lit(_INT_OFFSET), F.lit(0)), 10


def descending(part: Part) -> Part:
    """Reverse a part's order (NULL becomes the highest value)."""
    col, width = part
    return F.lit(10**width - 1).cast("decimal(38,0)") - col, width


def packed_order(*parts: Part) -> Column:
    """One DECIMAL(38,0) that orders rows like the tuple of parts, first part most significant."""
    total = sum(width for _, width in parts)
    if total > 38:
        raise ValueError(f"ordering parts need {total} digits; at most 38 fit")
    out = None
    for col, width in parts:
        col = col.cast("decimal(38,0)")
        out = col if out is None else out * F.lit(10**width).cast("decimal(38,0)") + col
    return out.cast("decimal(38,0)")
