"""Column-level helpers. All are compositions of built-in Spark expressions (JVM side, codegen)."""

from snaplake.functions.dates import (
    date_partition_text,
    epoch_millis,
    iso_date_ok,
    parse_iso_date,
    start_of_day,
    utc_day,
    utc_wall_clock,
)
from snaplake.functions.evaluation import evaluate_once
from snaplake.functions.json_values import (
    int_in_range,
    json_double,
    json_int,
    json_member,
    json_rounded,
    json_type,
    parse_document,
)
from snaplake.functions.ordering import (
    date_part,
    descending,
    int_part,
    packed_order,
    ts_part,
    wall_clock_part,
)
from snaplake.functions.responses import outcome_of
from snaplake.functions.urls import request_url

__all__ = [
    "date_part",
    "date_partition_text",
    "descending",
    "epoch_millis",
    "evaluate_once",
    "int_in_range",
    "int_part",
    "iso_date_ok",
    "json_double",
    "json_int",
    "json_member",
    "json_rounded",
    "json_type",
    "outcome_of",
    "packed_order",
    "parse_document",
    "parse_iso_date",
    "request_url",
    "start_of_day",
    "ts_part",
    "wall_clock_part",
    "utc_day",
    "utc_wall_clock",
]
