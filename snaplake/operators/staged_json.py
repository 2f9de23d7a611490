"""Staged JSON text back into typed documents, and a census of what such text holds.

Both set records aside whose text is NULL, unreadable or no JSON object.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.evaluation import evaluate_once
from snaplake.functions.json_values import json_double, json_member, json_type, parse_document
from snaplake.schemas import COUNTERS


def _whole_number(value: Column) -> Column:
    """A JSON number written without fraction or exponent, as INT when it fits; else NULL."""
    return F.when(json_type(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def _bucket(element: Column) -> Column:
    members = [_whole_number(json_member(element, name)).alias(name) for name in ("score", "votes")]
    percentage = json_double(json_member(element, "percentage")).alias("percentage")
    return F.when(_is_object(element), F.struct(*members, percentage))


def _is_object(value: Column) -> Column:
    return json_type(value).startswith("OBJECT")


def parse_json_records(staging: DataFrame) -> DataFrame:
    """Every staged row as a typed document, with ``readable`` telling whether its text is an object.

    A member is taken only if its JSON type fits the column as it stands: nothing is rounded or
    converted, so ``"12"``, ``12.5`` and ``true`` are no counters. Misfits are NULL and leave the
    other members alone.
    """
    parsed = staging.select("anime_id", "load_date", parse_document(F.col("scores")).alias("_doc"))
    parsed = evaluate_once(parsed)
    buckets = F.try_variant_get(json_member(F.col("_doc"), "scores"), "$", "array<variant>")
    return parsed.select(
        "anime_id", "load_date",
        *[_whole_number(json_member(F.col("_doc"), c)).alias(c) for c in COUNTERS],
        F.transform(buckets, _bucket).alias("scores"),
        F.coalesce(_is_object(F.col("_doc")), F.lit(False)).alias("readable"),
    )


_KINDS = {dict: "struct", list: "array", str: "string", bool: "boolean", int: "bigint", float: "double", type(None): "null"}


def _object_of(text: str | None) -> dict | None:
    try:
        found = json.loads(text or "")
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def _count_kinds(document: dict, counts: Counter) -> None:
    """Count the kind of every value below ``document``, by path."""
    waiting = [("", document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, member) for name, member in value.items()]
        else:
            inner = [(f"{path}[]", element) for element in value]
        for at, member in inner:
            counts[at, _KINDS[type(member)]] += 1
        waiting += [(at, member) for at, member in inner if isinstance(member, (dict, list))]


def json_structure(texts: DataFrame) -> DataFrame:
    """The paths that occur in a column of JSON objects, with the type that fits all values there.

    Columns: path (members joined with ``.``, elements as ``[]``), type, mixed, filled, nulls. Kinds
    are counted within each task, so only paths are shuffled. Python's reader is used because it
    tells ``12`` from ``12.0``; text that :func:`parse_json_records` finds unreadable isn't counted.
    """
    text = F.col(f"`{texts.columns[0]}`")
    texts = texts.where(F.coalesce(_is_object(parse_document(text)), F.lit(False)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                document = _object_of(text)
                if document is not None:
                    _count_kinds(document, counts)
        rows = [(path.encode("utf-8", "replace").decode(), kind, n) for (path, kind), n in counts.items()]
        columns = list(zip(*rows)) or [[], [], []]
        types = (pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["path", "kind", "n"])

    some = F.col("kind") != "null"
    kinds = F.array_sort(F.collect_set(F.when(some, F.col("kind")))).alias("kinds")  # at most six
    per_path = texts.mapInArrow(counted, "path string, kind string, n long").groupBy("path").agg(
        kinds, F.coalesce(F.sum(F.when(some, F.col("n"))), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(F.when(~some, F.col("n"))), F.lit(0)).alias("nulls"),
    )
    numbers = F.col("kinds") == F.array(F.lit("bigint"), F.lit("double"))
    mixed = (F.size("kinds") > 1) & ~numbers
    kind = F.when(numbers, "double").when(mixed, "string").otherwise(F.get("kinds", F.lit(0)))
    return per_path.select("path", kind.alias("type"), mixed.alias("mixed"), "filled", "nulls")
