"""Unnesting and reshaping of nested records: field selection, struct lifting, flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.schemas import TITLE_FIELDS

# A struct field lifted into top-level columns, in place: aired -> aired_from, aired_to.
LIFTED = {"aired": [("from", "aired_from"), ("to", "aired_to")]}


def select_fields(
    element: Column,
    element_type: T.StructType,
    fields: list[str] = TITLE_FIELDS,
    lifted: dict[str, list[tuple[str, str]]] = LIFTED,
) -> list[Column]:
    """Columns for the listed fields present in a struct, in list order.

    Listed names absent from the struct are skipped; unlisted fields are dropped. A lifted field
    is replaced in place by its members (a NULL struct gives NULL members).
    """
    present = set(element_type.fieldNames())
    out: list[Column] = []
    for name in fields:
        if name not in present:
            continue
        if name in lifted:
            out.extend(element[name][member].alias(alias) for member, alias in lifted[name])
        else:
            out.append(element[name].alias(name))
    return out


def flatten_struct(
    df: DataFrame, column: str, sep: str = "_", keep: list[str] | None = None
) -> DataFrame:
    """Flatten a struct column recursively into top-level columns named by joined paths.

    Arrays and maps stay whole under their own joined name. Two leaves with the same joined name,
    or a leaf named like a kept column, raise ``ValueError`` before anything runs.
    """
    keep = keep or []
    field = df.schema[column]
    leaves: list[tuple[list[str], T.DataType]] = []

    def walk(path: list[str], dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(path + [f.name], f.dataType)
        else:
            leaves.append((path, dtype))

    walk([], field.dataType)
    names = [sep.join(path) for path, _ in leaves]
    taken = set(keep)
    for name in names:
        if name in taken:
            raise ValueError(f"flattened name {name!r} collides with another column")
        taken.add(name)
    cols = [F.col(k) for k in keep]
    for (path, _), name in zip(leaves, names):
        ref = F.col(column)
        for part in path:
            ref = ref.getField(part)
        cols.append(ref.alias(name))
    return df.select(*cols)


def explode_positions(df: DataFrame, array: str, keep: list[str], element: str = "e") -> DataFrame:
    """One row per array element with its 0-based position ``pos``; NULL or empty arrays give none."""
    return df.select(*keep, F.posexplode(array).alias("pos", element))


def parse_json_records(df: DataFrame, column: str, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Turn a column of JSON text records into typed columns (fields missing from a record are
    NULL; text that does not parse gives a row of NULLs)."""
    keep = keep or []
    return df.select(*keep, F.from_json(F.col(column), schema).alias("_r")).select(*keep, "_r.*")


def to_json_text(columns: list[str]) -> Column:
    """The listed columns as one JSON object, NULL members written out as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
