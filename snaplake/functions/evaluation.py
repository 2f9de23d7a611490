"""Evaluate a row's expressions exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with every column computed once per row before later steps.

    Catalyst pushes filters below projections by substituting the projected expressions, so a
    filter on a parsed JSON value would parse the document again inside the filter (and the code
    generated for it grows with every copy). Passing the row through a one-element ``inline``
    generator keeps later filters above this point: the values are computed once and reused.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
