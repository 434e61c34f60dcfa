"""Typed columns from delimited text lines (no quoting, no escapes)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_delimited(lines: DataFrame, sep: str, fields: Sequence[tuple[str, int, str]],
                   column: str = "value", on_error: str = "fail") -> DataFrame:
    """Split ``column`` on the literal ``sep`` and pick typed fields.

    ``fields`` lists (name, zero-based index, Spark type). With
    ``on_error="fail"`` a missing field or a bad number fails the job, as a
    strict parser should; with ``on_error="drop"`` such lines are skipped; with
    ``on_error="null"`` the fields are NULL and the line stays beside them.
    """
    if on_error not in ("fail", "drop", "null"):
        raise ValueError("on_error must be 'fail', 'drop' or 'null'")
    parts = F.split(F.col(column), re.escape(sep), -1)
    if on_error == "fail":
        cols = [parts[i].cast(t).alias(name) for name, i, t in fields]
        return lines.select(*cols)
    cols = [F.get(parts, i).try_cast(t).alias(name) for name, i, t in fields]
    if on_error == "null":
        return lines.select(column, *cols)
    picked = lines.select(*cols)
    complete = F.lit(True)
    for name, _, _ in fields:
        complete = complete & F.col(name).isNotNull()
    return picked.where(complete)
