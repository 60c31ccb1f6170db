"""Add columns that Python computes from whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def annotate(rows: DataFrame, source: str | list[str], added: str, compute: Callable[..., pa.Array],
             keep: list[str] | None = None, name: str = "found") -> DataFrame:
    """``keep`` columns of ``rows`` and a struct ``name`` computed from column(s) ``source``.

    ``compute`` turns their Arrow arrays into a struct array of type ``added`` (a DDL
    string) of the same length. A column of the input that is also called ``name``
    is replaced.
    """
    sources = [source] if isinstance(source, str) else source
    keep = [c for c in (rows.columns if keep is None else keep) if c != name]
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField(name, T._parse_datatype_string(added))])
    narrow = rows.select(*(F.col(f"`{c}`") for c in keep), *(F.col(f"`{c}`").alias(f"_source_{i}") for i, c in enumerate(sources)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            yield pa.RecordBatch.from_arrays([*columns[:len(keep)], compute(*columns[len(keep):])], [*keep, name])

    return narrow.mapInArrow(run, schema)
