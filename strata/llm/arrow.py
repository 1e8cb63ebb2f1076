"""Columns computed from one column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose values in ``column`` come to about ``limit``
    bytes (or list items); a larger value stands alone."""
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // limit)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def add_columns(df: DataFrame, column: str, fields: str,
                start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                keep: list[str] | None = None, limit: int = SLICE_BYTES,
                beside: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns declared in ``fields`` (DDL), computed from ``column``.

    ``start`` runs once per task and returns the function that turns an array of values
    into one array per field; ``limit`` bounds the bytes it gets at once. ``keep`` names the input columns to return (default: all);
    those named like a new field are replaced. The function also gets the columns named in
    ``beside``, which do not count towards the limit.
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    read = [*kept, *(c for c in (column, *beside) if c not in kept)]
    given = [read.index(c) for c in (column, *beside)]
    schema = StructType([df.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, given[0], limit):
                made = compute(*map(part.column, given))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], *made], names=schema.names)

    return df.select(*read).mapInArrow(run, schema)
