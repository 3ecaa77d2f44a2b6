"""Add columns to a frame by a vectorised function over Arrow batches.

The function sees a bounded number of characters at a time, so a batch of very
long texts does not multiply a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

PIECE_BYTES = 512 << 10


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive row ranges of at most ``limit`` bytes of text, a
    list item counting as four; a longer text or list forms a range of its own."""
    listed = pa.types.is_list(column.type)
    sizes = pc.fill_null(pc.list_value_length(column) if listed else pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    sizes = sizes * 4 if listed else sizes
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i - start
            start, total = i, 0
        total += int(size)
    if len(sizes) > start:
        yield start, len(sizes) - start


def add_columns(
    df: DataFrame,
    input_col: str,
    fields: list[StructField],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """Append ``fields`` computed from ``input_col``; columns of the same names are replaced.

    ``make`` runs once per task and returns the function that maps an Arrow array
    to one array per field.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new]
    # An input that is to be replaced travels under a name of its own.
    at = kept.index(input_col) if input_col in kept else len(kept)
    carried = df.select(*[df[c] for c in kept], *([df[input_col].alias("_input")] if at == len(kept) else []))
    schema = StructType([*[df.schema[c] for c in kept], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start, length in pieces(batch.column(at)):
                part = batch.slice(start, length)
                out = apply(part.column(at))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *out], names=schema.names)

    return carried.mapInArrow(run, schema)


def spread(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of many slices of one array, one slice after the other."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return np.arange(len(shift), dtype=np.int64) + shift
