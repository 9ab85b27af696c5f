"""Arrow batches cut into slices of bounded text size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text held as Python objects at a time; one longer text forms a slice of its own.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield each slice of rows with its texts as UTF-8 bytes; a null text is an empty one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            part = texts.slice(start, stop - start).cast(pa.binary())
            yield batch.slice(start, stop - start), [t or b"" for t in part.to_pylist()]
            start = stop


def table_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """One output batch from columns in schema order."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type)
                                       for c, f in zip(columns, schema)], schema=schema)


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of ``key``; the same ones for the same table.

    A cut by the hash leaves little more than ``rows`` before the final sort, so no task sends many to the driver.
    """
    share = min(1.0, 1.2 * rows / max(df.select(key).count(), 1) + 1e-9)
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    return df.where(place <= int(share * (1 << 30))).orderBy(place, key).limit(rows)
