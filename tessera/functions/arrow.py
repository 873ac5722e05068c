"""Run a small per-row Python function over Arrow batches inside Spark tasks.

``map_rows`` wraps ``DataFrame.mapInArrow``: rows travel to Python as Arrow
record batches, the function sees one row's values as plain Python objects
and returns zero or more output rows, and results go back as Arrow batches.
It is the slow path, used only where Spark has no expression for the work
(decoding images, per-pixel lookups); everything around it stays in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.session import ship_package

OUTPUT_ROWS_PER_BATCH = 256
OUTPUT_BYTES_PER_BATCH = 32 << 20


def _approx_bytes(row: dict) -> int:
    size = 0
    for v in row.values():
        if isinstance(v, (bytes, bytearray, str)):
            size += len(v)
        elif isinstance(v, (list, tuple)):
            size += 8 * len(v)
        else:
            size += 8
    return size


def map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: StructType | str,
             columns: Sequence[str] | None = None, rows_per_batch: int = OUTPUT_ROWS_PER_BATCH) -> DataFrame:
    """Apply ``fn(row_dict) -> iterable of output dicts`` to every row.

    Output batches are cut at ``rows_per_batch`` rows or about
    ``OUTPUT_BYTES_PER_BATCH`` bytes, whichever comes first, to bound task
    memory when rows hold pixels.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    src = df.select(*dict.fromkeys(columns)) if columns else df
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        buffer, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for out in fn(row):
                    buffer.append(out)
                    size += _approx_bytes(out)
                    if len(buffer) >= rows_per_batch or size >= OUTPUT_BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, schema=arrow_schema)
                        buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema=arrow_schema)

    ship_package(df.sparkSession)
    return src.mapInArrow(run, schema)
