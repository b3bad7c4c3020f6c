"""Flat-map rows with a Python generator, for per-file processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import faultline

_BATCH_BYTES = 8 << 20
_FIELD_BYTES = 64


def pickle_by_value(func: Callable) -> Callable:
    """Register this package for pickling by value, so executors can run ``func`` without having it installed."""
    cloudpickle.register_pickle_by_value(faultline)
    return func


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    output_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flat-map each row with ``func``, returning the ``keep`` columns plus those defined in ``output_ddl``.

    Output is emitted in batches of bounded size, regardless of how many records one input row produces.
    """
    schema = StructType(
        [*df.select(*keep).schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            passthrough = {name: row[name] for name in keep}
            for record in func(row):
                buffer.append(passthrough | record)
                n_bytes += sum(
                    _FIELD_BYTES + (len(v) if isinstance(v, str) else 0)
                    for v in buffer[-1].values()
                )
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(pickle_by_value(map_batches), schema)
