"""Arrow UDF helpers for applying Python functions to column values with bounded memory."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Sequence
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from faultline.functions.names import column
from faultline.operators.expand import pickle_by_value

# Python objects use far more memory than the raw text, so a task processes this many bytes at a time.
_SLICE_LENGTH = 1 << 20

# Arrow batches are held off-heap in both the JVM and Python, and Spark's default allows up to 64 MB per batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"

_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHE_KEY_LENGTH = 64

Converter = Callable[[pa.Array], Sequence | pa.Array]


def map_slices(
    values: Column, create_converter: Callable[[], Converter], result_type: str
) -> Column:
    """Map a string or array column to a column of ``result_type``. The input must not contain nulls.

    Each task calls ``create_converter`` once, then applies the returned function to each slice of rows.
    Also lowers the session's Arrow batch size, unless it has been set explicitly.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused and may still hold tables from the previous task.
        gc.collect()
        convert = create_converter()
        return (
            pa.array(convert(chunk), arrow_type)
            for batch in batches
            for chunk in _iter_slices(batch)
        )

    return F.arrow_udf(pickle_by_value(convert_batches), spark_type)(values)


def map_elements(values: Column, function: Callable, result_type: str) -> Column:
    """Apply ``function`` to each value. Use this when no per-task setup is needed."""
    return map_slices(
        values,
        lambda: lambda chunk: list(map(function, chunk.to_pylist())),
        result_type,
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any existing column with the same name.

    The struct is evaluated once per row, no matter how often downstream filters and projections use its fields.
    """
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(column(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the start offset of each list in ``lists.flatten()``, followed by the end offset of the last list."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def unpack_int32_lists(packed: Sequence[bytes]) -> pa.Array:
    """Decode each byte string into a list of 32-bit integers."""
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
    )


class BoundedCache(dict):
    """Memoizes ``function(key)`` as ``cache[key]``. Only short keys are cached, and the cache is cleared when full."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key: Hashable):
        value = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.to_numpy(), dtype=np.int64) // _SLICE_LENGTH
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    ):
        yield values[start:end]
