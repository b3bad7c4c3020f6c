"""Scratch space on the cluster's shared storage.

Intermediate results are written there instead of being cached on executors, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from faultline.sources.folder import TemporaryFolder, escape_glob

_application_scratch: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_block_scratch: ContextVar[str | None] = ContextVar("block_scratch", default=None)

# Physical plan nodes that preserve the row order of the scanned file.
_SIMPLE_SCAN_NODES = {"Scan parquet", "Filter", "Project", "BroadcastHashJoin"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faultline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing ``temporary_scratch`` block exits."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory and delete it on exit, so long-running jobs do not accumulate files."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _block_scratch.set(folder.uri)
    try:
        yield
    finally:
        _block_scratch.reset(token)
        folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc not in _application_scratch:
        folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        folder.create()
        folder.remove_on_exit()
        _application_scratch[sc] = folder.uri
    return _block_scratch.get() or _application_scratch[sc]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, for results that are reused or built iteratively.

    This truncates the lineage like a checkpoint. It also enables column pruning on later reads
    and gives the optimizer the actual size instead of an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Ensure ``df`` is cheap to re-read and has a stable row order across task retries.

    Deterministic plans made up only of Parquet scans, filters, projections and broadcast joins are
    returned unchanged. All others are materialized.
    """
    plan = df._jdf.queryExecution().sparkPlan()
    return df if _is_simple_scan(plan) and plan.deterministic() else materialize(df)


def _is_simple_scan(plan) -> bool:
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return plan.nodeName().strip() in _SIMPLE_SCAN_NODES and all(
        map(_is_simple_scan, children)
    )
