"""Shard a corpus using a k-d tree over its metadata columns.

The corpus is recursively split at the byte-weighted median of its widest dimension until each leaf reaches the
target size. Shards are balanced in size and each covers a narrow range of the metadata, so queries that filter on
language, source or length can skip most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline import limits
from faultline.functions.names import column
from faultline.llm.corpus import (
    document_key,
    fetch_documents,
    hash_to_unit_interval,
    sanitize_text,
)
from faultline.llm.offsets import (
    bucket_bits,
    exclusive_prefix_sum,
    with_hashed_offset,
    with_offset,
    with_sorted_offset,
)
from faultline.operators.joins import join_lookup, skew_join
from faultline.workspace import materialize

# Duplicate texts stay in one shard unless their total size exceeds both the largest document and this shard fraction.
_MAX_GROUP_SHARE = 0.05

# Upper bound on the size of one tree node in a broadcast table.
_NODE_BYTES = 128


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("source", "lang", "n_chars"),
    *,
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``key`` for each row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator. ``n_shards``, if given, overrides
    ``target_bytes``. Each shard's size deviates from the mean by less than the largest document or 5% of the mean.
    Within that bound, identical texts share a shard. ``slot`` is the zero-based row index within a shard, in
    pseudorandom order.

    ``dimensions`` are columns of any sortable type, with nulls sorted first. Ties at a median are broken by hash, so
    one source may span many shards. Duplicate rows each get a slot, a null text has size 1, extra columns are
    ignored, and empty input gives empty output. Some shards are empty if there are too few documents to fill them.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "Sharding needs at least one dimension, and a positive target size or number of shards"
        )
    text = sanitize_text()
    doc_metadata = materialize(
        docs.select(
            document_key(docs).alias("key"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("point"),
            F.struct(
                *(
                    column(name).alias(f"axis{axis}")
                    for axis, name in enumerate(dimensions)
                )
            ).alias("place"),
            F.spark_partition_id().alias("part"),
        )
    )
    total_bytes, max_doc_bytes = doc_metadata.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    n_shards = n_shards or max(-(-total_bytes // target_bytes), 1)
    doc_metadata = _split_oversized_groups(
        doc_metadata, max(max_doc_bytes, _MAX_GROUP_SHARE * total_bytes / n_shards)
    )

    points = doc_metadata.groupBy("point").agg(
        F.sum("size").alias("bytes"), F.min("place").alias("place")
    )
    points = _with_byte_ranges(materialize(points), len(dimensions))
    points = materialize(
        points.withColumns({"shard": F.lit(0), "n_leaves": F.lit(n_shards)})
    )
    for level in range((n_shards - 1).bit_length()):
        points = materialize(_split_nodes(points, len(dimensions), n_nodes=1 << level))

    sharded = skew_join(
        doc_metadata, points.select("point", "shard"), ["point"]
    ).select(
        "key",
        "size",
        "text_crc32",
        "shard",
        F.xxhash64("point", "key.doc_id").alias("shuffle"),
    )
    assignment = with_hashed_offset(
        materialize(sharded), "slot", F.lit(1), ["shard"], ["shuffle", "key"]
    )
    return assignment.select("key.doc_id", "size", "text_crc32", "shard", "slot", "key")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write ``docs`` as one Parquet file per shard under ``<path>/shard=<n>/``, sorted by slot.

    ``path`` must not exist. Any ``shard`` or ``slot`` column in ``docs`` is replaced by the one from ``assignment``.
    """
    doc_columns = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    shard_slots = materialize(assignment.select("key", "shard", "slot"))
    sharded_docs = fetch_documents(docs, keys=shard_slots, picks=shard_slots).select(
        *doc_columns, "shard", "slot"
    )
    sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _split_oversized_groups(df: DataFrame, max_bytes: float) -> DataFrame:
    """Salt ``point`` in duplicate groups larger than ``max_bytes`` so that each row gets its own value."""
    oversized = materialize(
        df.groupBy("point")
        .agg(F.sum("size").alias("bytes"))
        .filter(F.col("bytes") > max_bytes)
    )
    if oversized.isEmpty():
        return df
    members = join_lookup(df, oversized, ["point"], "left_semi").withColumn(
        "doc_id", F.col("key.doc_id")
    )
    numbered = with_offset(
        members,
        "repeat",
        F.lit(1),
        ["point", "doc_id"],
        ["part", "key"],
        lane=F.col("part"),
    )
    salted = numbered.withColumn(
        "point", F.xxhash64("point", "doc_id", "repeat")
    ).select(*df.columns)
    return join_lookup(df, oversized, ["point"], "left_anti").unionByName(
        materialize(salted)
    )


def _with_byte_ranges(points: DataFrame, n_axes: int) -> DataFrame:
    """Replace each dimension value with the byte range it occupies when the corpus is sorted by that dimension.

    This normalizes strings, dates and numbers to a common scale, so widths are comparable across dimensions.
    """
    with_spans = points
    for axis in range(n_axes):
        value = F.struct(F.col("place")[f"axis{axis}"].alias("value"))
        value_sizes = points.groupBy(value.alias("value")).agg(
            F.sum("bytes").alias("length")
        )
        spans = with_sorted_offset(value_sizes, "start", F.col("length"), ["value"])
        lookup = materialize(
            spans.select("value", F.struct("start", "length").alias(f"span{axis}"))
        )
        with_spans = join_lookup(
            with_spans.withColumn("value", value), lookup, ["value"]
        )
    return with_spans.select(
        "point",
        "bytes",
        F.array(*(f"span{axis}" for axis in range(n_axes))).alias("spans"),
    )


def _split_nodes(points: DataFrame, n_axes: int, n_nodes: int) -> DataFrame:
    """Split every node at one tree level. Each node covers ``n_leaves`` shards, starting at ``shard``.

    Exact medians are computed without a full sort: a histogram locates the bin containing each node's median, and
    only that bin is sorted. A node with an odd number of leaves is split in proportion to its children's leaf counts.
    """
    spark = points.sparkSession
    fits_broadcast = n_nodes * _NODE_BYTES <= limits.BROADCAST_BYTES.of(spark)

    def prepare_lookup(df: DataFrame) -> DataFrame:
        return F.broadcast(materialize(df)) if fits_broadcast else materialize(df)

    span = F.col("spans")[F.col("axis")]
    position = span["start"] + span["length"] * hash_to_unit_interval(F.col("point"))
    binned = points.join(
        prepare_lookup(_widest_axes(points, n_axes)), "shard"
    ).withColumns(
        {
            "position": position,
            "bin": F.floor(
                (position - F.col("low")) / F.col("extent") * (1 << bucket_bits(spark))
            ),
        }
    )

    def find_split_rows(df: DataFrame, *order_by: str) -> DataFrame:
        """Return the row containing byte offset ``goal`` in each node, with ``goal`` made relative to that row."""
        remaining = F.col("goal") - exclusive_prefix_sum(
            F.col("bytes"), Window.partitionBy("shard").orderBy(*order_by)
        )
        return df.withColumn("goal", remaining).filter(
            (F.col("goal") >= 0) & (F.col("goal") < F.col("bytes"))
        )

    histogram = binned.groupBy("shard", "goal", "bin").agg(
        F.sum("bytes").alias("bytes")
    )
    median_bins = prepare_lookup(find_split_rows(histogram, "bin").drop("bytes"))
    medians = find_split_rows(
        binned.drop("goal").join(median_bins, ["shard", "bin"]), "position", "point"
    )
    sort_key = F.struct("position", "point")
    splits = medians.select(
        "shard",
        sort_key.alias("cut"),
        (2 * F.col("goal") < F.col("bytes")).alias("cut_goes_right"),
    )

    n_leaves = F.col("n_leaves")
    n_left = F.shiftright(F.col("n_leaves") + 1, 1)
    goes_right = (sort_key > F.col("cut")) | (
        (sort_key == F.col("cut")) & F.col("cut_goes_right")
    )
    child_columns = {
        "shard": F.col("shard") + F.when(goes_right, n_left).otherwise(0),
        "n_leaves": F.when(goes_right, n_leaves - n_left).otherwise(n_left),
    }
    return (
        binned.join(prepare_lookup(splits), "shard", "left")
        .withColumns(child_columns)
        .select(*points.columns)
    )


def _widest_axes(points: DataFrame, n_axes: int) -> DataFrame:
    """Return each node's widest ``axis``, its range on that axis, and its left child's target bytes (``goal``).

    For a leaf, ``goal`` equals its total size. No point contains that offset, so leaves are never split.
    """
    ranges = []
    for axis in range(n_axes):
        start, length = (F.col("spans")[axis][name] for name in ("start", "length"))
        midpoint = start + length / 2
        ranges.append(
            F.struct(
                (F.max(midpoint) - F.min(midpoint)).alias("width"),
                F.lit(axis).alias("axis"),
                F.min(start).alias("low"),
                (F.max(start + length) - F.min(start)).alias("extent"),
            )
        )
    left_fraction = F.shiftright(F.col("n_leaves") + 1, 1) / F.col("n_leaves")
    nodes = points.groupBy("shard", "n_leaves").agg(
        F.array_max(F.array(*ranges)).alias("widest"),
        (F.sum("bytes") * left_fraction).alias("goal"),
    )
    return nodes.select("shard", "goal", "widest.axis", "widest.low", "widest.extent")
