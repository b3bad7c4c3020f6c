"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled per epoch, concatenated and split into fixed-size token blocks. Training slot i
is assigned the i-th van der Corput point, which selects a source from the cumulative targets. A source's n-th slot
holds its n-th block. Any contiguous range of slots therefore matches the target proportions to within a few blocks,
whereas the error of random sampling grows with the square root of the range's length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.corpus import (
    document_key,
    fetch_documents,
    sanitize_text,
    word_count,
)
from faultline.llm.offsets import (
    bucket_bits,
    integer_divide,
    with_hashed_offset,
    with_sorted_offset,
)
from faultline.operators.joins import join_lookup
from faultline.operators.sizing import task_count
from faultline.workspace import materialize


@dataclass(frozen=True)
class Mix:
    """The selected training data and its order.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    Each row of ``pieces`` places ``n_tokens`` tokens of ``doc_id``, starting at ``first_token``, at ``position`` in
    the block assigned to ``slot``. Slot numbers define the block order and are not contiguous.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken`` (the number of tokens used across all epochs) and ``first_slot``."""
        doc_usage = self.pieces.groupBy("row").agg(
            F.sum("n_tokens").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(doc_usage, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
            "first_slot",
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows of ``docs``, unsplit and in training order, once per epoch that uses them.

        A document truncated by its source's target is included only if the mix uses at least half of it.
        """
        first_pieces = self.pieces.filter(
            (F.col("first_token") == 0) & (2 * F.col("read") >= F.col("size"))
        )
        selected = materialize(first_pieces.select("key", "slot", "position"))
        # Slots are equally sized, so equal slot ranges balance the partitions. A global sort would sample the texts first.
        n_slots = selected.agg(F.zeroifnull(F.max("slot")) + 1).first()[0]
        n_tasks = task_count(docs.sparkSession)
        partition_id = integer_divide(F.col("slot") * n_tasks, n_slots).cast("int")
        partitioned = fetch_documents(docs, self.documents, selected).repartitionById(
            n_tasks, partition_id
        )
        return partitioned.sortWithinPartitions("slot", "position").select("document.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    block_tokens: int = 2048,
    seed: int = 0,
    size: Column | None = None,
) -> Mix:
    """Allocate ``budget`` times the corpus token count across sources by ``weights`` (``source``, ``weight``).

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others. Each meets its
    target to the nearest token. ``size`` is a document's token count and defaults to its word count.

    Null is treated as a regular source. Sources without a positive weight and empty documents contribute no tokens.
    Duplicate rows and rows without an id are counted individually, and long documents span multiple blocks. The
    result depends only on the rows and ``seed``. Extra columns are ignored, and empty input produces an empty mix.
    """
    if budget < 0 or max_epochs <= 0 or block_tokens < 1:
        raise ValueError(
            "The budget must not be negative, and max_epochs and block_tokens must be positive"
        )
    n_tokens = (
        word_count(sanitize_text())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    row_id = F.monotonically_increasing_id()
    doc_sizes = materialize(
        docs.select(
            row_id.alias("row"),
            document_key(docs).alias("key"),
            _source_join_key(),
            n_tokens.alias("size"),
        )
    )
    sources = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    documents = join_lookup(doc_sizes, sources, ["origin"]).select(
        "*", "key.doc_id", "origin.source"
    )
    pieces = _split_into_blocks(documents, block_tokens, seed).join(
        _schedule_blocks(sources, block_tokens), ["origin", "block"]
    )
    return Mix(documents, pieces.drop("origin"))


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ranked = with_sorted_offset(sources, "rank", F.lit(1), [F.asc_nulls_last("source")])
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        (F.col("rank") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, token ``target`` and ``quota`` (the target rounded to an integer)."""
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn(
            "weight",
            F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)),
        )
    )
    max_tokens = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = max_tokens <= tokens_per_weight * F.col("weight")
        capped_size = F.sum(F.when(is_capped, F.col("source_size")).otherwise(0))
        remaining_budget = budget * F.sum("source_size") - max_epochs * capped_size
        next_tokens_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            break
        tokens_per_weight = next_tokens_per_weight
    target = F.least(max_tokens, tokens_per_weight * F.col("weight"))
    quota = F.least(F.round(target).cast("long"), F.floor(max_tokens))
    return sources.select(
        "origin", "source_size", target.alias("target"), quota.alias("quota")
    )


def _schedule_blocks(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    The first 2^b van der Corput points are a permutation of the multiples of 2^-b. Each source is assigned one point
    per block, so it gets exactly that many slots. Points past the last source's range leave their slots unused.
    """
    spark = sources.sparkSession
    n_blocks = integer_divide(F.col("quota") + (block_tokens - 1), block_tokens)
    block_counts = sources.filter(F.col("quota") > 0).select(
        "origin", n_blocks.alias("n_blocks")
    )
    n_sources, n_points = block_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("n_blocks"))
    ).first()
    n_bits = max(n_points - 1, 1).bit_length()
    points = spark.range(1 << n_bits).select(
        F.col("id").alias("slot"), _reverse_bits("id", n_bits).alias("point")
    )

    # Match points to source ranges with a binned range join. At least one bin per source keeps the work linear.
    bin_size = n_points // max(n_sources, 1 << bucket_bits(spark)) + 1
    first_point = F.col("first_point")
    last_point = F.col("first_point") + F.col("n_blocks") - 1
    ranges = with_sorted_offset(
        block_counts, "first_point", F.col("n_blocks"), ["origin"]
    ).withColumn(
        "cell",
        F.explode(
            F.sequence(
                integer_divide(first_point, bin_size),
                integer_divide(last_point, bin_size),
            )
        ),
    )
    assigned_points = (
        points.withColumn("cell", integer_divide(F.col("point"), bin_size))
        .join(ranges, "cell")
        .filter(F.col("point").between(first_point, last_point))
    )
    slots = materialize(assigned_points.select("origin", "slot"))
    return with_hashed_offset(
        slots, "block", F.lit(1), ["origin"], ["slot"], key_bits=n_bits
    )


def _reverse_bits(col_name: str, n_bits: int) -> Column:
    shifted_bits = (
        F.shiftleft(F.shiftright(col_name, bit).bitwiseAND(1), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), shifted_bits)


def _split_into_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    last_epoch = integer_divide(F.col("quota") - 1, F.col("source_size"))
    doc_epochs = (
        documents.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("shuffle", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size"))
    )
    doc_offsets = with_hashed_offset(
        doc_epochs,
        "offset",
        F.col("size"),
        ["origin", "epoch"],
        ["shuffle", "key", "row"],
    )
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    end = F.least(start + F.col("size"), F.col("quota"))
    blocks = F.sequence(
        integer_divide(start, block_tokens), integer_divide(end - 1, block_tokens)
    )
    block_start = F.col("block") * block_tokens
    piece_start = F.greatest(start, block_start)
    return (
        doc_offsets.filter(start < F.col("quota"))
        .withColumn("block", F.explode(blocks))
        .select(
            *("origin", "block", "source", "epoch", "row", "key", "doc_id", "size"),
            (end - start).alias("read"),
            (piece_start - block_start).alias("position"),
            (piece_start - start).alias("first_token"),
            (F.least(end, block_start + block_tokens) - piece_start).alias("n_tokens"),
        )
    )
