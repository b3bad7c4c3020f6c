import zlib
from collections import Counter, defaultdict

from faultline.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import make_edge_case_documents, make_edge_case_rows, table


def assert_balanced(rows, n_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, _, shard, slot, *_ in rows:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    mean_size = shard_sizes.total() / n_shards
    assert sorted(shard_sizes) == list(range(n_shards))
    assert all(
        abs(size - mean_size) < max(mean_size / 20, *(row[1] for row in rows))
        for size in shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_meet_target_size_and_are_partitioned_by_metadata(spark):
    rows = [
        (n, f"{n % 1592:099}", "de en".split()[n % 2], "abcd"[n // 2 % 4], 99)
        for n in range(1600)
    ]
    assignments = collect_rows(
        assign_shards(table(spark, rows), ["source", "lang"], target_bytes=20_000)
    )
    assert_balanced(assignments, 8)
    assert (
        len({(shard, *rows[doc_id][2:4]) for doc_id, _, _, shard, *_ in assignments})
        == 8
    )


def test_duplicates_are_colocated_unless_they_cause_shard_skew(spark, tight_limits):
    rows = [
        (n, f"text {n % 300}" * (1 + n % 5), "en", "hot" if n % 7 else f"s{n}", n)
        for n in range(600)
    ]
    rows += [(1000 + n, "flood of copies", "en", "hot", 1) for n in range(400)]
    rows += [(None, None, None, None, None)] * 3000
    assignments = collect_rows(
        assign_shards(table(spark, rows).repartition(3), ["source"], n_shards=3)
    )
    assert_balanced(assignments, 3)
    assert (
        len(
            {
                (crc, shard)
                for doc_id, _, crc, shard, *_ in assignments
                if doc_id is not None and doc_id < 600
            }
        )
        == 300
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    texts = [(row[0], (row[1] or "").encode()) for row in make_edge_case_rows()]
    assignments_df = assign_shards(docs_df, n_shards=4)
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*docs_df.columns[:5]),
        make_edge_case_rows(),
    )
    for file in tmp_path.glob("shards/*/*.parquet"):
        slots = [
            slot
            for (slot,) in collect_rows(spark.read.parquet(str(file)).select("slot"))
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_empty_output(spark):
    assert assign_shards(table(spark, []), ["lang"], n_shards=2).isEmpty()
