from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultline import limits
from faultline.llm.corpus import document_key, fetch_documents
from faultline.workspace import materialize
from tests.comparison import assert_rows, collect_rows
from tests.helpers import get_executed_plan, settings
from tests.llm.corpora import table, add_conflicting_columns

DISTINCT_ROWS = [(doc_id, f"text {doc_id}", "en", "web", 0) for doc_id in range(4000)]


def fetch_all_documents(docs_df):
    keys_df = materialize(
        docs_df.select(
            document_key(docs_df).alias("key"),
            F.monotonically_increasing_id().alias("slot"),
        )
    )
    return fetch_documents(docs_df, keys_df, keys_df)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_fetch_spreads_skewed_key_across_partitions(spark, broadcast_bytes):
    rows = [
        *DISTINCT_ROWS,
        *DISTINCT_ROWS[:5],
        *[(None, "flood", None, "web", 5)] * 2000,
    ]
    spark_conf = {
        limits.GROUP_ROWS.key: "40",
        limits.BROADCAST_BYTES.key: broadcast_bytes,
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, spark_conf):
        fetched_df = fetch_all_documents(add_conflicting_columns(table(spark, rows)))
        fetched_rows = collect_rows(
            fetched_df.select(F.spark_partition_id(), "document.*")
        )
    assert_rows([row[1:6] for row in fetched_rows], rows)
    assert max(Counter(row[0] for row in fetched_rows).values()) < len(rows) / 8


def test_fetch_skips_aggregation_without_duplicate_rows(spark):
    fetched_df = fetch_all_documents(table(spark, DISTINCT_ROWS)).select("document.*")
    assert_rows(fetched_df, DISTINCT_ROWS)
    assert "Aggregate" not in get_executed_plan(fetched_df)
