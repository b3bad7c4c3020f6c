from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from faultline.plans.maintenance import compact
from faultline.sources.day_table import DayTable, append_to_catalog
from faultline.sources.folder import Folder, escape_glob
from faultline.sources.manifests import Change, LoadId, ManifestLog
from faultline.sources.table import ConcurrentRewriteError, Table
from faultline.workspace import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    temporary_scratch,
)
from tests.comparison import assert_rows, collect_rows
from tests.helpers import (
    counted_work,
    read_files,
    make_df,
    stopped_before_commit_to,
    utc,
)


def make_events_df(spark, *rows):
    return make_df(spark, "event_timestamp timestamp, value bigint", list(rows))


def values(df):
    return sorted(value for (value,) in collect_rows(df.select("value")))


@pytest.fixture
def table(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "site [1] 50%" / "log"))
    table.append(
        make_events_df(
            spark, (utc(2024, 1, 1, 23, 59, 59), 1), (utc(2024, 1, 2), 2), (None, 3)
        )
    )
    return table


def test_late_rows_are_partitioned_by_event_date_without_modifying_existing_files(
    spark, table
):
    files_before = read_files(table.path)
    table.append(make_events_df(spark, (utc(2024, 1, 1), 4)))
    assert files_before.items() <= read_files(table.path).items()
    assert_rows(
        table.read().select("value", "event_date"),
        [
            (1, date(2024, 1, 1)),
            (2, date(2024, 1, 2)),
            (3, None),
            (4, date(2024, 1, 1)),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(None, 1)]], ids=["no rows", "no times"])
@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_initial_load_without_event_dates_creates_readable_table(
    spark, tmp_path, rows, file_format
):
    DayTable(spark, str(tmp_path), file_format=file_format).append(
        make_events_df(spark, *rows)
    )
    stored_df = DayTable(spark, str(tmp_path), file_format=file_format).read()
    assert stored_df.dtypes == [
        ("event_timestamp", "timestamp"),
        ("value", "bigint"),
        ("event_date", "date"),
    ]
    assert stored_df.count() == len(rows)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_mismatched_partitioning_raises(spark, table):
    with pytest.raises(ValueError, match="partitioned by event_date"):
        Table(spark, table.path).append(make_events_df(spark))


def test_read_range_prunes_partitions(table):
    first_day_df = table.read_range(utc(2024, 1, 1), utc(2024, 1, 2))
    assert values(first_day_df) == [1]
    assert [Path(name).parent.name for name in first_day_df.inputFiles()] == [
        "event_date=2024-01-01"
    ]


def test_read_range_bounds_are_timezone_aware_timestamps(table):
    last_second = datetime(2024, 1, 2, 8, 59, 59, tzinfo=timezone(timedelta(hours=9)))
    assert values(table.read_range(last_second, datetime(2024, 1, 2, 0, 0, 1))) == [
        1,
        2,
    ]
    assert values(table.read_range(utc(2020, 1, 1), last_second)) == []


def test_append_with_load_id_is_idempotent(spark, table):
    for load_id in (
        LoadId("stream", 0),
        LoadId("stream", 1),
        LoadId("stream", 1),
        LoadId("stream", 0),
        LoadId("other", 0),
    ):
        table.append(make_events_df(spark, (utc(2024, 1, 5), 9)), load_id)
    assert values(table.read(["2024-01-05"])) == [9, 9, 9]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(
        make_events_df(spark, (utc(2024, 1, 2), 4)).withColumn("model", F.lit("QX"))
    )
    assert_rows(
        table.read(["2024-01-02"]).select("value", "model"), [(2, None), (4, "QX")]
    )
    with pytest.raises(TypeError, match="model"):
        table.append(
            make_events_df(spark, (utc(2024, 1, 2), 5)).withColumn("model", F.lit(1))
        )
    assert values(table.read()) == [1, 2, 3, 4]


def test_rewrite_affects_only_selected_partitions_and_can_empty_them(table):
    untouched_files = table.read(["2024-01-02"]).inputFiles()
    snapshot_df = table.read()
    table.rewrite(
        lambda df: df.filter("value = 3").withColumn("value", F.col("value") * 10),
        ["2024-01-01", None],
    )
    assert values(table.read()) == [2, 30]
    assert values(snapshot_df) == [1, 2, 3]
    assert table.read(["2024-01-02"]).inputFiles() == untouched_files
    assert len(table.unused_folders()) == 2


def test_uncommitted_write_leaves_table_unchanged(spark, table):
    with stopped_before_commit_to("log"):
        table.replace(make_events_df(spark, (utc(2024, 1, 1), 7)))
    assert values(table.read()) == [1, 2, 3]
    assert len(table.unused_folders()) == 1


def test_rewrite_preserves_concurrently_appended_rows(spark, table):
    def truncate_with_concurrent_append(df):
        table.append(make_events_df(spark, (utc(2024, 1, 1), 8)))
        return df.limit(0)

    table.rewrite(truncate_with_concurrent_append)
    assert values(table.read()) == [8]


def test_concurrent_rewrites_of_same_partition_fail_on_second_commit(table):
    def commit_conflicting_rewrite(df):
        table.rewrite(lambda partition_df: partition_df, ["2024-01-01"])
        return df

    with pytest.raises(ConcurrentRewriteError):
        table.rewrite(commit_conflicting_rewrite)
    assert values(table.read()) == [1, 2, 3]


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, table):
    compact(table)
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(escape_glob(table.path))


def test_expiry_deletes_only_replaced_files_from_current_run(spark, table):
    def count_parquet_files():
        return sum(name.endswith(".parquet") for name in read_files(table.path))

    table.append(make_events_df(spark, (utc(2024, 1, 2), 4)))
    DayTable(spark, table.path).append(make_events_df(spark, (utc(2024, 1, 2), 5)))
    assert count_parquet_files() == 5
    assert_rows(
        compact(table, expire=True).select("n_before", "n_files"),
        [(1, 1), (3, 1), (1, 1)],
    )
    assert (
        count_parquet_files(),
        len(table.unused_folders()),
        values(table.read()),
    ) == (4, 1, [1, 2, 3, 4, 5])


def make_manifest_log(spark, folder):
    return ManifestLog(
        Folder(spark, str(folder / "changes")), Folder(spark, str(folder / "summaries"))
    )


def commit_folder(manifest_log, name):
    while not manifest_log.extend(
        manifest_log.latest(), Change("layout", {}, None, [name], [], {})
    ):
        pass


def test_concurrent_writers_do_not_lose_commits(spark, tmp_path):
    def write_commits(writer_id):
        manifest_log = make_manifest_log(spark, tmp_path)
        for i in range(50):
            commit_folder(manifest_log, f"{writer_id}-{i}")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write_commits, range(4)))
    assert len(set(make_manifest_log(spark, tmp_path).latest().folders)) == 200


def test_commit_size_does_not_grow_with_history(spark, tmp_path):
    manifest_log = make_manifest_log(spark, tmp_path)
    for i in range(1000):
        commit_folder(manifest_log, f"{i:04}")
    file_sizes = {name: len(content) for name, content in read_files(tmp_path).items()}
    assert (
        file_sizes["changes/000000001000.json"]
        == file_sizes["changes/000000000010.json"]
    )
    assert sum(file_sizes.values()) < 3 * 1000 * file_sizes["changes/000000000010.json"]
    assert make_manifest_log(spark, tmp_path).latest() == manifest_log.latest()


def test_sql_on_registered_table_reads_committed_rows_and_prunes_partitions(
    spark, tmp_path, table
):
    spark.sql(f"CREATE SCHEMA plant LOCATION '{tmp_path}/plant'")
    table.register("plant.log")
    DayTable.named(spark, "plant.log").append(
        make_events_df(spark, (utc(2024, 1, 2), 4)).withColumn("model", F.lit("QX"))
    )
    DayTable(spark, table.path).rewrite(
        lambda df: df.withColumn("value", F.col("value") * 10), [None]
    )
    with stopped_before_commit_to("log"):
        table.append(make_events_df(spark, (utc(2024, 1, 2), 99)))
    assert values(spark.table("plant.log")) == [1, 2, 4, 30]
    with counted_work(spark) as metrics:
        second_day_df = spark.sql(
            "SELECT value, model FROM plant.log WHERE event_date = '2024-01-02'"
        )
        assert_rows(second_day_df, [(2, None), (4, "QX")])
    assert metrics["read"] == 2

    spark.sql("DROP TABLE plant.log")
    table.append(make_events_df(spark, (None, 5)))
    assert values(spark.table("plant.log").filter("event_date IS NULL")) == [5, 30]
    with pytest.raises(ValueError, match="belongs to the table at"):
        DayTable(spark, str(tmp_path / "other"), name="plant.log")
    DayTable.named(spark, "plant.new_log").append(make_events_df(spark, (None, 6)))
    assert (
        values(DayTable(spark, f"{tmp_path}/plant/new_log").read())
        == values(spark.table("plant.new_log"))
        == [6]
    )


def test_append_to_catalog_table(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA warehouse LOCATION '{tmp_path}'")
    for _ in range(2):
        append_to_catalog(
            make_events_df(spark, (utc(2024, 1, 1), 1)), "warehouse.equipment_logs"
        )
    assert values(spark.table("warehouse.equipment_logs")) == [1, 1]
    assert_rows(
        spark.sql("SHOW PARTITIONS warehouse.equipment_logs"),
        [("event_date=2024-01-01",)],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file_path


def test_checkpoint_dir_is_required_on_cluster():
    cluster_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)


def test_temporary_scratch_deletes_only_its_own_files(spark):
    def write_scratch_data():
        path = new_scratch_path(spark, "probe")
        spark.range(1).write.parquet(path)
        return Path(path.removeprefix("file:"))

    outside_path = write_scratch_data()
    with temporary_scratch(spark):
        inside_path = write_scratch_data()
    assert outside_path.exists() and not inside_path.exists()
