"""Tables partitioned by UTC date, such as the equipment log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.clock import (
    as_utc,
    timestamp_literal,
    shift_timestamp,
    utc_day,
)
from faultline.sources.catalog import CatalogEntry
from faultline.sources.table import LOADS_FOLDER, Table


class DayTable(Table):
    """A table partitioned by ``event_date``, the UTC date of ``time_column``.

    Late-arriving rows are written to their event date's partition. Rows with a null timestamp go to a separate partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str = "event_timestamp",
        file_format: str = "parquet",
        name: str | None = None,
    ):
        super().__init__(spark, path, "event_date", file_format, name)
        self.time_column = time_column

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> DayTable:
        """Return the table registered in the session catalog as ``name``, or a new one under its schema's location."""
        entry = CatalogEntry(spark, name)
        return cls(
            spark,
            (entry.location() or entry.default_folder()).removesuffix(
                f"/{LOADS_FOLDER}"
            ),
            name=name,
        )

    def partition_value(self) -> Column:
        return utc_day(self.time_column)

    def days_near(
        self, df: DataFrame, time_column: str, margin: timedelta
    ) -> set[str | None]:
        """Return the dates within ``margin`` of any timestamp in ``time_column``."""
        days = F.sequence(
            *(
                F.unix_date(utc_day(shift_timestamp(time_column, offset)))
                for offset in (-margin, margin)
            )
        )
        distinct_days_df = df.select(F.explode(days).alias("day")).distinct()
        return {
            row[0]
            for row in distinct_days_df.select(
                F.date_from_unix_date("day").cast("string")
            ).collect()
        }

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows from ``start`` (inclusive) to ``end`` (exclusive), pruning other partitions before file listing."""
        first_day = as_utc(start).date().isoformat()
        last_day = (as_utc(end) - timedelta.resolution).date().isoformat()
        days = [
            day
            for day in self.partitions()
            if day is not None and first_day <= day <= last_day
        ]
        timestamp = F.col(self.time_column)
        return self.read(days).filter(
            (timestamp >= timestamp_literal(start))
            & (timestamp < timestamp_literal(end))
        )


def append_to_catalog(
    df: DataFrame, table_name: str, table_format: str = "parquet"
) -> None:
    """Append to a date-partitioned managed table, creating it if it does not exist.

    Use this to write to any warehouse or table format for which the cluster has a connector.
    """
    rebalanced_df = df.withColumn("event_date", utc_day("event_timestamp")).hint(
        "rebalance", "event_date"
    )
    rebalanced_df.write.saveAsTable(
        table_name, format=table_format, mode="append", partitionBy="event_date"
    )
