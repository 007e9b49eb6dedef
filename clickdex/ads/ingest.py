"""Ingest raw log lines into typed tables so that downstream jobs do not have to reparse them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickdex.ads.attribution import union_as_records
from clickdex.ads.records import FIELDS, parse_lines, record_kind
from clickdex.functions.clock import utc_date
from clickdex.sources import filesystem
from clickdex.sources.store import Table, TableStore

IMPRESSIONS = "impressions"
CLICKS = "clicks"
QUARANTINE = "quarantine"

_LINEAGE_COLUMNS = ("log_file", "line_no", "received_at", "received_day")
COLUMNS = {
    IMPRESSIONS: (*_LINEAGE_COLUMNS, *FIELDS),
    CLICKS: (*_LINEAGE_COLUMNS, *FIELDS),
    QUARANTINE: (*_LINEAGE_COLUMNS, "raw_line", "outcome"),
}

# The three tables are partitions of a single write, so a load parses, shuffles and writes each line once.
_LOADS_TABLE = Table(
    "loads",
    "log_file string, line_no bigint, received_at timestamp, "
    + "".join(f"{name} {data_type}, " for name, (_, data_type) in FIELDS.items())
    + "raw_line string, outcome string, table_name string, received_day date",
    partition_by=("table_name", "received_day"),
)


class MalformedLogError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def outcome() -> Column:
    """Classify a record as ``impression`` or ``click``, or if malformed as ``blank``, ``no_id`` or ``not_json``."""
    return (
        F.when(~F.col("malformed"), record_kind())
        .when(F.col("is_object"), "no_id")
        .when(F.col("raw_line").rlike(r"[^ \t]"), "not_json")
        .otherwise("blank")
    )


class LogWarehouse:
    """Typed impression, click and quarantine tables, partitioned by arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def load(self, lines: DataFrame, strict: bool = False) -> None:
        """Atomically overwrite the date partitions present in ``lines`` across all three tables.

        With ``strict``, a malformed line raises :class:`MalformedLogError` and nothing is committed.
        """
        malformed = F.col("malformed")
        routed = parse_lines(lines).withColumns(
            {
                "outcome": outcome(),
                "raw_line": F.when(malformed, F.col("raw_line")),
                "table_name": F.when(malformed, QUARANTINE)
                .when(F.col("is_impression"), IMPRESSIONS)
                .otherwise(CLICKS),
                "received_day": utc_date("received_at"),
            }
        )
        with self.store.commit("load") as commit:
            # Rebalancing coalesces a small date partition into one file and splits a large one across tasks.
            written = commit.write(
                _LOADS_TABLE,
                routed.select(*_LOADS_TABLE.columns).hint(
                    "rebalance", *_LOADS_TABLE.partition_by
                ),
            )
            if strict and (
                bad_record := written.filter(F.col("table_name") == QUARANTINE).first()
            ):
                raise MalformedLogError(
                    f"{bad_record.log_file}, line {bad_record.line_no}: {bad_record.outcome}"
                )

    def read(self, table: str) -> DataFrame:
        """Read one of the three tables, taking each date from the latest load with any line for that date."""
        return self._scan(table).select(*COLUMNS[table])

    def records(self) -> DataFrame:
        """Return the stored valid records in the format that downstream jobs expect."""
        return union_as_records(self.read(IMPRESSIONS), self.read(CLICKS))

    def summary(self) -> DataFrame:
        """Count stored lines and distinct impression ids per day and outcome."""
        valid_id = F.when(F.col("table_name") != QUARANTINE, F.col("impression_id"))
        return (
            self._scan(*COLUMNS)
            .groupBy("received_day", "outcome")
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct(valid_id).alias("distinct_ids"),
            )
        )

    def superseded(self, table: str) -> list[str]:
        """List the partition directories superseded by a later load, for a retention policy to remove."""
        return self._day_folders((table,), current=False)

    def _scan(self, *tables: str) -> DataFrame:
        return self.store.scan(_LOADS_TABLE, self._day_folders(tables, current=True))

    def _day_folders(self, tables: tuple[str, ...], current: bool) -> list[str]:
        load_dirs = [
            self.store.folder(_LOADS_TABLE, commit)
            for commit in self.store.commits(_LOADS_TABLE)
        ]
        partitions = [
            (load_dir, table, day)
            for load_dir in load_dirs
            for table in COLUMNS
            for day in filesystem.list_names(
                self.store.spark, f"{load_dir}/table_name={table}"
            )
        ]
        latest_load_by_day = {day: load_dir for load_dir, _, day in partitions}
        return [
            f"{load_dir}/table_name={table}/{day}"
            for load_dir, table, day in partitions
            if table in tables and (load_dir == latest_load_by_day[day]) == current
        ]
