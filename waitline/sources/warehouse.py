"""The output warehouse and the partition layout of its tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from waitline.functions.months import file_month_label
from waitline.sources.scratch import create_scratch_folder
from waitline.sources.tables import StoredTable

# Updating one row of provider_board or growth_alerts rewrites at most this many rows.
ROWS_PER_LIVE_FILE = 20_000


def _source_file_partition_value() -> Column:
    """Build a partition value from the file's month and a hash of its name, which may contain any character."""
    return F.concat_ws("_", file_month_label("source_file"), F.md5("source_file"))


# Each table is partitioned to match its update and filter patterns. Tables that are not
# listed are small or always fully rebuilt.
LAYOUTS = {
    "rtt_raw": {
        "partition_by": "file_month",
        "partition_value": partial(file_month_label, "source_file"),
    },
    "latest_issues": {
        "partition_by": "issued_file",
        "partition_value": _source_file_partition_value,
    },
    "rtt_processed": {"partition_by": "period_date", "wide": True},
    "rtt_cells": {"partition_by": "period_date"},
    "risk_history": {"partition_by": "month"},
    "growth_alerts": {
        "partition_by": "alert_year",
        "partition_value": partial(F.year, "month"),
        "rows_per_file": ROWS_PER_LIVE_FILE,
    },
    "provider_board": {"rows_per_file": ROWS_PER_LIVE_FILE},
}


@dataclass(frozen=True)
class Warehouse:
    """A folder of stored tables, on any file system accessible to all executors.

    Concurrent writes to the same table are not supported.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at ``root``, or create a temporary one that is deleted when the application exits."""
        return cls(
            spark, str(root).rstrip("/") if root else create_scratch_folder(spark)
        )

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, self.root, name, **LAYOUTS.get(name, {}))

    def progress_path(self, job_name: str) -> str:
        """Return the path where a job checkpoints its progress."""
        return f"{self.root}/progress/{job_name}"
