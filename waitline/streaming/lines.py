"""Streaming queries that write return lines: all processed lines, or only the latest issues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waitline.operators.cleaning import get_dropped_lines, process
from waitline.operators.revisions import newest_issues
from waitline.sources.warehouse import Warehouse
from waitline.streaming.running import start


def start_line_processing(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    mergers: DataFrame,
    every: str | None = None,
    period_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Append processed lines to ``rtt_processed`` and dropped lines to ``rtt_quarantine``.

    ``period_formats`` are accepted in addition to the default formats.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table("rtt_processed").put_batch(
            process(batch_df, mergers, period_formats=period_formats), batch_id
        )
        warehouse.table("rtt_quarantine").put_batch(
            get_dropped_lines(batch_df, period_formats), batch_id
        )

    return start(raw_stream, warehouse, "rtt_processed", write_batch, every=every)


def start_latest_issues(
    warehouse: Warehouse, issues_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_issues`` with the deduplicated lines of each file's latest issue.

    The target table serves as the state. Each micro-batch is merged with the existing lines of the
    affected files, so duplicates and superseded lines are detected however far apart they arrive.
    """
    issues_table = warehouse.table("latest_issues")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        if issues_table.is_ready():
            issues_table.update(
                batch_df,
                lambda existing_df: newest_issues(existing_df.unionByName(batch_df)),
            )
        else:
            issues_table.overwrite(newest_issues(batch_df))

    return start(issues_stream, warehouse, "latest_issues", write_batch, every=every)
