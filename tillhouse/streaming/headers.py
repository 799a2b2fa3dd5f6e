"""Apply header corrections to the stored header table as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import header_feed
from tillhouse.plans.corrections import header_table, merge_versions
from tillhouse.session import run_actions_concurrently
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import stream_raw
from tillhouse.streaming.batches import (
    CATCH_UP,
    BatchLog,
    TriggerConfig,
    start_foreach_batch,
)


def get_quarantine_log(target: ParquetStore) -> BatchLog:
    """Return the log that stores each invalid record once, with its payload and rejection reason."""
    return BatchLog(target, "live_feed_quarantine")


def start(
    inbox: str, target: ParquetStore, pace: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Stream the header feed and merge it into the table initialized by ``corrections.seed_headers``.

    Version precedence is independent of arrival order, so replaying a batch is idempotent.
    """
    headers = header_table(target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_actions_concurrently(
            target.spark,
            lambda: get_quarantine_log(target).add(
                batch_id, header_feed.invalid_records(batch_df)
            ),
            lambda: merge_versions(headers, header_feed.feed_versions(batch_df)),
        )

    feed = stream_raw(
        target.spark, inbox, "pos_document_feed", pace.max_files_per_batch
    )
    return start_foreach_batch(
        header_feed.parse(feed), process_batch, target, headers.name, pace
    )
