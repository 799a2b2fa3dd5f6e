"""Shared streaming utilities: query startup and tables with idempotent micro-batch writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.dated_table import IntegerPartitionedTable
from tillhouse.sources.folder import PARTITION_COLUMN, ParquetStore

BATCH = "batch_id"

# Compaction fan-in: the number of log partitions at one level that are merged into one at the next.
MERGED_AT_ONCE = 16


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run every ``interval``, such as ``"1 minute"``, or use ``availableNow`` if it is unset."""

    interval: str | None = None
    max_files_per_batch: int | None = None


CATCH_UP = TriggerConfig()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: ParquetStore,
    job: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch, resuming from the job's checkpoint in ``target``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.option("checkpointLocation", f"{target.root}/_progress/{job}").start()


class BatchLog:
    """An append-only table with idempotent writes: a replayed batch overwrites its own rows.

    The log uses tiered compaction. Each batch writes one partition at the lowest level, and a full level is
    compacted into one partition at the next and then reused. A million batches therefore need 80 directories
    and rewrite each row four times. Files are sorted by the columns in ``order``, and the optional
    ``condense`` callback can aggregate or filter rows during compaction.
    """

    def __init__(self, folder: ParquetStore, name: str, order: Sequence[str] = ()):
        self.spark = folder.spark
        self._folder = folder
        self._name = name
        self._order = order

    def add(
        self,
        batch_id: int,
        df: DataFrame,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write a batch's rows and read them back. Call this before reading the log in the same batch."""
        self._make_room(batch_id, condense)
        path = f"{self._folder.path(self._name)}/{PARTITION_COLUMN}={batch_id % MERGED_AT_ONCE}"
        sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
        sorted_df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def before(self, batch_id: int, template_df: DataFrame) -> DataFrame:
        """Return the rows of all batches before ``batch_id``, using the schema of ``template_df``."""
        if batch_id == 0:
            return template_df.limit(0)
        df = self.spark.read.schema(
            f"{template_df.schema.toDDL()}, {BATCH} bigint"
        ).parquet(self._folder.path(self._name))
        return df.filter(F.col(BATCH) < batch_id).drop(BATCH, PARTITION_COLUMN)

    def read(self) -> DataFrame:
        """Return all rows in the log."""
        return self._folder.read(self._name).drop(BATCH)

    def _make_room(
        self, batch_id: int, condense: Callable[[DataFrame], DataFrame] | None
    ) -> None:
        """Compact the levels that are full as of this batch. This is idempotent on replay."""
        level, quotient = 0, batch_id
        while quotient and quotient % MERGED_AT_ONCE == 0:
            level, quotient = level + 1, quotient // MERGED_AT_ONCE
        if level == 0:
            return
        target_partition = level * MERGED_AT_ONCE + quotient % MERGED_AT_ONCE
        table = IntegerPartitionedTable(
            self._folder, self._name, F.lit(target_partition), self._order
        )
        table.recover()
        if table.remark() != batch_id:
            source_partitions = {
                partition
                for partition in table.periods()
                if partition < level * MERGED_AT_ONCE
            }
            df = table.read(source_partitions).drop(BATCH)
            df = condense(df) if condense else df
            table.revise(
                df.withColumn(BATCH, F.lit(batch_id - 1).cast("long")),
                source_partitions,
                remark=batch_id,
            )


class BatchStateStore:
    """State persisted between micro-batches. It is double-buffered so that a replayed batch's input stays intact."""

    def __init__(self, folder: ParquetStore, name: str):
        self.spark = folder.spark
        self._path = f"{folder.root}/_state/{name}"

    def received(self, batch_id: int, template_df: DataFrame) -> DataFrame:
        """Return the state saved by the previous batch, using the schema of ``template_df``."""
        return (
            template_df.limit(0)
            if batch_id == 0
            else self._read(batch_id - 1, template_df)
        )

    def hand_on(self, batch_id: int, state_df: DataFrame) -> DataFrame:
        """Save this batch's resulting state and read it back. Every batch must call this."""
        state_df.write.mode("overwrite").parquet(self._copy(batch_id))
        return self._read(batch_id, state_df)

    def _read(self, batch_id: int, template_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(template_df.schema).parquet(self._copy(batch_id))

    def _copy(self, batch_id: int) -> str:
        return f"{self._path}/{batch_id % 2}"
