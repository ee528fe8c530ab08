"""Write streams to tables with exactly-once semantics per micro-batch."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from leafmill.operators.skew import first_per_key
from leafmill.settings import SHUFFLE_PARTITIONS, defaulting_to
from leafmill.sources.locations import scratch_scope
from leafmill.sources.staging import materialize
from leafmill.sources.tables import AppendTable, KeyedTable

log = logging.getLogger(__name__)

Table = AppendTable | KeyedTable

# Takes a micro-batch and its ID. Committing to the stream's target table must be its last step.
BatchWriter = Callable[[DataFrame, int], object]


def run_available_batches(
    stream: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> int:
    """Call ``write_batch`` on each micro-batch available since the last run, then stop.

    Spark replays a batch if the job stopped before checkpointing it. If the table already has that batch, it is
    written to the noop sink, because stateful operators only persist their state when their output is consumed.

    Returns the number of late rows dropped by the watermark, and logs a warning if there are any.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            batch_df.write.format("noop").mode("append").save()
            return
        # Clean up intermediate results after each batch so they don't accumulate in a long-running job.
        with scratch_scope(table.spark):
            write_batch(batch_df, batch_id)

    table.create()
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", table.progress.path
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    late_row_count = sum(
        op.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for op in progress.stateOperators
    )
    if late_row_count:
        log.warning(
            "%d rows came behind the watermark and did not reach %s",
            late_row_count,
            table.location,
        )
    return late_row_count


def run_available_batches_stateful(
    stream: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> int:
    """Call :func:`run_available_batches` with one state partition per core, unless the session sets a count.

    The state partition count is fixed on the first run and adaptive query execution does not adjust it. Spark's
    default of 200 is too high for one machine and too low for a large cluster.
    """
    with defaulting_to(
        table.spark,
        {SHUFFLE_PARTITIONS: str(table.spark.sparkContext.defaultParallelism)},
    ):
        return run_available_batches(stream, table, write_batch, output_mode)


def upsert_updates(aggregate: DataFrame, table: KeyedTable) -> None:
    """Keep a table in sync with a streaming aggregate by upserting each batch's updated rows."""
    run_available_batches_stateful(
        aggregate,
        table,
        lambda batch_df, batch_id: table.merge(batch_df, {"batch": batch_id}),
        "update",
    )


def append_first_per_key(
    stream: DataFrame,
    table: AppendTable,
    key: str,
    order_by: Sequence[str],
    multi_batch: bool = False,
) -> None:
    """Append one row per key: the first by ``order_by`` among the rows available in the run that first sees the key.

    Set ``multi_batch`` if a run can span several micro-batches. Each batch's first rows are then staged and
    deduplicated after the backlog is processed, so the result does not depend on batch boundaries.

    Existing keys are looked up in the table itself, so no state store is needed. Hot keys are pre-aggregated before
    the shuffle.
    """
    staging_table = AppendTable(table.location / "set_aside", stream.schema.toDDL())

    def append_new_keys(df: DataFrame, batch_id: int) -> None:
        table.append(
            exclude_existing_keys(first_per_key(df, [key], order_by), table, key),
            batch_id,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if multi_batch:
            staging_table.append(first_per_key(batch_df, [key], order_by), batch_id)
        else:
            append_new_keys(
                batch_df.unionByName(staging_table.read(after=table.last_batch())),
                batch_id,
            )

    run_available_batches(stream, table, write_batch)
    if staging_table.last_batch() > table.last_batch():
        append_new_keys(
            staging_table.read(after=table.last_batch()), staging_table.last_batch()
        )


def exclude_existing_keys(df: DataFrame, table: AppendTable, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in the table. ``df`` must have unique keys.

    The table is first semi-joined to the input keys, so for a small batch its key column is scanned but not shuffled.
    """
    if table.last_batch() < 0:
        return df
    df = materialize(df)
    existing_keys = table.read().select(key).join(df.select(key), key, "left_semi")
    return df.join(existing_keys, key, "left_anti")
