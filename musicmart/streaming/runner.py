"""Run a streaming query until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from musicmart.storage.location import Location

# Limits how much work is lost if the query stops while processing a large backlog.
BYTES_PER_BATCH = 64 << 30


def process_available_batches(
    stream: DataFrame,
    root: Location,
    job_name: str,
    merge_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``merge_batch`` on each new micro-batch. An incomplete batch is replayed with the same batch ID."""
    query = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", (root / "control/streams" / job_name).uri)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
