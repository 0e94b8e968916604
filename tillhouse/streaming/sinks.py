"""Streaming sinks that write to warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import scratch_scope
from tillhouse.session import configured
from tillhouse.warehouse import StoredTable

# Without a watermark, state grows with the number of keys, so default to RocksDB to keep it off-heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch_query(
    stream_df: DataFrame,
    table: StoredTable,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows and its batch ID to `apply_batch`, which writes `table`.

    Spark replays the unfinished batch after a restart, so `apply_batch` must be idempotent.
    """

    def apply_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_batch(batch_df, batch_id)

    if table.exists():
        table.publish()
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(apply_batch_with_cleanup)
        .option("checkpointLocation", table.stream_checkpoint())
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    spark = stream_df.sparkSession
    with configured(
        spark,
        {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONFIG.items()
        },
    ):
        return writer.start()


def start_upsert_query(
    agg_df: DataFrame, table: StoredTable, keys: Sequence[str], every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing only the groups updated in each micro-batch."""
    return start_foreach_batch_query(
        agg_df, table, lambda batch_df, _: table.upsert(batch_df, keys), every
    )
