"""Run streaming queries that write to a table store.

Results must include arbitrarily late rows, so the queries set no watermarks. Joins run inside
`foreachBatch`, where adaptive query execution (AQE) handles skew, which it does not do in a stateful plan.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tilltune.sources.store import Revision, TableStore

# Use RocksDB because these streams never evict keys, so their state would outgrow the heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to a table store.

    `result` is the name of the output table, which is read through `view` if its rows must be merged on read.
    `is_stateful` indicates that `rows` ends in an aggregation.
    """

    rows: DataFrame
    apply_batch: Callable[[Revision, DataFrame], None]
    result: str
    is_stateful: bool = False
    view: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self, store: TableStore, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job: indefinitely with a `trigger_interval` like '1 minute', else until caught up."""
        writer = (
            self.rows.writeStream.outputMode("update" if self.is_stateful else "append")
            .option("checkpointLocation", f"{store.folder}/checkpoint")
            .foreachBatch(partial(self._commit, store))
        )
        if trigger_interval:
            self._publish_starting_tables(store)
        with _use_rocksdb_state_store(store.spark):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, store: TableStore) -> DataFrame:
        """Process all available data and return the result table."""
        self.start(store).awaitTermination()
        self._publish_starting_tables(store)
        return self.read(store)

    def read(self, store: TableStore) -> DataFrame:
        """Read the result table from the latest published revision."""
        return (
            self.view(store.read(self.result)) if self.view else store.read(self.result)
        )

    def _publish_starting_tables(self, store: TableStore) -> None:
        """Initialize a new store with an empty batch, so the result table exists before any file arrives."""
        if self.result not in store.current():
            empty_df = (
                store.spark.range(0)
                .select(lit(None).cast(self.rows.schema).alias("row"))
                .select("row.*")
            )
            with store.revise() as revision:
                self.apply_batch(revision, empty_df)

    def _commit(self, store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the batch's changes together with its id, so that a replay after a restart is idempotent.

        Spark saves streaming state while the batch is evaluated, so a stateful batch is evaluated
        exactly once and in full, even if it is a replay.
        """
        last_batch_id = store.current().progress
        if last_batch_id is None or batch_id > last_batch_id:
            with store.revise() as revision:
                self.apply_batch(
                    revision,
                    (
                        revision.overwrite("last_batch", batch_df)
                        if self.is_stateful
                        else batch_df
                    ),
                )
                revision.progress = batch_id
        elif self.is_stateful:
            batch_df.write.format("noop").mode("append").save()


def flag_new_keys(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each batch's distinct keys, with `is_new` set for those not seen in an earlier batch.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause a straggler task.
    """
    batch_time = col("batch_time")
    timestamped_df = stream.select(
        *key_columns, current_timestamp().alias("batch_time")
    )
    return timestamped_df.groupBy(*key_columns).agg(
        (F.min(batch_time) == F.max(batch_time)).alias("is_new")
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless the session already configures a state store."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
