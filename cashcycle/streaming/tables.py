"""A streaming sink that upserts each micro-batch into a table exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cashcycle.operators.joins import last_per_key
from cashcycle.runtime import scratch_scope
from cashcycle.session import with_default_settings
from cashcycle.sources.snapshots import (
    MissingInputError,
    Snapshot,
    iter_snapshots_newest_first,
    publish,
    read_increments,
)

_ROWS_TABLE = "rows"
_VERSION_COLUMN = "_version"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: the maximum files per micro-batch and the polling interval.

    Without an ``interval`` such as ``"5 minutes"``, the query processes available files and stops.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class UpsertTable:
    """A table of the latest row per key, stored as a series of snapshots in ``folder``.

    A micro-batch writes only changed rows, so its cost does not grow with the table. The table is
    compacted every ``compact_every`` snapshots, and reads start from the latest compaction.
    Snapshot numbers derive from batch IDs, so a batch replayed after a failure is skipped.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    compact_every: int = 50

    def exists(self) -> bool:
        return any(iter_snapshots_newest_first(self.spark, self.folder))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read current rows, optionally filtering to the keys in ``only`` before deduplicating."""
        snapshots = self._since_compaction()
        if not snapshots:
            raise MissingInputError(f"No stream has written to {self.folder}.")
        df = read_increments(snapshots, _ROWS_TABLE)
        if only is not None:
            df = df.join(only, list(self.keys), "left_semi")
        return (self._newest(df) if len(snapshots) > 1 else df).drop(_VERSION_COLUMN)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's new and changed rows, unless the batch is already committed."""
        version = batch_id + 1
        snapshots = self._since_compaction()
        if snapshots and snapshots[-1].number > version:
            raise RuntimeError(
                f"{self.folder} holds later batches than its stream's checkpoint."
            )
        if snapshots and snapshots[-1].number == version:
            # A stateful query only commits its state if the batch is evaluated.
            changes.write.format("noop").mode("append").save()
            return
        df = changes.withColumn(_VERSION_COLUMN, lit(version).cast("long"))
        base_version = snapshots[0].number if snapshots else version
        if len(snapshots) >= self.compact_every:
            df = self._newest(df.unionByName(read_increments(snapshots, _ROWS_TABLE)))
            base_version = version
        with publish(self.spark, self.folder, version) as output:
            output.write(_ROWS_TABLE, df)
            output.write_report({"starts_at": base_version})

    def follow(
        self,
        stream: DataFrame,
        config: TriggerConfig,
        transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> StreamingQuery:
        """Start a query that applies ``transform`` to each micro-batch and upserts the result.

        Keys never expire, so state is kept on disk in RocksDB unless the session sets a provider.
        """

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.upsert(transform(batch), batch_id)

        trigger = (
            {"processingTime": config.interval}
            if config.interval
            else {"availableNow": True}
        )
        return (
            with_default_settings(
                stream, {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER}
            )
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, _VERSION_COLUMN).select(*df.columns)

    def _since_compaction(self) -> list[Snapshot]:
        snapshots = iter_snapshots_newest_first(self.spark, self.folder)
        latest = next(snapshots, None)
        if latest is None:
            return []
        base_version = latest.read_report()["starts_at"]
        return [
            latest,
            *takewhile(lambda snapshot: snapshot.number >= base_version, snapshots),
        ][::-1]
