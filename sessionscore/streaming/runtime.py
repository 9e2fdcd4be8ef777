"""Helpers for starting and managing this package's streaming queries.

Every function that starts a query returns its handle and takes a trigger ``interval``. With None,
the query processes all available data and stops; with a value such as ``"5 seconds"``, it keeps
running. The checkpoint is stored inside the output directory, so the two cannot be mismatched or
reset independently, and restarting with the same directory resumes where the query stopped.
"""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sessionscore.settings import SHUFFLE_PARTITIONS
from sessionscore.sources import files
from sessionscore.sources.scratch import scratch_scope
from sessionscore.sources.tables import BatchTable

# Trigger interval that starts each micro-batch as soon as data is available.
ZERO_TRIGGER_INTERVAL = "0 seconds"

_PREFIX = "spark.sql.streaming"
_PACKAGE = "org.apache.spark.sql.execution.streaming"

_DEFAULTS = {
    # Keep state on disk and upload only the changes at each checkpoint.
    f"{_PREFIX}.stateStore.providerClass": f"{_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Filter late events by the watermark from all earlier batches, not one that lags by a batch.
    f"{_PREFIX}.statefulOperator.allowMultiple": "false",
}

# On a mounted filesystem, the default checkpoint manager spawns several processes per rename.
_MOUNTED_FS_DEFAULTS = {
    f"{_PREFIX}.checkpointFileManagerClass": (
        f"{_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class BatchFeed:
    """A source for `for_each_batch` that reads a table's committed batches.

    By default, a consumer receives all new batches together under the latest batch ID. With
    ``one_by_one``, it receives them individually, preserving write order and batch boundaries.
    """

    table: BatchTable
    one_by_one: bool = False
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @property
    def sparkSession(self) -> SparkSession:
        return self.table.spark

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "BatchFeed":
        """Return a new feed that applies ``step`` to its rows, like `DataFrame.transform`."""
        return replace(self, steps=(*self.steps, step))

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches and apply all transformations."""
        df = self.table.read_batches(batch_ids)
        for step in self.steps:
            df = step(df)
        return df

    def deliveries(self, commits_df: DataFrame) -> Iterator[tuple[DataFrame, int]]:
        new_ids = get_committed_batch_ids(commits_df)
        for ids in (
            [[batch_id] for batch_id in new_ids]
            if self.one_by_one
            else filter(None, [new_ids])
        ):
            yield self.read(ids), ids[-1]


def get_committed_batch_ids(commits_df: DataFrame) -> list[int]:
    """Return a micro-batch's committed batch IDs, sorted. Rows without an ID are not commits."""
    return sorted(
        batch_id for (batch_id,) in commits_df.select("batch_id").dropna().collect()
    )


Source = DataFrame | BatchFeed
BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class ChainedQuery:
    """Two queries managed as one. A ``head`` batch completes once ``tail`` has processed it."""

    head: StreamingQuery
    tail: StreamingQuery

    def processAllAvailable(self) -> None:
        self.head.processAllAvailable()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            return self.head.awaitTermination(timeout)
        finally:
            if not self.head.isActive:
                self.tail.stop()

    def stop(self) -> None:
        self.head.stop()
        self.tail.stop()


Query = StreamingQuery | ChainedQuery


def _get_default_conf(spark: SparkSession, path: str) -> dict[str, str]:
    defaults = _DEFAULTS | (
        _MOUNTED_FS_DEFAULTS if files.scheme(spark, path) == "file" else {}
    )
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 is excessive on one machine.
        defaults[SHUFFLE_PARTITIONS.key] = str(spark.sparkContext.defaultParallelism)
    return defaults


def _quarantine_incomplete_checkpoint(spark: SparkSession, checkpoint_dir: str) -> None:
    """Move aside an offsets directory that has no complete entries.

    Stopping during the first batch can leave a hidden, partially written file that Spark rejects.
    """
    offsets_dir = f"{checkpoint_dir}/offsets"
    if files.exists(spark, offsets_dir) and not files.names(spark, offsets_dir):
        files.publish(
            spark,
            offsets_dir,
            files.ManagedFolder(spark, checkpoint_dir, "false-start").path,
        )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a query, applying defaults for any config keys the session has not set.

    A query copies the session config on startup, so the config is restored immediately afterwards.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    checkpoint_dir = f"{path}/_checkpoint"
    _quarantine_incomplete_checkpoint(spark, checkpoint_dir)
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
    defaults = _get_default_conf(spark, path)
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def append_rows(
    stream: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append every row of a stream exactly once to a Parquet table."""
    writer = stream.writeStream.format("parquet").options(path=path, compression="zstd")
    return _start_query(stream.sparkSession, writer, path, interval)


def for_each_batch(
    source: Source, handler: BatchHandler, path: str, interval: str | None = None
) -> StreamingQuery:
    """Call ``handler`` with each batch's new or updated rows. Delivery is at-least-once."""
    is_feed = isinstance(source, BatchFeed)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for handler_args in (
            source.deliveries(batch_df) if is_feed else [(batch_df, batch_id)]
        ):
            with scratch_scope():
                handler(*handler_args)

    stream = source.table.announcements() if is_feed else source
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(source.sparkSession, writer, path, interval)


def staging_table(spark: SparkSession, path: str, schema: str) -> BatchTable:
    """Return the table of staged rows that the downstream query has processed.

    `start_chained_query` writes a commit marker for each of its batches.
    """
    return BatchTable(spark, f"{path}/relayed", schema)


def start_chained_query(
    source: Source,
    preprocess: Callable[[DataFrame, int, BatchHandler], None],
    schema: str,
    start_downstream: Callable[[DataFrame, str], StreamingQuery],
    path: str,
    interval: str | None = None,
) -> ChainedQuery:
    """Run a preprocessing step, replanned for each batch, upstream of a stateful query.

    A stateful query's plan is fixed, so a lookup join in it would transfer the whole table in
    every batch. Instead, ``preprocess`` emits rows matching ``schema`` for each batch. They are
    staged in a directory that the downstream query reads and are moved out once processed, so
    both queries see the same batches.
    """
    spark = source.sparkSession
    pending = BatchTable(spark, f"{path}/waiting", schema)
    processed = staging_table(spark, path, schema)

    def forward_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not files.exists(spark, processed.folder(batch_id)):
            preprocess(batch_df, batch_id, pending.append)
            # The first call may return based on a file listing from before the rows were written.
            downstream.processAllAvailable()
            downstream.processAllAvailable()
            if not downstream.isActive:
                raise InterruptedError(
                    f"The query that follows {pending.path} was stopped"
                )
            processed.adopt(pending.folder(batch_id), batch_id)
        processed.announce(batch_id)

    with query_group(wait=False) as queries:
        downstream = start_downstream(
            pending.follow(ignoreMissingFiles=True).drop("batch_id"),
            ZERO_TRIGGER_INTERVAL,
        )
        queries.append(downstream)
        return ChainedQuery(
            for_each_batch(source, forward_batch, path, interval), downstream
        )


def start_stateful(
    source: Source,
    schema: str,
    start_query: Callable[[DataFrame, str | None], StreamingQuery],
    path: str,
    interval: str | None = None,
) -> Query:
    """Call ``start_query(stream, interval)`` on a source with at least the columns in ``schema``.

    A `BatchFeed` is converted to a stream with `start_chained_query`, so the query lists only the
    pending batch's files instead of the table's full history.
    """
    if not isinstance(source, BatchFeed):
        return start_query(source, interval)
    columns = StructType.fromDDL(schema).names

    def project_batch(batch_df: DataFrame, batch_id: int, emit: BatchHandler) -> None:
        emit(batch_df.select(*columns), batch_id)

    return start_chained_query(
        source, project_batch, schema, start_query, f"{path}/_feed", interval
    )


@contextmanager
def query_group(wait: bool) -> Iterator[list[Query]]:
    """Yield a list for registering related queries, and stop them all on any error.

    With ``wait``, exiting the context blocks until all queries have terminated.
    """
    queries: list[Query] = []
    try:
        yield queries
        if wait:
            for query in queries:
                query.awaitTermination()
    except BaseException:
        for query in queries:
            query.stop()
        raise
