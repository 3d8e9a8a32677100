"""Shared utilities for streaming jobs: file source, query lifecycle and checkpointing."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wagepanel.storage import join_path, require_exists, table_path

# Cap the micro-batch size so that little work is lost if a job stops while processing a backlog.
MAX_FILES_PER_BATCH = 10_000

# By default the file source skips files a week older than the newest. Effectively disable this.
_MAX_FILE_AGE = "36500d"

# Spark keeps one state store per shuffle partition; a few hundred groups need only a few stores.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}

# Per-person state is too large for the JVM heap, so store it in RocksDB.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its sink table and checkpoint location.

    ``store`` writes a micro-batch under its batch ID and must be idempotent.
    ``read`` returns the job's current output.
    """

    stream: DataFrame
    output_mode: str
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    checkpoint: str

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query in the background with a trigger, e.g. ``processingTime="5 minutes"``."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.store)
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table in ``input_dir`` as a stream of existing and new files."""
    require_exists(spark, table_path(input_dir, table_name))
    # The file source requires a directory or a glob. The braces create a glob that matches either
    # a single file or a directory with that name.
    glob_path = join_path(input_dir, f"{{{table_name}.parquet}}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", MAX_FILES_PER_BATCH
    )
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(glob_path)


def checkpoint_path(output_dir: str, table_name: str) -> str:
    """Return the checkpoint location for the job that writes ``table_name`` to ``output_dir``."""
    return join_path(output_dir, "checkpoints", table_name)


def create_isolated_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the caller's config plus overrides that do not affect other jobs."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf_overrides}.items():
        if defaults.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
