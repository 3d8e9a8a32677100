"""Table I/O and working directory helpers for any Spark-accessible file system."""

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from wagepanel.errors import MissingTableError

_SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``, either a single Parquet file or a directory."""
    return join_path(folder, f"{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingTableError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingTableError(f"{path} does not exist")
    return path


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` equals or is under ``folder``, comparing fully qualified paths."""

    def qualify_path(name: str) -> str:
        file_system, hadoop_path = _resolve_hadoop_path(spark, name)
        return join_path(file_system.makeQualified(hadoop_path).toString(), "")

    return qualify_path(path).startswith(qualify_path(folder))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(path, _SUCCESS_MARKER))


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subdirectories that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, join_path(folder, "*", _SUCCESS_MARKER)
    )
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob)
    ]


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table from ``folder``. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(require_exists(spark, table_path(folder, name)))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, partitionBy=list(partition_by))
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def reports_folder(output_dir: str) -> str:
    """Return the directory for small auxiliary reports under ``output_dir``."""
    return join_path(output_dir, "reports")


def write_report(report_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a small report as a single file in the reports directory and read it back."""
    return write_table(
        report_df.repartition(1), table_path(reports_folder(output_dir), name)
    )


def write_text_line(spark: SparkSession, path: str, line: str) -> None:
    """Overwrite ``path`` with one line of ASCII text, without triggering a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.writeBytes(f"{line}\n")


def read_text_line(spark: SparkSession, path: str) -> str | None:
    """Return the line written by ``write_text_line``, or None if ``path`` does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readLine()


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wagepanel-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path for ``job`` in shared storage."""
    return output_dir or _unique_folder_path(spark, job)


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet, which outperforms ``checkpoint_to_storage`` on wave-sized data.

    The table is written to a unique staging directory that is deleted when the application exits.
    """
    staging_dir = _unique_folder_path(rows.sparkSession, "staged")
    staged_df = write_table(rows, staging_dir)
    file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, staging_dir)
    file_system.deleteOnExit(hadoop_path)
    return staged_df


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return join_path(checkpoint_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for ``path``; PySpark has no public API for this."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
