"""Helpers for the cluster's shared file system and for materializing intermediate results.

Outputs are never overwritten in place. Each is written to a hidden temporary path and then renamed,
so readers never see a partial write. As with Spark's streaming checkpoints, this requires a file
system with atomic renames.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def publish(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Atomically create ``target`` using ``write``, if absent. Return whether it was created."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        return False
    temp_path = f"{target_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    write(temp_path)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], target_path
    ):
        raise OSError(
            f"could not publish {target}; is another job writing to the same folder?"
        )
    return True


def write_text_if_absent(spark: SparkSession, target: str, text: str) -> None:
    """Create a small text file unless it exists."""

    def write(temp_path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(spark, temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    publish(spark, target, write)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.range(1).limit(0).select(F.inline(F.lit(None).cast(ArrayType(schema))))


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read Parquet data from ``folders``, or return an empty DataFrame if none are given."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_dataframe(spark, schema)
    )


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or else Zstandard, which unlike Snappy compresses random IDs."""
    return spark.conf.get(_PARQUET_CODEC_SETTING, None) or "zstd"


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with compression configured for long-lived Parquet output."""
    return rows.write.option("compression", parquet_codec(rows.sparkSession))


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application exits."""
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quireflow-"))
        root_dir = sc.getCheckpointDir()
    scratch_dir = f"{root_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the copy
    has size statistics for join planning and supports column pruning on later reads.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but scoped to a ``with`` block so long-running jobs leak no files."""
    scratch_dir = create_scratch_folder(rows.sparkSession, "staged")
    try:
        yield _write_and_read_back(rows, scratch_dir)
    finally:
        fs, hadoop_path = _get_fs_and_path(rows.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages DataFrames, all cleaned up when the ``with`` block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


def _write_and_read_back(rows: DataFrame, scratch_dir: str) -> DataFrame:
    """Round-trip ``rows`` through Parquet, eagerly freeing shuffle files as they are not reused."""
    conf = rows.sparkSession.conf
    if is_unset := conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(f"{scratch_dir}/rows")
    finally:
        if is_unset:
            conf.unset(_SHUFFLE_CLEANUP_SETTING)
    return read_folders(rows.sparkSession, rows.schema, [f"{scratch_dir}/rows"])
