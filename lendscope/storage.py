"""Shared storage utilities: intermediate tables that survive executor loss, small JSON files, and size checks."""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum size per core at which an input with fewer files than cores is still worth repartitioning.
SPREAD_BYTES_PER_CORE = 16 << 20

_SCOPED_SCRATCH_DIRS: ContextVar[list[str]] = ContextVar("scratch folders")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor reaches, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendscope-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return posixpath.join(
        get_shared_dir(spark), f"lendscope-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the shared directory. Anything written there is deleted on application exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        fs, path = _get_fs_and_path(spark, scratch_dir)
        fs.deleteOnExit(path)
        _SCOPED_SCRATCH_DIRS.get([]).append(scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables when it exits, so they do not accumulate in long-running streams."""
    scratch_dirs: list[str] = []
    token = _SCOPED_SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_DIRS.reset(token)
        for scratch_dir in scratch_dirs:
            fs, path = _get_fs_and_path(spark, scratch_dir)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def get_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites any existing dataset at ``path``.

    Raises:
        FileExistsError: if the path contains something other than a dataset. This prevents accidental data loss.
    """
    spark = frame.sparkSession
    has_content = exists(spark, path) and (
        is_file(spark, path) or exists(spark, f"{path}/*")
    )
    if has_content and not exists(spark, f"{path}/{{_SUCCESS,_temporary,part-*}}"):
        raise FileExistsError(f"{path} holds something other than a saved dataset")
    return frame.write.mode("overwrite").option("path", path)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write or overwrite a Parquet table and return a DataFrame backed by the written files."""
    get_overwrite_writer(frame, path).format("parquet").save()
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table that is deleted on application exit.

    The table survives executor loss, supports column pruning, and has a known size.
    """
    with scratch_folder(frame.sparkSession) as scratch_dir:
        frame.write.parquet(scratch_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(scratch_dir)


def configure_checkpoint_dir(spark: SparkSession) -> None:
    """Configure Spark to write checkpoints to the shared directory."""
    sc = spark.sparkContext
    shared_dir = get_shared_dir(spark)
    if shared_dir not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory to truncate its lineage, preserving partitions and row order."""
    configure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def get_size_in_bytes(frame: DataFrame) -> int:
    """Estimate the on-disk size of a stored table, scaled to the columns that the DataFrame selects."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(
    frame: DataFrame, *keys: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition a small stored table across all cores before expensive per-row work. Large tables are unchanged.

    A streaming DataFrame has no size statistics, so the size of its stored ``source`` table is used instead.
    """
    table = frame if source is None else source
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if (
        table.isStreaming
        or get_size_in_bytes(table) > cores * SPREAD_BYTES_PER_CORE
        or len(table.inputFiles()) >= cores
    ):
        return frame
    return frame.repartition(cores, *keys)


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ValueError if there are more than ``limit``."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"too many {description}: at most {limit} are supported")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark can read without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match a path or glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a path is a file rather than a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path).isFile()


def get_mtime_and_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return a file or directory's modification time and size. Each is 0 if the file system does not track it."""
    fs, path = _get_fs_and_path(spark, location)
    status = fs.getFileStatus(path)
    return status.getModificationTime(), status.getLen()


def write_json(
    spark: SparkSession, location: str, document: dict, indent: int | None = 2
) -> None:
    """Write a small dictionary as a single JSON file on any file system that Spark can access."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(json.dumps(document, indent=indent, default=str).encode())
    finally:
        stream.close()


def json_exists(spark: SparkSession, location: str) -> bool:
    """Return whether the JSON file exists and is non-empty. An interrupted write leaves an empty file."""
    return exists(spark, location) and get_mtime_and_size(spark, location)[1] > 0


def read_json(spark: SparkSession, location: str) -> dict:
    """Read a JSON file written by :func:`write_json`."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
