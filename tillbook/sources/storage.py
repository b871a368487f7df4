"""Shared storage utilities and fault-tolerant checkpointing of intermediate results."""

import json
import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SUCCESS = "_SUCCESS"
_PUBLISHED_MARKER = "_PUBLISHED"
# Metadata that file systems and Spark writers create alongside the data files.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(committed|started)_\w+|\..*\.crc"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillbook/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory and delete it when the `with` block exits."""
    temp_dir = make_temp_path(spark, "scratch")
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate `rows` once and store the result in a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def write_files(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the Parquet table at `path` and write a `_SUCCESS` marker."""
    writer = rows.write.options(
        **{
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `rows` with `write_files` and return a DataFrame that reads the written table."""
    write_files(rows, path, *partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_atomically(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write a new table to a staging directory and rename it to `path`, so streams never see partial output."""
    fs, target = _get_fs_and_path(rows.sparkSession, path)
    if fs.exists(target):
        # Overwrite partial output from an interrupted attempt on storage that implements rename as a copy.
        write_files(rows, path, *partition_by)
        return
    staging_path = f"{path.rpartition('/')[0]}/_drafts/{uuid.uuid4().hex}"
    write_files(rows, staging_path, *partition_by)
    if not fs.rename(_get_fs_and_path(rows.sparkSession, staging_path)[1], target):
        raise OSError(f"{staging_path} could not be renamed to {path}")


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a write to `path` has been committed."""
    fs, marker_path = _get_fs_and_path(spark, f"{path}/{_SUCCESS}")
    return fs.exists(marker_path)


def list_committed_subdirs(
    spark: SparkSession, path: str, marker: str = _SUCCESS
) -> list[str]:
    """List the names of the immediate subdirectories of `path` that contain the commit marker."""
    fs, marker_glob = _get_fs_and_path(spark, f"{path}/*/{marker}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or []
    ]


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, child_glob = _get_fs_and_path(spark, f"{path}/*")
    return [
        status.getPath().getName()
        for status in fs.globStatus(child_glob) or []
        if status.isDirectory()
    ]


def list_hidden_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list the non-metadata paths under `pattern` that Spark skips due to a `_` or `.` name prefix."""
    fs, path = _get_fs_and_path(spark, pattern)
    candidates = [
        status.getPath() for status in fs.globStatus(path) or [] if status.isFile()
    ]
    while fs.globStatus(_get_fs_and_path(spark, f"{pattern}/*")[1]):
        candidates += [
            status.getPath()
            for status in fs.globStatus(_get_fs_and_path(spark, f"{pattern}/[_.]*")[1])
        ]
        pattern += "/*"
    names = {path.toString(): path.getName() for path in candidates}
    return [
        path
        for path, name in names.items()
        if name[0] in "_." and not _METADATA_FILE_PATTERN.fullmatch(name)
    ]


class VersionedOutput:
    """An output that stores each version in its own numbered directory under `path`.

    A version becomes visible when it is published and is never overwritten. The current version therefore stays
    readable while the next is written, and can be its input. An interrupted write only leaves an unused directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def next_folder(self) -> str:
        return self._folder(
            max(self._numbers(list_subdirs(self.spark, self.path)), default=0) + 1
        )

    def newest_written(self) -> str | None:
        """Return the latest directory with a committed Spark write, whether or not it is published."""
        return self._newest(_SUCCESS)

    def current(self) -> str | None:
        return self._newest(_PUBLISHED_MARKER)

    def publish(self, folder: str, metadata: dict) -> None:
        """Make a fully written `folder` the current version with one rename of a marker file containing `metadata`."""
        fs, staging_path = _get_fs_and_path(
            self.spark, f"{folder}/_draft-{uuid.uuid4().hex}"
        )
        with closing(fs.create(staging_path)) as stream:
            stream.write(json.dumps(metadata).encode())
        if not fs.rename(
            staging_path,
            _get_fs_and_path(self.spark, f"{folder}/{_PUBLISHED_MARKER}")[1],
        ):
            raise OSError(f"{folder} could not be published")

    def note(self, folder: str) -> dict:
        fs, marker_path = _get_fs_and_path(self.spark, f"{folder}/{_PUBLISHED_MARKER}")
        with closing(fs.open(marker_path)) as stream:
            return json.loads(stream.readAllBytes())

    def _newest(self, marker: str) -> str | None:
        versions = self._numbers(list_committed_subdirs(self.spark, self.path, marker))
        return self._folder(max(versions)) if versions else None

    def _folder(self, version: int) -> str:
        return f"{self.path}/generation-{version}"

    @staticmethod
    def _numbers(dir_names: list[str]) -> list[int]:
        return [
            int(match[1])
            for name in dir_names
            if (match := re.fullmatch(r"generation-(\d+)", name))
        ]


def await_complete(spark: SparkSession, path: str, timeout: float, poll: float) -> None:
    """Wait up to `timeout` seconds for a committed write to appear at `path`."""
    deadline = time.monotonic() + timeout
    while not is_committed(spark, path):
        if time.monotonic() >= deadline:
            raise TimeoutError(f"{path} was not complete after {timeout} seconds")
        time.sleep(poll)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`.

    Unlike readers and writers, the catalog resolves relative paths against its own directory.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects, which work on any storage that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
