"""File utilities that use the Hadoop FileSystem API to support any shared storage."""

import io
import tempfile
import uuid
from collections.abc import Container
from contextlib import closing
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path that resolves identically for the catalog and all executors."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of files and folders that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def glob_recursive(spark: SparkSession, folder: str, name_pattern: str) -> list[str]:
    """Recursively find paths under a folder whose base name matches a glob pattern."""
    matches = []
    while True:
        fs, children_glob = _get_fs_and_path(spark, f"{folder}/*")
        if not fs.globStatus(children_glob):
            return matches
        matches += glob_paths(spark, f"{folder}/{name_pattern}")
        folder += "/*"


def get_parquet_size(
    spark: SparkSession, uri: str, columns: Container[str]
) -> tuple[int, int]:
    """Return the compressed bytes of ``columns`` and the row count for a Parquet file.

    ``uri`` is a file URI as returned by ``DataFrame.inputFiles``.
    """
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    file_size = fs.getFileStatus(hadoop_path).getLen()
    with closing(fs.open(hadoop_path)) as stream:
        # A Parquet file ends with the footer, the footer length and a four-byte magic number.
        stream.seek(file_size - 8)
        stream.seek(file_size - 8 - int.from_bytes(stream.readNBytes(4), "little"))
        footer = pq.read_metadata(io.BytesIO(stream.readAllBytes()))
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    chunks = [
        group.column(index)
        for group in row_groups
        for index in range(footer.num_columns)
    ]
    selected_chunks = [
        chunk
        for chunk in chunks
        if chunk.path_in_schema.split(".")[0].lower() in columns
    ]
    return (
        sum(chunk.total_compressed_size for chunk in selected_chunks),
        footer.num_rows,
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, contents: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(contents)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def generate_unique_name() -> str:
    """Generate a unique name for a folder or database."""
    return uuid.uuid4().hex


class ScratchFolder:
    """A new temporary folder that is accessible to all executors and deleted on application exit.

    It is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        base_path = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not base_path:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            base_path = tempfile.gettempdir()
        self.path = qualify_path(
            spark, f"{base_path}/tallyhouse-{generate_unique_name()}"
        )
        make_folder(spark, self.path)
        self._file_system, self._located = _get_fs_and_path(spark, self.path)
        self._file_system.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._located, True)
        self._file_system.cancelDeleteOnExit(self._located)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a :class:`ScratchFolder` that lasts until application exit and return its path."""
    return ScratchFolder(spark).path
