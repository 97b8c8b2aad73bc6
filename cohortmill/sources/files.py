"""Helpers for listing and monitoring directories on any file system that Spark can read."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def landing_reader(spark: SparkSession, max_files_per_trigger: int) -> DataStreamReader:
    """Return a stream reader that processes each file in a directory once, oldest first.

    With the default `maxFileAge`, Spark would silently skip a file moved in with a modification time over a week old.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the path, size and modification time of every data file in `paths`."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(str, paths)))
    )
    return files.select("path", "length", "modificationTime")


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `root`, which PySpark does not expose."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        return [entry.getPath().getName() for entry in entries]

    def head(self, path: str, n_bytes: int) -> bytes:
        """Read the first `n_bytes` of a file, decompressing it if its extension matches a compression codec."""
        codec = self._hadoop.io.compress.CompressionCodecFactory(
            self._system.getConf()
        ).getCodec(self._path(path))
        raw_stream = self._system.open(self._path(path))
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def create(self, path: str, content: bytes) -> None:
        """Write a small file, failing if the path already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def touch(self, path: str) -> None:
        self._system.createNewFile(self._path(path))
