"""Versioned table storage in a job's output directory."""

import hashlib
import io
import logging
import re
import sys
import uuid
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from functools import partial
from posixpath import basename
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.runtime import to_arrow_table, run_in_parallel
from cohortmill.session import scratch_folder
from cohortmill.sources.files import HadoopFileSystem, list_data_files

log = logging.getLogger(__name__)

ALL_BATCHES = range(sys.maxsize)
NO_BATCH = -1

_FOLDER_NAME = re.compile(
    r"(?P<number>\d+)-(?P<run_key>\w+)(?:-batch(?P<batch_id>\d+)|-in-(?P<split>\d+-\w+))?"
)
_SPLITS = "_splits"
_TABLE = "_table"
_PROGRESS = "_progress"


class _TableVersion(NamedTuple):
    """A version directory of a table, containing either a full snapshot or a single batch."""

    number: int
    run_key: str
    batch_id: int
    path: str


class Workspace:
    """Versioned Parquet tables under one root directory, written so that a job can be safely interrupted.

    Every write goes to a new version directory, `<root>/<table>/<number>-<run key>`,
    and is committed once Spark writes its `_SUCCESS` marker. Readers use the latest
    committed version. A rerun therefore replaces a table atomically, an interrupted
    write leaves the previous version intact, and nothing is ever deleted.

    `run_key` identifies the inputs and settings of a run. Work is only resumed
    from tables that were written under the same key. Only one job at a time may
    write to a workspace.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, run_key: str = "run"
    ):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{scratch_folder(spark)}/{uuid.uuid4().hex}"
        )
        self.run_key = run_key
        # A later run cannot resume from a randomly named scratch directory, so its inputs need no run key.
        self.is_resumable = bool(root)
        self._files = HadoopFileSystem(spark, self.root)

    @classmethod
    def for_run(
        cls,
        spark: SparkSession,
        root: str | None,
        input_paths: Sequence[str],
        settings=None,
    ) -> "Workspace":
        """Create a workspace that resumes earlier work only if the input files and settings are unchanged."""
        return cls(spark, root).keyed_by(input_paths, settings)

    def keyed_by(self, input_paths: Sequence[str], settings=None) -> "Workspace":
        """Return this workspace with a run key hashed from the settings and input file paths, sizes and mtimes."""
        if not self.is_resumable:
            return self
        files = list_data_files(self.spark, input_paths)
        fingerprint = files.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*files.columns))
        ).first()
        run_key = hashlib.sha256(
            repr((tuple(fingerprint), settings)).encode()
        ).hexdigest()[:12]
        return Workspace(self.spark, self.root, run_key)

    def as_of(self, name: str) -> "Workspace":
        """Return this workspace with the key of the run that last wrote the table `name`."""
        return Workspace(
            self.spark,
            self.root,
            _FOLDER_NAME.fullmatch(basename(self.location(name)))["run_key"],
        )

    def within(self, name: str) -> "Workspace":
        """Return a workspace in the subdirectory `name`, with the same run key."""
        return Workspace(self.spark, f"{self.root}/{name}", self.run_key)

    def for_progress(self, step: str) -> "Workspace | None":
        """Return a nested workspace for checkpointing a long-running step, or None if this one is not resumable."""
        return self.within(f"{_PROGRESS}/{step}") if self.is_resumable else None

    def run_path(self, name: str) -> str:
        """Return this run's path for a Spark-managed directory, such as a streaming checkpoint."""
        return f"{self.root}/{name}/{self.run_key}"

    # Snapshot tables

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table with `df` and return the written rows."""
        path = self.write_files(name, df, partition_by=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_files(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> str:
        """Replace a table with `df` and return the output directory."""
        return self._save(name, self.run_key, df, fmt, partition_by)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_in_parallel(
            self.spark,
            *(partial(self.write_files, name, df) for name, df in tables.items()),
        )

    def write_split(self, df: DataFrame, table_col: str, names: Sequence[str]) -> None:
        """Replace the tables `names` in one pass over `df`, routing each row to the table named in `table_col`.

        Rows are written as partitions under `_splits` and left there, because a move on an object store
        is a copy. Each table gets a version directory with no data, whose name points to its partition.
        """
        split_dir = self.write_files(
            _SPLITS, df.withColumnRenamed(table_col, _TABLE), partition_by=[_TABLE]
        )
        for name in names:
            if self._files.exists(partition_dir := f"{split_dir}/{_TABLE}={name}"):
                self._files.touch(f"{partition_dir}/_SUCCESS")
                self._files.touch(
                    f"{self._next_path(name, self.run_key)}-in-{basename(split_dir)}/_SUCCESS"
                )
            else:
                self.write_files(name, df.drop(table_col).limit(0))

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Write several small tables, each as a single file."""
        self.write_all({name: df.coalesce(1) for name, df in reports.items()})

    def write_rows(
        self, name: str, rows: Sequence[Sequence], schema: str, batch_id: int = NO_BATCH
    ) -> None:
        """Replace a small table or append a batch to it without a Spark job. Fast enough to call every iteration."""
        path = self._next_path(
            name,
            self.run_key if batch_id == NO_BATCH else f"{self.run_key}-batch{batch_id}",
        )
        pq.write_table(
            to_arrow_table(rows, StructType.fromDDL(schema)), buffer := io.BytesIO()
        )
        self._files.create(f"{path}/part-00000.parquet", buffer.getvalue())
        self._files.touch(f"{path}/_SUCCESS")

    def location(self, name: str) -> str:
        """Return the directory of the table's latest committed version, for tools that read it directly."""
        latest = next(self._finished_writes(name), None)
        if latest is None:
            raise FileNotFoundError(f"No finished table '{name}' under {self.root}.")
        return latest.path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def read_own(self, name: str) -> DataFrame:
        """Read the latest version written by this run, even if another run has since replaced the table."""
        latest = next(
            (
                version
                for version in self._finished_writes(name)
                if version.run_key == self.run_key
            ),
            None,
        )
        if latest is None:
            raise FileNotFoundError(
                f"The run {self.run_key} has no finished table '{name}' under {self.root}."
            )
        return self.spark.read.parquet(latest.path)

    def has(self, name: str) -> bool:
        """Return whether any run has committed a version of the table."""
        return next(self._finished_writes(name), None) is not None

    def finished(self, name: str) -> bool:
        """Return whether the table's latest committed version was written by this run."""
        latest = next(self._finished_writes(name), None)
        return latest is not None and latest.run_key == self.run_key

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the table if this run committed its latest version, otherwise build and write it."""
        if not self.finished(name):
            return self.write(name, build(), partition_by)
        log.info("Reusing %s/%s", self.root, name)
        return self.read(name)

    # Incremental tables, appended by batch ID

    def append(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch to a table. Reusing a batch ID replaces that batch, so replays are idempotent."""
        return self.spark.read.schema(df.schema).parquet(
            self.append_files(name, df, batch_id)
        )

    def append_files(
        self,
        name: str,
        df: DataFrame,
        batch_id: int,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> str:
        """Like `append`, but return the batch's output directory."""
        return self._save(
            name, f"{self.run_key}-batch{batch_id}", df, fmt, partition_by
        )

    def batches(
        self, name: str, batch_ids: Container[int] = ALL_BATCHES
    ) -> dict[int, str]:
        """Map each of `batch_ids` that this run has committed to the table to its directory."""
        return {
            version.batch_id: version.path
            for version in sorted(self._finished_writes(name, batch_ids))
        }

    def last_batch(self, name: str, batch_ids: Container[int] = ALL_BATCHES) -> int:
        """Return the ID among `batch_ids` that this run committed most recently, or NO_BATCH."""
        return next(
            (version.batch_id for version in self._finished_writes(name, batch_ids)),
            NO_BATCH,
        )

    def read_batches(
        self, name: str, batch_ids: Container[int] = ALL_BATCHES
    ) -> DataFrame:
        paths = self.batches(name, batch_ids).values()
        if not paths:
            raise FileNotFoundError(f"No finished batch of '{name}' under {self.root}.")
        return self.spark.read.parquet(*paths)

    def batch_pattern(self, name: str) -> str:
        """Return a glob matching all batch directories, for readers that accept only a single path."""
        batch_dirs = ",".join(map(basename, self.batches(name).values()))
        return f"{self.root}/{name}/{{{batch_dirs}}}"

    def _save(
        self,
        name: str,
        suffix: str,
        df: DataFrame,
        fmt="parquet",
        partition_by: Sequence[str] = (),
    ) -> str:
        path = self._next_path(name, suffix)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(path, format=fmt, partitionBy=list(partition_by) or None)
        if (
            partition_by
            and fmt == "parquet"
            and not any("=" in entry for entry in self._files.names_in(path))
        ):
            # An empty partitioned write leaves no file to infer the schema from, so rewrite it unpartitioned.
            return self._save(name, suffix, df.limit(0))
        log.info("Wrote %s", path)
        return path

    def _next_path(self, name: str, suffix: str) -> str:
        next_version = (
            max((version.number for version in self._writes(name)), default=0) + 1
        )
        return f"{self.root}/{name}/{next_version:06d}-{suffix}"

    def _writes(self, name: str) -> Iterator[_TableVersion]:
        for dir_name in self._files.names_in(f"{self.root}/{name}"):
            if match := _FOLDER_NAME.fullmatch(dir_name):
                batch_id = int(match["batch_id"] or NO_BATCH)
                split = match["split"]
                relative_path = (
                    f"{_SPLITS}/{split}/{_TABLE}={name}"
                    if split
                    else f"{name}/{dir_name}"
                )
                yield _TableVersion(
                    int(match["number"]),
                    match["run_key"],
                    batch_id,
                    f"{self.root}/{relative_path}",
                )

    def _finished_writes(
        self, name: str, batch_ids: Container[int] | None = None
    ) -> Iterator[_TableVersion]:
        """Yield committed versions, newest first: all full snapshots, or this run's batches in `batch_ids`."""
        for version in sorted(self._writes(name), reverse=True):
            if batch_ids is None:
                is_match = version.batch_id == NO_BATCH
            else:
                is_match = (
                    version.run_key == self.run_key and version.batch_id in batch_ids
                )
            if is_match and self._files.exists(f"{version.path}/_SUCCESS"):
                yield version
