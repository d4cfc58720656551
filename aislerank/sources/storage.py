"""Storage utilities beyond Spark's writers: single-file writes, atomic commits and upserts.

All I/O uses the Hadoop FileSystem API, so any shared file system is supported. Data files are
immutable. A job writes a new directory and then commits a small manifest that points to it, so
readers see either the old or the new snapshot, and a failed job leaves the old one intact.
Superseded directories are retained for in-flight readers and for rollback; expiring them is left
to the storage retention policy.
"""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

log = logging.getLogger(__name__)

# Compaction rewrites a keyed table's base once the ratio of delta to base rows reaches this value.
COMPACTION_THRESHOLD_RATIO = 0.1


def new_run_directory(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the checkpoint directory, for a job with no output path."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    directory = f"{checkpoint_dir.rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, directory)
    return directory


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to shared storage as Parquet and read it back.

    Unlike a checkpoint, this is compressed, allows column pruning and provides size statistics.
    """
    path = new_run_directory(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationStateStore:
    """Persists the state of an iterative algorithm, retaining only the latest iteration.

    Each state is a table in a dedicated run directory. A checkpoint could not be deleted, and would
    preserve the planner's size estimate, which is squared by every self-join in the iteration.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_run_directory(spark, name)
        self._n_stored = 0

    def advance(self, state: DataFrame) -> DataFrame:
        """Write the next state and read it back, invalidating DataFrames on the previous state."""
        path = f"{self._folder}/{self._n_stored}"
        state.write.option("parquet.enable.dictionary", False).parquet(path)
        # Delete the previous state only after the write, since a retried task may still read it.
        if self._n_stored:
            previous_path = self._spark._jvm.org.apache.hadoop.fs.Path(
                f"{self._folder}/{self._n_stored - 1}"
            )
            previous_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                previous_path, True
            )
        self._n_stored += 1
        return self._spark.read.schema(state.schema).parquet(path)


def write_document(
    spark: SparkSession, path: str, text: str, replace: bool = True
) -> bool:
    """Write a single text file atomically.

    Returns False if the file already exists and `replace` is False.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    target_path = hadoop.Path(path)
    temp_path = hadoop.Path(target_path.getParent(), f".{uuid.uuid4().hex}.tmp")
    fs = target_path.getFileSystem(hadoop_conf)
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    try:
        hadoop.FileContext.getFileContext(fs.getUri(), hadoop_conf).rename(
            temp_path, target_path, options
        )
    except Py4JJavaError:
        fs.delete(temp_path, False)
        if replace or not fs.exists(target_path):
            raise
        return False
    return True


def read_document(spark: SparkSession, path: str) -> dict:
    """Read and parse a JSON file."""
    source_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = source_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(
        source_path
    )
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_latest_commit(spark: SparkSession, location: str) -> tuple[int, dict | None]:
    """Return the version and manifest of the latest commit, or (0, None) if there is none."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/_commits/*.json")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    commits = fs.globStatus(pattern)
    if not commits:
        return 0, None
    # Hadoop sorts glob matches by name, and version numbers are zero-padded.
    latest_path = commits[len(commits) - 1].getPath()
    return int(latest_path.getName().removesuffix(".json")), read_document(
        spark, latest_path.toString()
    )


def commit(spark: SparkSession, location: str, number: int, document: dict) -> bool:
    """Commit `document` as version `number`. Return False if that version already exists."""
    path = f"{location}/_commits/{number:012d}.json"
    return write_document(spark, path, json.dumps(document, indent=2), replace=False)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table whose upsert cost scales with the batch size.

    A merge appends its batch as a delta, and reads combine the deltas with the base. Once there are
    more than `max_deltas`, a merge compacts them into one, rewriting the base only if they have
    reached `COMPACTION_THRESHOLD_RATIO` of its rows. Rows are hash-bucketed by `keys`, so a lookup
    scans only the matching buckets. `n_buckets` is fixed by the first merge.

    Attributes:
        combine: deduplicates or aggregates rows. Its grouping columns must include the keys, and
            applying it to subsets first must not change the result.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame]
    n_buckets: int = 16
    max_deltas: int = 16

    def _bucket(self, state: dict) -> Column:
        return pmod(xxhash64(*self.keys), lit(state["n_buckets"])).alias("bucket")

    def _rows(self, parts: list[dict], buckets: set[int] | None = None) -> DataFrame:
        paths = [
            f"{self.location}/{part['folder']}/bucket={bucket}"
            for part in parts
            for bucket in part["buckets"]
            if buckets is None or bucket in buckets
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _store(self, df: DataFrame, state: dict) -> dict:
        """Write the combined rows to a new directory and return its manifest entry."""
        part_dir = f"data/{uuid.uuid4().hex}"
        (
            self.combine(df)
            .select("*", self._bucket(state))
            .hint("rebalance", "bucket")
            .write.partitionBy("bucket")
            .parquet(f"{self.location}/{part_dir}")
        )
        reader = self.spark.read.schema(f"{self.schema}, bucket int")
        bucket_counts = dict(
            reader.parquet(f"{self.location}/{part_dir}")
            .groupBy("bucket")
            .count()
            .collect()
        )
        return {
            "folder": part_dir,
            "buckets": sorted(bucket_counts),
            "n_rows": sum(bucket_counts.values()),
        }

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, optionally filtered to the keys present in `keys_of`."""
        _, state = read_latest_commit(self.spark, self.location)
        if state is None:
            return self._rows([])
        if keys_of is None:
            df = self._rows(state["parts"])
        else:
            buckets = {
                row.bucket
                for row in keys_of.select(self._bucket(state)).distinct().collect()
            }
            df = self._rows(state["parts"], buckets).join(
                keys_of, list(self.keys), "left_semi"
            )
        return self.combine(df) if len(state["parts"]) > 1 else df

    def has_merged(self, batch_id: int) -> bool:
        """Return whether the micro-batch with this ID has already been merged."""
        _, state = read_latest_commit(self.spark, self.location)
        return state is not None and batch_id <= state["batch_id"]

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch, retrying on commit conflicts so that concurrent writes are not lost.

        Args:
            batch_id: a monotonically increasing micro-batch ID. Batches replayed after a restart
                are skipped, which makes the merge idempotent even for sums.
        """
        deltas = {}
        while True:
            version, state = read_latest_commit(self.spark, self.location)
            state = state or {"n_buckets": self.n_buckets, "parts": [], "batch_id": -1}
            if batch_id is not None and batch_id <= state["batch_id"]:
                return
            # Reuse the delta after a commit conflict, unless the committed bucket count differs.
            if state["n_buckets"] not in deltas:
                deltas[state["n_buckets"]] = self._store(batch_df, state)

            parts = [*state["parts"], deltas[state["n_buckets"]]]
            if len(parts) > 1 + self.max_deltas:
                n_delta_rows = sum(part["n_rows"] for part in parts[1:])
                compact_from = (
                    0
                    if n_delta_rows >= COMPACTION_THRESHOLD_RATIO * parts[0]["n_rows"]
                    else 1
                )
                parts[compact_from:] = [
                    self._store(self._rows(parts[compact_from:]), state)
                ]
            state |= {"parts": parts} | (
                {} if batch_id is None else {"batch_id": batch_id}
            )
            if commit(self.spark, self.location, version + 1, state):
                return
