"""Utilities for small metadata files and fingerprints on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from functools import cache, partial
from hashlib import sha256
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, substring_index, xxhash64

# Partition value for files that are not in a month partition.
UNPARTITIONED = ""


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    # The fully qualified class name needs one Py4J lookup instead of one per package level.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes the file system scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named temporary directory that the caller just created."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)


def write_json_atomic(spark: SparkSession, path: str, data: dict) -> None:
    """Atomically write a new JSON file. Existing files are never overwritten."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(
            f"{path} is already written; is another run using the same folder?"
        )
    _, temp_path = _resolve_filesystem(
        spark, f"{hadoop_path.getParent()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(data).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse the JSON file at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class Journal(Sequence[dict]):
    """An append-only log of completed steps, stored as numbered JSON files. Assumes a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._read = cache(partial(read_json, spark))
        # Entry numbers are contiguous, so exponential search finds the length in O(log n) lookups.
        upper_bound = 1
        while not self._is_free(upper_bound - 1):
            upper_bound *= 2
        self._length = bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=self._is_free
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> dict:
        return self._read(self._path(range(self._length)[index]))

    def append(self, entry: dict) -> None:
        """Append an entry to the journal."""
        write_json_atomic(self._spark, self._path(self._length), entry)
        self._length += 1

    def _is_free(self, index: int) -> bool:
        return not exists(self._spark, self._path(index))

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index + 1:06d}.json"


def digest(value: object) -> str:
    """Return a short hash of ``value`` that is safe to use in file and database names."""
    return sha256(repr(value).encode()).hexdigest()[:16]


def list_data_files(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Return one row per data file under ``paths``. File content is read only if selected."""
    return spark.read.load(
        list(paths),
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )


def month_partition() -> Column:
    """Extract the month partition from a file's path, defaulting to ``UNPARTITIONED``."""
    return regexp_extract("path", "/month=([^/]+)/[^/]+$", 1)


def compute_partition_fingerprints(
    spark: SparkSession, paths: Sequence[str], partition_col: Column, pattern: str = "*"
) -> dict[str, str]:
    """Return a fingerprint per partition under ``paths`` that changes when a file is added, removed or modified."""
    if not (existing_paths := [path for path in paths if exists(spark, path)]):
        return {}
    file_hash = xxhash64(substring_index("path", "/", -1), "length", "modificationTime")
    hash_sums_df = (
        list_data_files(spark, existing_paths, pattern)
        .groupBy(partition_col.alias("part"))
        .agg(F.sum(file_hash.cast("decimal(38)")))
    )
    return {
        partition: digest(hash_sum) for partition, hash_sum in hash_sums_df.collect()
    }


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a single fingerprint covering the fully qualified ``paths`` and all files under them."""
    return digest(
        [
            *(qualify_path(spark, path) for path in paths),
            compute_partition_fingerprints(spark, paths, lit(UNPARTITIONED)),
        ]
    )
