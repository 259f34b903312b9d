"""Path utilities and I/O for small JSON documents, on any file system that Spark is configured for."""

import json
from typing import Any

from pyspark.sql import SparkSession

# Spark writes this marker last, so a directory without it holds the partial output of an interrupted job.
SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including the file system that Spark resolves it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_listing(
    spark: SparkSession, path: str, pattern: str, manifest_path: str
) -> str | None:
    """Create a NUL-terminated manifest of the paths that match a glob. ``path`` is a directory or a single file.

    Unlike Spark's readers, this includes empty files and names that start with ``_`` or ``.``. The paths never
    leave the JVM. Returns the URI of the files' parent directory, or ``None`` if nothing matches.
    """
    hadoop, (fs, hadoop_path) = spark._jvm.org.apache.hadoop.fs, _get_fs_and_path(
        spark, path
    )
    statuses = (
        fs.listStatus(hadoop_path, hadoop.GlobFilter(pattern))
        if fs.exists(hadoop_path)
        else []
    )
    if not len(statuses):
        return None
    target_fs, target_path = _get_fs_and_path(spark, manifest_path)
    stream = target_fs.create(target_path, False)
    try:
        commons = spark._jvm.org.apache.commons
        paths = commons.collections4.IteratorUtils.arrayIterator(
            hadoop.FileUtil.stat2Paths(statuses)
        )
        commons.io.IOUtils.writeLines(
            commons.collections4.IteratorUtils.toList(paths), "\0", stream, "UTF-8"
        )
    finally:
        stream.close()
    return statuses[0].getPath().getParent().toUri().toASCIIString()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Overwrite a file with a single line of JSON. Dates and timestamps are serialized as strings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(document, default=str)}\n".encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Nothing is stored at {path}.")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
