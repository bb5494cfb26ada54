"""Helpers for the Hadoop FileSystem API, which PySpark does not wrap."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """List a directory's entry names in descending order, fetching each lazily from the JVM."""
    return (
        status.getPath().getName()
        for status in reversed(_glob_status(spark, f"{directory}/*"))
    )


def list_hidden_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list names that Spark's readers skip because they start with ``_`` or ``.``."""
    names = []
    while len(_glob_status(spark, f"{directory}/*")):
        names += [
            status.getPath().getName()
            for status in _glob_status(spark, f"{directory}/[_.]*")
        ]
        directory += "/[^_.]*"
    return sorted(
        name for name in names if name != "_SUCCESS" and not name.endswith(".crc")
    )


def has_non_table_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or contains anything other than Spark Parquet output."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    table_entries = _glob_status(spark, path + "/{part-*.parquet,*=*,_*,.*}")
    return fs.isFile(hadoop_path) or len(table_entries) < len(
        _glob_status(spark, f"{path}/*")
    )


def path_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, a directory or all matches of a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    glob_matches = [] if fs.exists(hadoop_path) else _glob_status(spark, path)
    resolved_paths = [status.getPath() for status in glob_matches] or [hadoop_path]
    return sum(
        fs.getContentSummary(resolved_path).getLength()
        for resolved_path in resolved_paths
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
