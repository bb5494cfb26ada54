"""A directory of named Parquet tables on any file system that Spark supports."""

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import unique_scratch_path
from tillhouse.sources import files

# Overwrite the whole table and write a _SUCCESS marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or its write did not complete."""


class TableFolder:
    """A job's output directory. Defaults to a new scratch path under the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else unique_scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> "TableFolder":
        return TableFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files.

        Raises ``FileExistsError`` if the path holds non-table files, since the root may be wrong.
        """
        if files.has_non_table_files(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} is not a stored table, and is not replaced."
            )
        writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
        writer.parquet(self.path(name), partitionBy=list(partition_by))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table, raising ``IncompleteTableError`` if it has no ``_SUCCESS`` marker."""
        if not self.has(f"{name}/_SUCCESS"):
            raise IncompleteTableError(
                f"There is no complete table at {self.path(name)}."
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a JSON metadata file, such as a manifest of related tables."""
        files.write_text(self.spark, self.path(name), json.dumps(metadata))

    def read_note(self, name: str) -> dict:
        """Read a JSON metadata file, returning ``{}`` if it is missing or partially written."""
        try:
            return json.loads(files.read_text(self.spark, self.path(name)))
        except json.JSONDecodeError:
            return {}

    def notes_descending(self, name: str) -> Iterator[dict]:
        """Lazily read the complete metadata files in a subdirectory, in descending name order."""
        file_names = files.list_names_descending(self.spark, self.path(name))
        yield from filter(
            None, (self.read_note(f"{name}/{file_name}") for file_name in file_names)
        )
