"""Readers for the shop's tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parts).
Reads always use the declared schema; Catalyst then prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislerec.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    reader = spark.read.format(fmt).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(table_path(root, name))


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = 1) -> DataFrame:
    """Read a folder of Parquet parts that all carry table ``name``'s schema,
    in subfolders too.

    Parts are taken in the order the file source lists them (modification
    time), ``max_files_per_trigger`` at a time, which lets a producer feed
    the table in arrival order.
    """
    reader = (spark.readStream.format("parquet").schema(TABLE_SCHEMAS[name])
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)

