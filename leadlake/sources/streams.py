"""Structured Streaming reader for files arriving in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream every file once. By default, Spark skips files over a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path, file_format, schema)
