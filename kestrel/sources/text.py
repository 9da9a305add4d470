"""Text files read as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """``file_name, line``: one row per line of the text files under ``path``.

    Lines end at ``\\n`` only, so a carriage return stays inside its line. Input splits follow
    ``spark.sql.files.maxPartitionBytes``, so a large file is read by many tasks.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
