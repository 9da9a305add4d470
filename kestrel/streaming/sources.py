"""Stream sources: a table folder that grows by files, and a folder of dropped text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.timefmt import utc_instant

_ANY_AGE = "36500d"  # otherwise Spark passes over files a week older than the newest one
TEXT_LINE_SCHEMA = "file_name STRING, line_no INT, arrival_ts TIMESTAMP, line STRING"
RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
INSTALL_SCHEMA = ("aid STRING, pkgname STRING, uptime BIGINT, type INT, country STRING, gpcategory STRING, "
                  "dt STRING")


def table_stream(spark: SparkSession, folder: str, schema: str, name_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder``, a path or pattern (optionally only names matching ``name_glob``).

    Each file is picked up once, however old it is; the checkpoint records which files were processed.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _ANY_AGE)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def data_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a data folder, one file or a folder of them, as a stream of rows."""
    # a path must hold a pattern for a stream to accept a single file as well as a folder
    return table_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema,
                        max_files_per_trigger=max_files_per_trigger)


def text_lines_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``text_lines`` table of a data folder as a stream of lines."""
    return data_stream(spark, data_dir, "text_lines", TEXT_LINE_SCHEMA, max_files_per_trigger)


def text_folder_stream(spark: SparkSession, folder: str, suffix: str = "txt",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files dropped into ``folder`` whose names end in ``suffix`` (case-sensitive).

    Each line carries ``file_name`` and ``arrival_ts`` (the file's modification time). Files of any
    age are picked up; ``recent_files`` drops those that are too old at the stream start.
    """
    reader = (spark.readStream.option("pathGlobFilter", f"*{suffix}")
              .option("maxFileAge", _ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(folder)
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("arrival_ts"),
                      F.col("value").alias("line"))


def recent_files(lines: DataFrame, start, max_age_days: int, suffix: str | None = None) -> DataFrame:
    """Lines of files arriving at most ``max_age_days`` before ``start`` (and ending in ``suffix``)."""
    t0 = utc_instant(start)
    cond = F.col("arrival_ts") >= t0 - F.expr(f"INTERVAL {int(max_age_days)} DAYS")
    if suffix:
        cond = cond & F.col("file_name").endswith(suffix)
    return lines.where(cond)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as a stream with one ``line`` column (for tests and demos only:
    the socket source keeps no offsets, so it cannot recover after a failure)."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.col("value").alias("line"))
