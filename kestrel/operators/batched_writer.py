"""Delivering rows to an external writer in bounded batches, one connection per partition.

The rows travel to Python as Arrow record batches (``mapInArrow``), never one ``Row`` at a time.
Each partition opens its writer once, hands it slices of at most ``batch_size`` rows, and closes
it at the end; the job returns one receipt row per partition.
"""

from __future__ import annotations

import re
import uuid
from typing import Iterator, Protocol

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

RECEIPT_SCHEMA = "partition INT, rows BIGINT, calls INT"


class Connection(Protocol):
    def put(self, rows: pa.Table) -> None: ...

    def close(self) -> None: ...


class ParquetFolderWriter:
    """A writer that stores each partition's rows as one Parquet file in a shared folder.

    ``folder`` is a local path or a URI that Arrow can open (``hdfs://``, ``s3://``, ...).
    Each ``put`` becomes one row group. The file is written under a temporary name and moved into
    place when the partition closes, so a retried task replaces its own file instead of adding one.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition: int, schema: pa.Schema) -> Connection:
        if ":/" in self.folder:   # Hadoop writes file:/path, Arrow reads file:///path
            fs, base = pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", self.folder))
        else:
            fs, base = pafs.LocalFileSystem(), self.folder
        fs.create_dir(base, recursive=True)
        return _ParquetConnection(fs, base, partition, schema)


class _ParquetConnection:
    def __init__(self, fs: pafs.FileSystem, folder: str, partition: int, schema: pa.Schema):
        self.fs = fs
        self.final = f"{folder.rstrip('/')}/part-{partition:05d}.parquet"
        self.temp = f"{folder.rstrip('/')}/.part-{partition:05d}-{uuid.uuid4().hex}.tmp"
        self.writer = pq.ParquetWriter(self.temp, schema, filesystem=fs)

    def put(self, rows: pa.Table) -> None:
        self.writer.write_table(rows)

    def close(self) -> None:
        self.writer.close()
        self.fs.move(self.temp, self.final)

    def abort(self) -> None:
        self.writer.close()
        self.fs.delete_file(self.temp)


def deliver_in_batches(df: DataFrame, writer, batch_size: int = 1000) -> DataFrame:
    """Send every row of ``df`` to ``writer`` and return ``partition, rows, calls`` receipts.

    ``writer.open(partition, schema)`` is called once per partition; each ``put`` receives at most
    ``batch_size`` rows; ``close`` runs after the partition's last row.
    After an error a connection's ``abort`` is called instead, or ``close`` if it has none. Reading the
    receipts delivers the rows, so save them before reading them more than once.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else 0
        conn = None
        pending: list[pa.RecordBatch] = []
        held = 0
        rows = calls = 0

        def flush(table: pa.Table):
            nonlocal calls, rows
            conn.put(table)
            calls += 1
            rows += table.num_rows

        try:
            for batch in batches:
                if conn is None:
                    conn = writer.open(partition, batch.schema)
                pending.append(batch)
                held += batch.num_rows
                while held >= batch_size:
                    table = pa.Table.from_batches(pending)
                    flush(table.slice(0, batch_size))
                    rest = table.slice(batch_size)
                    pending = rest.to_batches()
                    held = rest.num_rows
            if held:
                flush(pa.Table.from_batches(pending))
        except BaseException:
            if conn is not None:
                getattr(conn, "abort", conn.close)()
            raise
        if conn is not None:
            conn.close()
        yield pa.RecordBatch.from_pydict(
            {"partition": [partition], "rows": [rows], "calls": [calls]},
            schema=pa.schema([("partition", pa.int32()), ("rows", pa.int64()), ("calls", pa.int32())]))

    return df.mapInArrow(run, RECEIPT_SCHEMA)
