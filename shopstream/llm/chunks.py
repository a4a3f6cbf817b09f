"""Documents stored in chunks, so that several passes can read them and join small tables to them.

A chunk is one row: a number, the bytes of its texts, and a few megabytes of
documents with all their columns.  The table is bucketed by the number.  Joining per-chunk results to
it shuffles only those results, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shopstream.llm.textbatch import slices
from shopstream.session import run_name

CHUNK_BYTES = 2 << 20


def read_rows(chunk: bytes) -> pa.Table:
    """The documents of one chunk."""
    return pa.ipc.open_stream(chunk).read_all()


def _packed(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in slices(batches, text, CHUNK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([pc.sum(pc.binary_length(batch.column(text))).as_py() or 0], pa.int64()),
             pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "bytes", "rows"])
        number += 1


def store_chunks(docs: DataFrame, text_col: str, folder: str) -> DataFrame:
    """Write ``docs`` as a chunk table (chunk, bytes, rows) to ``folder``, a new folder on shared storage."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"chunks_{run_name(folder)}"
    (docs.mapInArrow(lambda b: _packed(b, text_col), "chunk long, bytes long, rows binary")
     .write.bucketBy(buckets, "chunk").option("path", f"{folder}/chunks").option("compression", "none")
     .saveAsTable(name))
    return spark.table(name)
