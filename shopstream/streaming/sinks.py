"""Idempotent micro-batch sinks and readers of their output.

Each micro-batch is written to ``<path>/batch_id=<n>/attempt=<id>``, and only
when that write has returned does an empty file below ``<path>-commits`` record
the attempt.  A driver that dies while files are being moved leaves an
unrecorded attempt, which no reader sees.  A micro-batch replayed after a
failure has the same rows, so readers keep one recorded attempt per batch: the
table holds every batch exactly once and nothing is ever deleted or
overwritten.  Readers reconstruct the stream's result: all rows (append), the
rows of the last batch (complete mode) or the newest row per key (update mode).

A stream with a batch every two seconds writes 43,200 folders a day.  So when a
block of ``BLOCK`` batches is full, its rows are merged into one folder.  Readers
use that as soon as it is recorded, and the single batches until then; a row is
never in both.  Of results of which only the newest rows count, the merged
folder holds just these, for all batches up to its block.  The folders of merged
batches are not read any more and may be removed by hand.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopstream.session import leave_mark, names_in

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
#: Micro-batches that are merged into one folder.
BLOCK = 1000


def _recorded(spark: SparkSession, folder: str) -> dict[int, str]:
    """First recorded attempt of each number; records are named ``<number>.<attempt>``."""
    first: dict[int, str] = {}
    for name in names_in(spark, folder):
        number, _, attempt = name.partition(".")
        first[int(number)] = min(first.get(int(number), attempt), attempt)
    return first


def _new_attempt() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, path: str, batch_id: int, keys: Sequence[str] | None = None,
                rebalance: bool = True) -> None:
    """Write one attempt at a micro-batch's rows to a folder of its own, then record it.

    Rows are rebalanced first, so a small batch is one file however many
    shuffle partitions the stream has.  Rows that ``df`` groups need no second
    shuffle for that (``rebalance=False``), as adaptive execution joins the
    small partitions of the first.  ``keys`` tells that only the newest row of
    each key counts in the end, or, if empty, only the last batch.
    """
    spark, attempt = df.sparkSession, _new_attempt()
    rows = df.hint("rebalance") if rebalance else df
    rows.write.mode("errorifexists").parquet(
        f"{path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
    leave_mark(spark, f"{path}-commits/{batch_id // BLOCK}/{batch_id}.{attempt}")
    if batch_id > 0 and batch_id % BLOCK == 0:
        merge_batches(spark, path, df.schema, batch_id // BLOCK, keys)


def merge_batches(spark: SparkSession, path: str, schema: StructType, before: int,
                  keys: Sequence[str] | None = None) -> None:
    """Merge the batches of each full block with a number below ``before``, as ``write_batch`` does by itself."""
    kind = "merged" if keys is None else "newest"
    done = _recorded(spark, f"{path}-{kind}-commits")
    blocks = sorted(b for b in map(int, names_in(spark, f"{path}-commits")) if b < before and b not in done)
    if keys is not None:
        blocks = [b for b in blocks if b > max(done, default=b - 1)][-1:]
    for block in blocks:
        rows = read_batches(spark, path, schema, blocks=range(block, block + 1) if keys is None else range(-1, block + 1))
        if keys is not None:
            rows = _newest(rows, keys)
        attempt = _new_attempt()
        rows.hint("rebalance").write.parquet(f"{path}-{kind}/{block}.{attempt}")
        leave_mark(spark, f"{path}-{kind}-commits/{block}.{attempt}")


def batch_table_sink(path: str, keys: Sequence[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path``; ``keys`` as for ``write_batch``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, keys)
    return sink


def split_sink(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]
               ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several derived tables per batch.

    ``outputs`` maps a name to (path, transform).  The batch is cached while
    its outputs are written so the source is read once.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for path, transform in outputs.values():
                write_batch(transform(df), path, batch_id)
        finally:
            df.unpersist()
    return sink


def read_batches(spark: SparkSession, path: str, schema: StructType, blocks: range | None = None) -> DataFrame:
    """All rows written by a batch sink, with their ``batch_id``, optionally of some blocks only.

    Of a batch recorded more than once (a replay), only the first attempt is
    read.  Of a table that keeps only the newest rows, older ones may be gone.
    """
    full = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    wanted = lambda numbers: [b for b in numbers if blocks is None or b in blocks]
    newest = _recorded(spark, f"{path}-newest-commits")
    covered = max(wanted(newest), default=None)
    merged = _recorded(spark, f"{path}-merged-commits")
    single = [b for b in wanted(map(int, names_in(spark, f"{path}-commits")))
              if b not in merged and (covered is None or b > covered)]
    folders = [f"{path}-merged/{b}.{merged[b]}" for b in wanted(merged)]
    if covered is not None:
        folders.append(f"{path}-newest/{covered}.{newest[covered]}")
    batches = [f"{path}/{BATCH_COLUMN}={n}/{ATTEMPT_COLUMN}={attempt}"
               for b in single for n, attempt in _recorded(spark, f"{path}-commits/{b}").items()]
    parts = [spark.read.schema(full).parquet(*folders)] if folders else []
    if batches:
        attempts = StructType([*full.fields, StructField(ATTEMPT_COLUMN, StringType())])
        parts.append(spark.read.schema(attempts).option("basePath", path).parquet(*batches).select(*full.names))
    if not parts:
        return spark.createDataFrame([], full)
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


def has_one_batch(spark: SparkSession, path: str) -> bool:
    """Whether a batch sink has recorded a single micro-batch, so that there is nothing to add up over batches.

    Ask after ``read_batches``: a running stream may record another batch in between.
    """
    blocks = names_in(spark, f"{path}-commits")
    return (len(blocks) == 1 and len(_recorded(spark, f"{path}-commits/{blocks[0]}")) == 1
            and not names_in(spark, f"{path}-merged-commits"))


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key, with its ``batch_id``; without keys, the rows of the last batch.

    ``max_by`` combines map-side, so a key updated by every micro-batch (such
    as the current day) does not gather all its rows in one task.
    """
    if not keys:
        last = rows.agg(F.max(BATCH_COLUMN)).first()[0]
        return rows.where(F.col(BATCH_COLUMN) == last)
    values = [c for c in rows.columns if c not in keys]
    found = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_newest"))
    return found.select(*keys, *(F.col("_newest")[c].alias(c) for c in values)).select(*rows.columns)


def appended_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Result of an append-mode stream: every row of every batch."""
    return read_batches(spark, path, schema).drop(BATCH_COLUMN)


def last_complete_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Result of a complete-mode stream: the rows of its last batch."""
    block = max(map(int, names_in(spark, f"{path}-commits")), default=None)
    if block is None:
        return spark.createDataFrame([], schema)
    batch_id, attempt = max(_recorded(spark, f"{path}-commits/{block}").items())
    return spark.read.schema(schema).parquet(f"{path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")


def latest_per_key(spark: SparkSession, path: str, schema: StructType,
                   keys: Sequence[str], before: int | None = None) -> DataFrame:
    """Result of an update-mode stream: the newest row emitted for each key, optionally by batches below ``before``."""
    rows = read_batches(spark, path, schema)
    return _newest(rows if before is None else rows.where(F.col(BATCH_COLUMN) < before), keys).drop(BATCH_COLUMN)


def run_to_completion(writer: DataStreamWriter, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start a stream with its own checkpoint and, for one-shot triggers, wait for it.

    The default trigger processes everything available and stops
    (``availableNow``); pass e.g. ``{"processingTime": "2 seconds"}`` for a
    continuously running job, which is returned still running.
    """
    trig = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    if trig.get("availableNow") or trig.get("once"):
        query.awaitTermination()
    return query
