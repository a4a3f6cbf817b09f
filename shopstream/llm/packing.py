"""Packing documents into training sequences by hierarchical best fit.

Every partition packs its pieces best-fit decreasing.  Sequences that are
nearly full are done; the others become items themselves and are dealt to
new partitions, fewer each time, where they are merged again.  Partitions keep
their size from round to round, so no task sees more than its share.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tokens import encoder, vocabulary_file
from shopstream.session import run_dir, table_path

#: Items that a partition packs at once, and rounds at most.
ITEMS, ROUNDS = 200_000, 4
#: A sequence with at most this share of free room is done.
NEARLY_FULL = 1 / 128

_PIECE = "id long, piece int, start long, length long, ids_crc32 long"
_PLACED = _PIECE + ", sequence long, place long, room long"


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: whole capacities, with the rest in front."""
    first = tokens % capacity or capacity
    starts = [0, *range(first, tokens, capacity)]
    return list(zip(starts, np.diff([*starts, tokens]).tolist()))


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(path)
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
            for number, (start, length) in enumerate(cut(len(ids), capacity)):
                rows.append((doc, number, start, length, zlib.crc32(ids[start:start + length])))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["id", "piece", "start", "length", "ids_crc32"])


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and place in it, and the room left in each bin."""
    bins, place = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin has room for r tokens
    room: list[int] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[free].pop()
            if not by_room[free]:
                open_rooms ^= 1 << free
        else:
            free, chosen = capacity, len(room)
            room.append(capacity)
        bins[item], place[item] = chosen, capacity - free
        room[chosen] = free - size
        if room[chosen]:
            by_room[room[chosen]].append(chosen)
            open_rooms |= 1 << room[chosen]
    return bins, place, np.array(room, np.int64)


def _packed(batches: Iterator[pa.RecordBatch], capacity: int, step: int) -> Iterator[pa.RecordBatch]:
    """Merge the sequences of one partition; their rows keep their order inside."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    _, first, item = np.unique(rows.column("sequence").to_numpy(), return_index=True, return_inverse=True)
    bins, place, room = best_fit(capacity - rows.column("room").to_numpy()[first], capacity)
    number = (step << 56) + (TaskContext.get().partitionId() << 32)
    for name, values in (("sequence", bins[item] + number), ("place", rows.column("place").to_numpy() + place[item]),
                         ("room", room[bins[item]])):
        rows = rows.set_column(rows.column_names.index(name), name, pa.array(values, pa.int64()))
    yield from rows.to_batches(max_chunksize=50_000)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                   end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Place all token ids of ``docs`` in sequences of at most ``capacity`` tokens.

    Each document is its ids and ``end_id``; a null or empty text is only
    that.  Only documents longer than ``capacity`` are cut.  Returns a row for
    each piece: the id column, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place
    there).  Repeated rows and null ids are packed like any other row.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    path = vocabulary_file(vocabulary)
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .mapInArrow(lambda b: _pieces(b, path, capacity, end_id), _PIECE).write.parquet(f"{folder}/pieces"))
    left = (spark.read.schema(_PIECE).parquet(f"{folder}/pieces")
            .withColumns({"sequence": F.monotonically_increasing_id(), "place": F.lit(0).cast("long"),
                          "room": F.lit(capacity) - F.col("length")}))
    spare = int(capacity * NEARLY_FULL)
    done, sequences = [], left.count()
    for step in range(1, ROUNDS + 1):
        parts = max(1, math.ceil(sequences / ITEMS))
        (left.repartition(parts, "sequence").mapInArrow(lambda b, s=step: _packed(b, capacity, s), _PLACED)
         .write.parquet(f"{folder}/round-{step}"))
        placed = spark.read.schema(_PLACED).parquet(f"{folder}/round-{step}")
        left = placed.where(F.col("room") > spare)
        now = left.agg(F.count_distinct("sequence")).first()[0]
        # Another round helps only where partitions still have sequences to exchange.
        if parts == 1 or step == ROUNDS or now == 0:
            done.append(placed)
            break
        done.append(placed.where(F.col("room") <= spare))
        sequences = now
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                         F.col("sequence").alias("sequence_id"), F.col("place").alias("offset"))


def packing_report(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
