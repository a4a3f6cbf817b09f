"""Removal of passages that an earlier document already has, by suffix sorting in buckets.

A passage is repeated if a string of ``length`` bytes also starts in a
document with a smaller id.  Comparing every suffix with every other would
ship the whole corpus many times over, so a cover sample stands for them:
of the 16-byte grams in each string of ``length`` bytes, the one with the
smallest hash is its cover position.  Equal strings have equal cover
positions at the same distance, whatever document they are in.

1. Cover grams that occur in one document only end the search for their
   strings; this settles most of the text.
2. The rest go to buckets by their gram.  A bucket sorts its cover suffixes
   once and keeps their ranks.  The strings that start k bytes before a cover
   position are then compared as one block: by the k bytes in front and, from
   there on, by the rank of the cover suffix.
3. Every chunk of documents reads which of its strings came earlier
   elsewhere, and cuts all bytes that they cover.

Within a chunk equal stretches are sent once, so a passage that a large part
of the corpus shares reaches its bucket once a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shopstream.llm.chunks import read_rows, store_chunks
from shopstream.llm.textbatch import mix, text_bytes
from shopstream.session import run_dir, table_path

GRAM = 16
#: Text whose strings one bucket holds, so that buckets keep their size however large the corpus is.
BUCKET_BYTES = 128 << 20
#: Positions whose hashes are held at once; their number needs the 20 low bits.
_BLOCK = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_LAST_ID = np.iinfo(np.int64).max


@dataclass
class Stretches:
    """Runs of string starts ``low``..``high`` that share the cover position ``cover``."""

    low: np.ndarray
    high: np.ndarray
    cover: np.ndarray
    #: Bucket number (high half) and short hash (low half) of the cover gram.
    key: np.ndarray
    row: np.ndarray

    def take(self, which: np.ndarray) -> Stretches:
        return Stretches(*(x[which] for x in (self.low, self.high, self.cover, self.key, self.row)))


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    return np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_stretches(data: np.ndarray, bounds: np.ndarray, length: int, buckets: int) -> Stretches:
    """Cover all strings of ``length`` bytes that lie within one text."""
    starts = np.ones(len(data), bool)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        starts[max(low, high - length + 1):high] = False
    parts = []
    for first in range(0, len(data) - length + 1, _BLOCK):
        words = _words_at(data[first:first + _BLOCK + length - 1])
        grams = words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        cover = (_lowest(placed, length - GRAM + 1) & _PLACE).astype(np.int64)
        at = np.flatnonzero(starts[first:first + len(cover)])
        if not len(at):
            continue
        cover = cover[at]
        new = np.flatnonzero(np.diff(cover, prepend=-1))
        last = np.append(new[1:], len(at)) - 1
        hashed = mix(grams[cover[new]])
        key = (hashed % np.uint64(buckets)) << np.uint64(32) | hashed >> np.uint64(32)
        parts.append((at[new] + first, at[last] + first, cover[new] + first, key))
    if not parts:
        empty = np.zeros(0, np.int64)
        return Stretches(empty, empty, empty, empty.astype(np.uint64), empty)
    low, high, cover, key = (np.concatenate(x) for x in zip(*parts))
    return Stretches(low, high, cover, key, np.searchsorted(bounds, low, "right") - 1)


def _by_bucket(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Bucket numbers of sorted keys, with the places of each bucket's keys."""
    numbers = keys >> np.uint64(32)
    edges = np.append(np.flatnonzero(np.diff(numbers, prepend=np.uint64(1 << 33))), len(keys))
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield int(numbers[low]), slice(low, high)


def _in_order(replies: list[dict] | None) -> list[bytes]:
    return [x["reply"] for x in sorted(replies or [], key=lambda x: x["bucket"])]


def _send_grams(batches: Iterator[pa.RecordBatch], text: str, length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, rows in zip(batch.column("chunk").to_pylist(), batch.column("rows")):
            found = find_stretches(*text_bytes(read_rows(rows.as_buffer()).column(text)), length, buckets)
            keys = np.unique(found.key)
            sent = [(bucket, (keys[at] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes())
                    for bucket, at in _by_bucket(keys)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in sent], pa.int32()), pa.array([chunk] * len(sent), pa.int64()),
                 pa.array([x for _, x in sent], pa.binary())], ["bucket", "chunk", "grams"])


def _answer(bucket: int, chunks: list[int], replies: list[bytes]) -> pa.Table:
    return pa.table({"chunk": pa.array(chunks, pa.int64()), "bucket": pa.array([bucket] * len(chunks), pa.int32()),
                     "reply": pa.array(replies, pa.binary())})


def _shared_grams(table: pa.Table) -> pa.Table:
    """For each chunk, which of its grams another chunk has too."""
    grams = [np.frombuffer(x, np.uint32) for x in table.column("grams").to_pylist()]
    _, place, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = np.split(count[place] > 1, np.cumsum([len(x) for x in grams])[:-1])
    return _answer(table.column("bucket")[0].as_py(), table.column("chunk").to_pylist(),
                   [np.packbits(x).tobytes() for x in shared])


def _open_stretches(found: Stretches, shared: list[bytes]) -> Stretches:
    """Those whose cover gram occurs in two documents at least."""
    keys, place = np.unique(found.key, return_inverse=True)
    known = np.zeros(len(keys), bool)
    for (_, at), bits in zip(_by_bucket(keys), shared, strict=True):
        known[at] = np.unpackbits(np.frombuffer(bits, np.uint8), count=at.stop - at.start)
    low, high = np.full(len(keys), _LAST_ID), np.full(len(keys), -1)
    np.minimum.at(low, place, found.row)
    np.maximum.at(high, place, found.row)
    return found.take((known | (low < high))[place])


def _distinct(data: np.ndarray, found: Stretches, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One stretch of each text, that of the smallest id, sorted by key; and for each stretch, which one it equals."""
    words = _words_at(data)

    def text_hash(at: np.ndarray) -> np.ndarray:
        total = np.zeros(len(at), np.uint64)
        for k in (*range(0, length - 8, 8), length - 8):
            total = mix(total + words[at + k])
        return total

    # A stretch is no longer than two strings that overlap, so its first and last string tell all of it.
    shape = ((found.high - found.low) << 8 | (found.cover - found.low)).astype(np.uint64)
    first, second = text_hash(found.low), text_hash(found.high) + shape
    order = np.lexsort((ids[found.row], second, first, found.key))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0) | (np.diff(found.key[order]) != 0)
    equals = np.empty(len(order), np.int64)
    equals[order] = np.cumsum(new) - 1
    return order[new], equals


def _ids(rows: pa.Table, id_col: str) -> np.ndarray:
    """Ids as numbers to compare; a null id comes after all others."""
    return rows.column(id_col).cast(pa.int64()).fill_null(_LAST_ID).to_numpy()


def _send_stretches(batches: Iterator[pa.RecordBatch], id_col: str, text: str, length: int,
                    buckets: int) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for chunk, stored, shared in zip(*(batch.column(c) for c in ("chunk", "rows", "shared"))):
            rows = read_rows(stored.as_buffer())
            data, bounds = text_bytes(rows.column(text))
            found = _open_stretches(find_stretches(data, bounds, length, buckets), _in_order(shared.as_py()))
            if not len(found.low):
                continue
            ids = _ids(rows, id_col)
            found = found.take(_distinct(data, found, ids, length)[0])
            sent = []
            for bucket, at in _by_bucket(found.key):
                part = found.take(at)
                size = part.high - part.low + length
                ends = np.cumsum(size)
                places = np.arange(ends[-1]) + np.repeat(part.low - ends + size, size)
                shape = np.stack([part.cover - part.low, part.high - part.low]).astype(np.uint8)
                sent.append((bucket, pack(shape.tobytes()), pack(ids[part.row].tobytes()), pack(data[places].tobytes())))
            columns = list(zip(*sent))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array([chunk.as_py()] * len(sent), pa.int64()),
                 *(pa.array(c, pa.binary()) for c in columns[1:])], ["bucket", "chunk", "shape", "ids", "body"])


def _ranked(body: np.ndarray, at: np.ndarray, size: np.ndarray, step: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``width`` bytes read from each place in direction ``step``; places in order, and equal bytes with the one before.

    Only ``size`` bytes belong to a place; the others count as zero.
    """
    padded = -(-width // 8) * 8
    table = np.zeros((len(at), padded), np.uint8)
    for k in range(width):
        has = np.flatnonzero(size > k)
        table[has, k] = body[at[has] + step * k]
    order = np.lexsort(table.view(">u8").T[::-1])
    table = table[order]
    differs = table[1:] != table[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), padded)
    return order, np.concatenate([[0], common])


def earlier_strings(body: np.ndarray, before: np.ndarray, span: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each stretch, the distances k from string start to cover position whose string a smaller id has (as bits).

    All stretches of a bucket lie one after the other in ``body``; ``before``
    bytes come ahead of the cover position and ``span`` + 1 strings start in each.
    """
    total = span.astype(np.int64) + length
    cover = np.cumsum(total) - total + before
    window = length - GRAM + 1
    nearest = before - span
    forward, agree = _ranked(body, cover, length - nearest, 1, length)
    back, agree_back = _ranked(body, cover - 1, before, -1, window)
    rank, rank_back = np.empty(len(cover), np.int64), np.empty(len(cover), np.int64)
    found = np.zeros(len(cover), np.uint64)
    for k in range(window):
        block = np.flatnonzero((nearest <= k) & (k <= before))
        if len(block) < 2:
            continue
        rank[forward] = np.cumsum(agree < length - k)
        rank_back[back] = np.cumsum(agree_back < k)
        key = rank[block] * (len(cover) + 1) + rank_back[block]
        order = np.argsort(key)
        heads = np.flatnonzero(np.diff(key[order], prepend=-1))
        first = np.minimum.reduceat(ids[block][order], heads)
        first = np.repeat(first, np.diff(np.append(heads, len(order))))
        later = block[order][ids[block][order] > first]
        found[later] |= np.uint64(1 << k)
    return found


def _sorted_bucket(table: pa.Table, length: int) -> pa.Table:
    unpack = zstandard.ZstdDecompressor().decompress
    shapes = [np.frombuffer(unpack(x), np.uint8).reshape(2, -1) for x in table.column("shape").to_pylist()]
    before, span = np.concatenate(shapes, axis=1).astype(np.int64)
    ids = np.frombuffer(b"".join(map(unpack, table.column("ids").to_pylist())), np.int64)
    body = np.frombuffer(b"".join(map(unpack, table.column("body").to_pylist())), np.uint8)
    found = earlier_strings(body, before, span, ids, length)
    pack = zstandard.ZstdCompressor(level=1).compress
    return _answer(table.column("bucket")[0].as_py(), table.column("chunk").to_pylist(),
                   [pack(x.tobytes()) for x in np.split(found, np.cumsum([x.shape[1] for x in shapes])[:-1])])


def _covered(data: np.ndarray, found: Stretches, earlier: np.ndarray, length: int) -> np.ndarray:
    """The bytes that repeated strings cover."""
    starts = np.zeros(len(data) + 1, np.int32)
    for k in range(length - GRAM + 1):
        at = found.cover - k
        at = at[(earlier >> np.uint64(k) & np.uint64(1)).astype(bool) & (found.low <= at) & (at <= found.high)]
        starts[at] += 1
        starts[np.minimum(at + length, len(data))] -= 1
    return np.cumsum(starts[:-1]) > 0


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Widen ``gone`` to all bytes of the characters that it touches."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(begins):
        return gone
    return np.repeat(np.logical_or.reduceat(gone, begins), np.diff(np.append(begins, len(data))))


def _cut(batches: Iterator[pa.RecordBatch], id_col: str, text: str, length: int, buckets: int,
         added: list[str], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for stored, shared, sorted_ in zip(*(batch.column(c) for c in ("rows", "shared", "sorted"))):
            rows = read_rows(stored.as_buffer())
            data, bounds = text_bytes(rows.column(text))
            found = _open_stretches(find_stretches(data, bounds, length, buckets), _in_order(shared.as_py()))
            gone = np.zeros(len(data), bool)
            if len(found.low):
                ids = _ids(rows, id_col)
                chosen, equals = _distinct(data, found, ids, length)
                replies = np.frombuffer(b"".join(map(unpack, _in_order(sorted_.as_py()))), np.uint64)
                # A later document of this chunk has the whole stretch from the one that was sent.
                later = ids[found.row] > ids[found.row[chosen]][equals]
                gone = _covered(data, found, np.where(later, ~np.uint64(0), replies[equals]), length)
                if whole_characters:
                    gone = _whole_characters(data, gone)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = bounds[:-1][bounds[:-1] < bounds[1:]]
            begins[heads] = gone[heads]
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
            removed = count(gone)
            ends = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)]).astype(np.int64)
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
            values = [np.diff(bounds), removed, count(begins)]
            own = [(n, rows.column(n).combine_chunks()) for n in rows.column_names if n not in added]
            yield pa.RecordBatch.from_arrays(
                [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for _, c in own]
                + [pa.array(v, pa.int64()) for v in values] + [kept.cast(pa.binary())], [n for n, _ in own] + added)


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Strings never cross documents, overlaps count, and all is judged on the
    input.  Returns the rows of ``docs`` with four more columns: ``n_bytes``
    (of the UTF-8 text), ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_text`` (the other bytes, as binary: a cut may split a character,
    unless ``whole_characters`` widens the cuts to all bytes of each).
    Columns of these names in ``docs`` are replaced.  A null text counts as
    empty, a null id as greater than all others; documents with the same id
    keep what they share.
    """
    if not GRAM + 8 <= length < GRAM + 64:
        raise ValueError(f"length must be from {GRAM + 8} to {GRAM + 63}")
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated_passages")
    chunks = store_chunks(docs, text_col, folder)
    total = chunks.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_BYTES))

    def replies(answers: DataFrame, name: str) -> DataFrame:
        (answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "reply")).alias(name))
         .write.parquet(f"{folder}/{name}"))
        return spark.read.schema(
            f"chunk long, {name} array<struct<bucket: int, reply: binary>>").parquet(f"{folder}/{name}")

    answer = "chunk long, bucket int, reply binary"
    grams = chunks.mapInArrow(lambda b: _send_grams(b, text_col, length, buckets), "bucket int, chunk long, grams binary")
    shared = replies(grams.groupBy("bucket").applyInArrow(_shared_grams, answer), "shared")
    searched = chunks.join(shared, "chunk", "left")
    sent = searched.mapInArrow(lambda b: _send_stretches(b, id_col, text_col, length, buckets),
                               "bucket int, chunk long, shape binary, ids binary, body binary")
    found = replies(sent.groupBy("bucket").applyInArrow(lambda t: _sorted_bucket(t, length), answer), "sorted")

    added = ["n_bytes", "n_removed", "n_spans", "kept_text"]
    schema = StructType([f for f in docs.schema.fields if f.name not in added]
                        + [StructField(n, LongType()) for n in added[:3]] + [StructField(added[3], BinaryType())])
    return searched.join(found, "chunk", "left").mapInArrow(
        lambda b: _cut(b, id_col, text_col, length, buckets, added, whole_characters), schema)


def repeated_passage_report(spark, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes that earlier documents have, as a digest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return cut_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
