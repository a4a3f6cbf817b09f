"""Token ids in compact files: frequency-ranked, byte-aligned, with separate control bytes.

A file is a Parquet table of blocks.  A block holds some documents in order of
their id:

- ``doc_ids`` and ``n_tokens``, one entry for each document;
- ``ranked``: the token ids that occur, the most frequent first, as 32-bit numbers;
- ``control``: two bits for each token, the number of bytes of its rank less one,
  four tokens a byte, the first in the lowest bits;
- ``data``: the ranks, little-endian, each in as many bytes as it needs.

As control bytes are apart from the data, the sizes of all tokens come from one
table lookup, and numpy reads a block without a loop over tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.textbatch import slices
from shopstream.llm.tokens import encoder, vocabulary_file
from shopstream.session import run_dir, table_path

BLOCK_SCHEMA = ("part int, block int, tokens long, doc_ids array<long>, n_tokens array<long>, "
                "ranked binary, control binary, data binary")

#: For each control byte, the sizes of its four tokens.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranked ids, control bytes and data bytes of a run of token ids."""
    used, place, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(used), np.uint32)
    rank[order] = np.arange(len(used), dtype=np.uint32)
    ranks = rank[place].astype("<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return used[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_block(ranked: bytes, control: bytes, data: bytes, tokens: int) -> np.ndarray:
    """The token ids that ``encode_block`` was given."""
    size = _SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:tokens]
    start = np.cumsum(size) - size
    raw = np.frombuffer(data, np.uint8)
    ranks = raw[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        ranks[longer] |= raw[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[ranks]


def _blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, part = encoder(path), TaskContext.get().partitionId()
    for number, batch in enumerate(slices(batches, "text")):
        texts = [np.append(encode(t.as_py()), np.uint32(end_id)) for t in batch.column("text")]
        ids = np.concatenate(texts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
            "tokens": pa.array([len(ids)], pa.int64()),
            "doc_ids": pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
            "n_tokens": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
            **{name: pa.array([x], pa.binary()) for name, x in zip(("ranked", "control", "data"), encode_block(ids))}})


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 2, vocabulary: str | None = None) -> None:
    """Write the ids of all texts, ``end_id`` after each, to new files in ``folder``, by ascending id.

    A null or empty text has only its end id.  Null ids come first.
    """
    path = vocabulary_file(vocabulary)
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(lambda b: _blocks(b, path, end_id), BLOCK_SCHEMA).write.parquet(folder))


def read_blocks(spark, folder: str) -> DataFrame:
    """The blocks of token files, each with ``start``, the number of ids in all blocks before it.

    The starts are written first: their size is then known, and while they are
    few the blocks are joined to them in place.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    # One row a file is summed up in one task, then the blocks within each file.
    files = blocks.groupBy("part").agg(F.sum("tokens").alias("in_part"))
    files = files.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before"))
    within = Window.partitionBy("part").orderBy("block")
    starts = (blocks.select("part", "block", "tokens").join(files, "part")
              .select("part", "block", (F.col("before") + F.sum("tokens").over(within) - F.col("tokens")).alias("start")))
    path = f"{run_dir(spark, 'token_files')}/starts"
    starts.write.parquet(path)
    return blocks.join(spark.read.schema(starts.schema).parquet(path), ["part", "block"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_block(row["ranked"], row["control"], row["data"], row["tokens"]).astype("<u4")
            ends = np.cumsum(row["n_tokens"])
            starts = ends - row["n_tokens"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (row["doc_ids"], starts + row["start"], row["n_tokens"], sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digests(spark, folder: str) -> DataFrame:
    """Read token files back: place, length and checksum of every document's ids."""
    return read_blocks(spark, folder).select("start", "tokens", "doc_ids", "n_tokens", "ranked", "control", "data") \
        .mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe what reading them gives."""
    folder = f"{run_dir(spark, 'token_files')}/documents"
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), folder)
    return token_file_digests(spark, folder)
