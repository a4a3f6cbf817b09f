"""Order-independent fingerprints that can be added and subtracted.

Every paragraph (a line with a word) becomes a wide vector, and a text's
fingerprint is the sum of its paragraphs' vectors, each coordinate modulo a
power of two.  Inserting a paragraph adds its vector, deleting one subtracts
it, and their order does not matter.  The vector has two parts:

- four 64-bit numbers from a cryptographic hash tell whether two texts have
  the same paragraphs;
- ``WIDTH`` 16-bit numbers count the paragraph's word pairs with random signs,
  so that the angle between two sums estimates how much the texts share.  A
  paragraph of one word counts that word, and very long words, as in languages
  without spaces, also count their short runs of characters.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.textbatch import Words, find_words, mix, shingle_hashes, text_bytes
from shopstream.session import table_path

WIDTH = 256
_LAST_ID = np.iinfo(np.int64).max
#: Characters of text that are fingerprinted at once.
_BATCH_CHARS = 2 << 20
#: Words from this many bytes on also count each run of ``RUN`` bytes that begins with a character.
LONG_WORD, RUN = 64, 9


def _character_runs(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short runs within very long words, with the place of each run's word."""
    long = np.flatnonzero(words.end - words.start >= LONG_WORD)
    runs = words.end[long] - words.start[long] - RUN + 1
    at = np.arange(runs.sum()) + np.repeat(words.start[long] - (np.cumsum(runs) - runs), runs)
    word = np.repeat(long, runs)
    whole = (data[at] & 0xC0) != 0x80
    at, word = at[whole], word[whole]
    total = np.zeros(len(at), np.uint64)
    for k in range(RUN):
        total = total * np.uint64(0x9E3779B97F4A7C15) + data[at + k]
    return mix(total), word


def fingerprint_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The two parts of each text's fingerprint."""
    data, bounds = text_bytes(pa.array(texts, pa.large_string()))
    edges = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 0x0A) + 1, [len(data)]]))
    text = np.searchsorted(bounds, edges[:-1], "right") - 1
    words = find_words(data, edges)
    exact = np.zeros((len(texts), 4), np.uint64)
    used = np.flatnonzero(np.diff(words.first))
    raw = data.tobytes()
    digests = b"".join(hashlib.blake2b(raw[a:b].rstrip(b"\n"), digest_size=32).digest()
                       for a, b in zip(edges[used].tolist(), edges[used + 1].tolist()))
    np.add.at(exact, text[used], np.frombuffer(digests, np.uint64).reshape(-1, 4))
    pairs, at = shingle_hashes(words, 2)
    alone = words.first[:-1][np.diff(words.first) == 1]
    runs, long = _character_runs(data, words)
    pairs = mix(np.concatenate([pairs, words.hash[alone], runs]))
    at = np.concatenate([at, alone, long])
    place = text[words.row[at]] * WIDTH + (pairs % np.uint64(WIDTH)).astype(np.int64)
    sign = np.where(pairs >> np.uint64(63), 1.0, -1.0)
    counts = np.bincount(place, sign, len(texts) * WIDTH).astype(np.int64).astype(np.int16)
    return exact, counts.reshape(-1, WIDTH)


def encode(exact: np.ndarray, counts: np.ndarray) -> str:
    return exact.astype("<u8").tobytes().hex() + ":" + base64.b64encode(counts.astype("<i2").tobytes()).decode()


def decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    exact, counts = fingerprint.split(":")
    return np.frombuffer(bytes.fromhex(exact), "<u8"), np.frombuffer(base64.b64decode(counts), "<i2")


def combine(a: str, b: str, sign: int = 1) -> str:
    """Fingerprint of a text with the paragraphs of ``b`` added to ``a``, or taken out (``sign`` -1)."""
    (exact_a, counts_a), (exact_b, counts_b) = decode(a), decode(b)
    return encode(exact_a + exact_b if sign > 0 else exact_a - exact_b,
                  counts_a + counts_b if sign > 0 else counts_a - counts_b)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How much each fingerprint of ``a`` is like that of ``b``: 1 if equal, about 0 if nothing is shared."""
    x, y = a[1].astype(float), b[1].astype(float)
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    angle = np.where(size > 0, (x * y).sum(axis=1) / np.where(size > 0, size, 1), 0.0)
    return np.where((a[0] == b[0]).all(axis=1), 1.0, np.clip(angle, 0.0, 1.0))


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal documents to ranges of ids, and the first of each range also to the range before.

    Returns (range, id, text, extra): sorted within a range, each row's
    successor follows it.  ``extra`` marks the added copies, which come last.
    The first document of all follows the last.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
                       F.col(text_col).alias("text")).withColumn("at", F.col("id").cast("double"))
    cuts = sorted(set(rows.approxQuantile("at", [k / parts for k in range(1, parts)], 0.2 / parts)))
    dealt = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="at", outputCol="range").transform(rows)
    # One row for each range: its smallest id, and the range before it.
    firsts = dealt.groupBy("range").agg(F.min("id").alias("id")).orderBy("range").collect()
    before = [(first.id, float(firsts[k - 1].range)) for k, first in enumerate(firsts)]
    copies = F.broadcast(spark.createDataFrame(before, "id long, before double"))
    return (dealt.join(copies, "id", "left")
            .withColumn("range", F.explode(F.when(F.col("before").isNull(), F.array("range"))
                                           .otherwise(F.array("range", F.col("before") + 0.5))))
            .select(F.floor("range").alias("range"), (F.col("range") % 1 > 0).alias("extra"), "id", "text")
            .repartition("range").sortWithinPartitions("range", "extra", "id"))


def _edited(text: str, after: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + after[:half]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint runs of rows; the last row of a run only lends its text and opens the next run."""
    def flushed(rows):
        texts = [text for _, text, _, _ in rows]
        edited = [_edited(a, b) for a, b in zip(texts, texts[1:])]
        exact, counts = fingerprint_vectors(texts)
        new = fingerprint_vectors(edited)
        own = exact[:-1], counts[:-1]
        near_edited, near_next = likeness(own, new), likeness(own, (exact[1:], counts[1:]))
        keep = [k for k, row in enumerate(rows[:-1]) if not row[3] and row[2] == rows[k + 1][2]]
        return pa.RecordBatch.from_pydict({
            "id": pa.array([None if rows[k][0] == _LAST_ID else rows[k][0] for k in keep], pa.int64()),
            "n_chars": pa.array([len(texts[k]) for k in keep], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(edited[k].encode()).hexdigest() for k in keep], pa.string()),
            "fingerprint": pa.array([encode(exact[k], counts[k]) for k in keep], pa.string()),
            "edited_fingerprint": pa.array([encode(new[0][k], new[1][k]) for k in keep], pa.string()),
            "near_edited": pa.array(near_edited[keep], pa.float64()),
            "near_next": pa.array(near_next[keep], pa.float64())})

    run, chars = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("id", "text", "range", "extra"))):
            doc, text, part, extra = (x.as_py() for x in row)
            run.append((doc, text or "", part, extra))
            chars += len(text or "")
            if chars > _BATCH_CHARS and len(run) > 1:
                yield flushed(run)
                run, chars = run[-1:], len(text or "")
    if len(run) > 1:
        yield flushed(run)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version, whose last half comes from the next document.

    The next document is that with the next id (after the last, the first).
    ``near_edited`` and ``near_next`` say how like its fingerprint is to that
    of the edited text and of the next document, from 0 to 1.  A null text
    counts as empty; a null id comes last; equal ids follow each other in any
    order.
    """
    return (with_next(docs, id_col, text_col).mapInArrow(
        _fingerprints, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                       "near_edited double, near_next double").withColumnRenamed("id", id_col))


def fingerprint_report(spark, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_documents(spark.read.parquet(table_path(data_dir, "documents")))
