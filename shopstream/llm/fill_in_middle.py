"""Documents rearranged for fill-in-the-middle training, cut between code points.

A text is cut in prefix, middle and suffix, and the middle moves to the end.
Cuts are found eight bytes at a time: UTF-8 is viewed as 64-bit words, plain
arithmetic marks the last byte of every code point, and counting the marks of
whole words leads to the word with the cut and then to the byte in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.textbatch import slices, text_bytes
from shopstream.session import table_path

#: What introduces the three parts; a text that holds one of these stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Hundredths of the texts that stay plain, and of the others that begin with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
ADDED = ("n", "form", "prefix_chars", "middle_chars")

_LOW = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)


class CodePoints:
    """Where the code points of valid UTF-8 bytes end."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
        padded[:len(data)] = data
        words = padded.view("<u8")
        # Bytes within a code point are 10xxxxxx; a code point ends before any other byte.
        begins = ~(words >> np.uint64(7) & ~(words >> np.uint64(6))) & _LOW
        self.ends = begins[:-1] >> np.uint64(8) | begins[1:] << np.uint64(56)
        self.ends[-1] &= (np.uint64(1) << np.uint64(len(data) % 8 * 8)) - np.uint64(1)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def until(self, place: np.ndarray) -> np.ndarray:
        """Number of code points that end before each byte place."""
        word = place >> 3
        part = self.ends[word] & (np.uint64(1) << (place & 7).astype(np.uint64) * np.uint64(8)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(part)

    def after(self, count: np.ndarray) -> np.ndarray:
        """Byte place after so many code points."""
        word = np.maximum(np.searchsorted(self.before, count) - 1, 0)
        rank = (count - self.before[word]).astype(np.uint64)
        # Byte k of the product is the number of marks up to byte k; its high bit tells whether that reaches the rank.
        reached = (self.ends[word] * _LOW | _HIGH) - rank * _LOW & _HIGH
        return np.where(count > 0, word * 8 + 9 - np.bitwise_count(reached), 0)


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = markers
    for batch in slices(batches, "text"):
        data, bounds = text_bytes(batch.column("text"))
        points = CodePoints(data)
        first = points.until(bounds)
        n = np.diff(first)
        draws = np.frombuffer(b"".join(batch.column("draws").to_pylist()), ">u4").reshape(-1, 4).astype(np.int64)
        cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        low, high = points.after(first[:-1] + cuts[:, 0]), points.after(first[:-1] + cuts[:, 1])
        raw, texts, forms = data.tobytes(), [], []
        for a, b, c, d, (_, _, plain, order) in zip(*(x.tolist() for x in (bounds[:-1], low, high, bounds[1:], draws))):
            text = raw[a:d]
            if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(x in text for x in markers):
                forms.append("plain")
            elif order % 100 < SUFFIX_FIRST_PERCENT:
                forms.append("spm")
                text = b"".join((s, raw[c:d], p, raw[a:b], m, raw[b:c]))
            else:
                forms.append("psm")
                text = b"".join((p, raw[a:b], s, raw[c:d], m, raw[b:c]))
            texts.append(text)
        plain = np.array(forms, object) == "plain"
        yield pa.RecordBatch.from_arrays(
            [batch.column("others"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n), pa.array(forms, pa.string()),
             pa.array(cuts[:, 0], mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], mask=plain)],
            ["others", "text", *ADDED])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Rearrange the texts of ``docs`` for fill-in-the-middle training.

    ``text_col`` becomes prefix, suffix and middle, each after its marker
    (form ``psm``), the same with the suffix first (``spm``), or stays as it
    is (``plain``: empty texts, texts with a marker, and a tenth of the
    others).  Cuts and form depend on ``seed`` and the id alone, so repeated
    rows are treated alike.  Also adds ``n`` (code points of the text),
    ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain), which
    replace columns of these names.  A null text counts as empty, a null id
    as an empty one.
    """
    others = [c for c in docs.columns if c not in (text_col, *ADDED)]
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("others"), F.col(text_col).alias("text"),
                       F.unhex(F.substring(F.sha2(name, 256), 1, 32)).alias("draws"))
    schema = rows.select("others").schema.add("text", "string").add("n", "long").add("form", "string") \
        .add("prefix_chars", "long").add("middle_chars", "long")
    done = rows.mapInArrow(_rearranged, schema)
    return done.select(*(F.col("others")[c].alias(c) for c in others), F.col("text").alias(text_col), *ADDED) \
        .select(*(c for c in docs.columns if c not in ADDED), *ADDED)


def original_text(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its result and form."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    joined = lambda *places: F.concat(*(F.get(parts, F.lit(k)) for k in places))
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(text)


def fill_in_middle_report(spark, data_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the result and of the text restored from it."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
