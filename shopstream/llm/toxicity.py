"""Toxicity by compression distance.

Pairs of zstandard dictionaries are trained from labelled documents: both of a
pair begin with the same common words, then one goes on with words and stems
that set toxic documents apart, the other with ordinary words of the same
length.  The clearest terms have a pair of their own, so that weaker ones, which
also save bytes by chance, do not blur what they say.
A short window of text that the first compresses better is suspicious.  As
any one compressor setting is noisy at that size, a window counts only the
bytes that two settings agree on.  A logistic regression turns the windows of
a document into a calibrated score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.labels import fit_logistic, held_out, logistic, training_labels
from shopstream.session import table_path

#: A window ends at the first white space from this many bytes on.
WINDOW = 80
#: Without white space it ends after ``LONGEST`` bytes, and the next one begins ``OVERLAP`` bytes before that end,
#: so that every term (at most 12 characters of 4 bytes) lies within a window.
LONGEST, OVERLAP = 160, 48
STEMS, COMMON = 160, 900
#: Log odds against chance that a term must show, documents taken as independent.
EVIDENCE = 15
#: Share of the best term's evidence from which a term belongs to the clearest.
CLEAR = 0.25
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Turns all white space into spaces, which come before the terms in the dictionaries.
_SPACED = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each label a word (marked by a space after it) or the beginning of one occurs."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
            found = set()
            for word in set(_WORD.findall((text or "").lower())):
                if word.isalpha() and len(word) < 40:
                    found.add(word + " ")
                    found.update(word[:n] for n in range(4, min(len(word), 12) + 1))
            counts[label].update(found)
        if sum(map(len, counts.values())) > 500_000:
            yield _counted(counts)
            counts = {0: Counter(), 1: Counter()}
    yield _counted(counts)


def _counted(counts: dict[int, Counter]) -> pa.RecordBatch:
    terms = list(counts[0].keys() | counts[1].keys())
    return pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (0, 1))],
        ["term", "ordinary", "toxic"])


def train_dictionaries(sample: DataFrame) -> list[tuple[bytes, bytes]]:
    """Dictionary contents (toxic, ordinary) from documents (label, text), for the clearest terms and for the others."""
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    ordinary, toxic = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    terms = (sample.select("label", "text").mapInArrow(_terms, "term string, ordinary long, toxic long")
             .groupBy("term").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    ratio = (F.col("toxic") / toxic) / ((F.col("ordinary") + 0.5) / ordinary)
    whole = F.col("term").endswith(" ")
    # Among very many terms some occur in toxic documents only by chance; EVIDENCE rules that out.
    purity = F.col("toxic") / (F.col("toxic") + F.col("ordinary")) * ((toxic + ordinary) / toxic)
    stems = (terms.withColumn("evidence", F.col("toxic") * F.log(purity))
             .where(~whole & (F.col("evidence") >= EVIDENCE) & (ratio >= 20))
             .orderBy((F.col("toxic") * F.log(ratio)).desc(), "term").limit(STEMS).collect())
    words = terms.where(whole & (F.col("ordinary") > 0)).orderBy(F.desc("ordinary"), "term").limit(3 * COMMON).collect()
    words = [row["term"].strip() for row in words]
    # The end of a dictionary is cheapest to refer to, so the best terms come last.
    joined = lambda found: "".join(" " + term for term in reversed(found)).encode()
    least = CLEAR * max((r["evidence"] for r in stems), default=0)
    pairs = []
    for group in ([r["term"] for r in stems if r["evidence"] >= least], [r["term"] for r in stems if r["evidence"] < least]):
        common, special, plain = joined(words[:COMMON]), joined(group), joined(words[COMMON // 2:])
        plain = (plain or b" ") * (len(special) // max(len(plain), 1) + 1)
        pairs.append((common + special, common + plain[len(plain) - len(special):]))
    return pairs


class CompressionDistance:
    """How many bytes a toxic dictionary saves over an ordinary one, window by window."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        def compressor(content: bytes, shortest: int):
            settings = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_GREEDY, min_match=shortest, window_log=15, hash_log=14, chain_log=14,
                search_log=5, target_length=32, write_checksum=False, write_content_size=False, write_dict_id=False)
            words = zstandard.ZstdCompressionDict(content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(dict_data=words, compression_params=settings).compress

        self.pairs = [(compressor(ordinary, n), compressor(toxic, n)) for n in (4, 5)]

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Best window, all suspicious windows, and best window if the settings are added up."""
        data = (text or "").lower().encode().translate(_SPACED)
        (plain_a, toxic_a), (plain_b, toxic_b) = self.pairs
        best = total = both = at = 0
        while at < len(data):
            end = data.find(b" ", at + WINDOW, at + LONGEST)
            after = end
            if end < 0:
                end = at + LONGEST
                after = end - OVERLAP
            if len(data) - end < 16:
                end = after = len(data)
            window = data[at:end]
            at = after
            first = len(plain_a(window)) - len(toxic_a(window))
            if first <= 0:
                continue
            second = len(plain_b(window)) - len(toxic_b(window))
            saved = min(first, second)
            best, both = max(best, saved), max(both, first + second)
            total += saved if saved >= 3 else 0
        return float(best), float(np.log1p(total)), float(both)


def _measured(batches: Iterator[pa.RecordBatch], contents: list[tuple[bytes, bytes]]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with what each pair of dictionaries says about their texts."""
    distances = [CompressionDistance(*pair) for pair in contents]
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            yield part, np.array(
                [[x for distance in distances for x in distance.features(t.as_py())] for t in part.column("text")]).reshape(
                    -1, 3 * len(distances))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   training_docs: int = 15_000) -> DataFrame:
    """Score every document with dictionaries and thresholds learned from labelled ones.

    ``labels`` has (``id_col``, label), 1 for toxic.  About ``training_docs``
    of them are used, chosen by a hash of their id, which bounds what is
    broadcast and fitted.  Returns the id column and ``score``, the
    probability of label 1, for each row of ``docs``.  Null and empty texts
    save no bytes and get the lowest score.
    """
    known = labels.count()
    share = min(1.0, training_docs / max(known, 1))
    chosen = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen.withColumnRenamed(id_col, "id")), "id")
    contents = train_dictionaries(sample)

    def labelled(batches):
        for part, values in _measured(batches, contents):
            yield pa.RecordBatch.from_arrays([part.column("label"), *map(pa.array, values.T)], ["label", *names])

    names = [f"x{k}" for k in range(3 * len(contents))]
    seen = sample.select("label", "text").mapInArrow(labelled, ", ".join(["label int", *(f"{n} double" for n in names)])).toPandas()
    weights = fit_logistic(seen[names].to_numpy(), seen["label"].to_numpy(float))

    def scored(batches):
        for part, values in _measured(batches, contents):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(logistic(weights[0] + values @ weights[1:]))], ["id", "score"])

    return (texts.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(scored, "id long, score double")
            .withColumnRenamed("id", id_col))


def toxicity_report(spark, data_dir: str) -> DataFrame:
    """Toxicity score of every document; the labels of one quarter stay unseen."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = training_labels(spark.read.parquet(table_path(data_dir, "labels")), "toxic", 4, 2)
    return score_toxicity(docs, labels).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
