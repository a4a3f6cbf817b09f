"""Quality rules that vote, weighed by how well they agree (weak supervision).

Each rule looks at one statistic of a text and votes "good", "bad" or
abstains.  No rule is trusted outright: expectation-maximisation estimates
from the votes of the whole corpus how often each rule votes and errs on good
and on bad texts, and the posterior probability of a text being good decides.
Only the counts of vote patterns are needed for that, at most 3^rules rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shopstream.llm.textbatch import find_words, mix, shingle_hashes, slices, text_bytes
from shopstream.session import run_dir, table_path

#: Statistic, the value up to which it speaks for a text, and the value from which it speaks against it.
RULES = (
    ("symbol_share", 0.02, 0.10),
    ("capital_share", 0.10, 0.40),
    ("repeated_share", 0.10, 0.40),
    ("duplicate_line_share", 0.05, 0.30),
    ("separator_share", 0.02, 0.15),
    ("mark_end_share", 0.25, 0.60),
    ("shortness", 1 / 50, 1 / 20),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!?#*$%&|<>~^=+@")] = True


def _repeated_words(words, size: int = 3) -> np.ndarray:
    """Per word, whether a run of ``size`` words around it occurs again in the same text."""
    runs, at = shingle_hashes(words, size)
    marked = np.zeros(len(words.hash) + 1, np.int32)
    if len(runs):
        keyed = mix(runs ^ (words.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        order = np.argsort(keyed)
        same = keyed[order][1:] == keyed[order][:-1]
        twice = at[order[np.append(same, False) | np.insert(same, 0, False)]]
        marked[twice] += 1
        np.subtract.at(marked, twice + size, 1)
    return np.cumsum(marked[:-1]) > 0


def _duplicate_lines(data: np.ndarray, bounds: np.ndarray, words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word, and how many of them equal an earlier one."""
    texts = len(bounds) - 1
    if not len(words.start):
        return np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    breaks = np.flatnonzero(data == 0x0A)
    edges = np.unique(np.concatenate([bounds, breaks + 1]))
    edges = edges[edges < len(data)]
    ends = np.append(edges[1:], len(data))
    ends = ends - (data[ends - 1] == 0x0A)
    used = np.unique(np.searchsorted(edges, words.start, "right") - 1)
    low, high = edges[used], ends[used]
    row = np.searchsorted(bounds, low, "right") - 1
    raw = data.tobytes()
    seen: set[tuple[int, bytes]] = set()
    repeated = np.zeros(len(low), bool)
    last = -1
    for k, (text, a, b) in enumerate(zip(row.tolist(), low.tolist(), high.tolist())):
        if text != last:
            seen, last = set(), text
        line = raw[a:b]
        repeated[k] = line in seen
        seen.add(line)
    return np.bincount(row, minlength=texts), np.bincount(row[repeated], minlength=texts)


def text_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts and statistics that the rules use, one value for each text."""
    words = find_words(data, bounds)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[words.first])
    n_words = np.diff(words.first)
    letter_starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = letter_starts[words.end] - letter_starts[words.start]
    lines, repeated_lines = _duplicate_lines(data, bounds, words)
    out = {
        "n_words": n_words, "word_chars": per_text(chars), "n_symbols": total(_SYMBOL[data]),
        "n_dup_lines": repeated_lines, "n_repeat_words": per_text(_repeated_words(words)),
    }
    share = lambda part, whole: part / np.maximum(whole, 1)
    ends = data[words.end - 1]
    alone = (words.end - words.start == 1) & _SYMBOL[ends]
    return out | {
        "symbol_share": share(out["n_symbols"], out["word_chars"]),
        "capital_share": share(total(_CAPITAL[data]), total(_LETTER[data])),
        "repeated_share": share(out["n_repeat_words"], n_words),
        "duplicate_line_share": share(repeated_lines, lines),
        "separator_share": share(per_text(alone), n_words),
        "mark_end_share": share(per_text(_MARK[ends]), n_words),
        "shortness": 1 / np.maximum(n_words, 1),
    }


def _votes(batches: Iterator[pa.RecordBatch], text: str, rules, carried: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text):
        values = text_counts(*text_bytes(batch.column(text)))
        pattern = np.zeros(batch.num_rows, np.int64)
        for name, good, bad in rules:
            pattern = pattern * 3 + np.where(values[name] <= good, 2, np.where(values[name] >= bad, 0, 1))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in carried), *(pa.array(values[c], pa.int64()) for c in COUNTS),
             pa.array(pattern)], [*carried, *COUNTS, "votes"])


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rules: int, rounds: int = 200) -> np.ndarray:
    """Posterior probability of "good" for each vote pattern, by expectation-maximisation.

    Rules are taken as independent given the quality of a text.  The first
    guess follows the majority of the votes, which also settles which of the
    two classes is the good one.  Small pseudo-counts keep every vote possible.
    """
    votes = patterns[:, None] // 3 ** np.arange(rules - 1, -1, -1) % 3
    balance = (votes == 2).sum(axis=1) - 2.0 * (votes == 0).sum(axis=1)
    good = 1 / (1 + np.exp(-balance))
    cast = (votes[:, :, None] == np.arange(3)).astype(float)
    for _ in range(rounds):
        likelihood = []
        for belief in (good, 1 - good):
            weight = belief * counts
            table = np.einsum("p,prv->rv", weight, cast) + 0.5
            table /= table.sum(axis=1, keepdims=True)
            prior = (weight.sum() + 1) / (counts.sum() + 2)
            likelihood.append(np.log(prior) + np.einsum("prv,rv->p", cast, np.log(table)))
        now = 1 / (1 + np.exp(np.clip(likelihood[1] - likelihood[0], -700, 700)))
        done = np.allclose(now, good, rtol=0, atol=1e-9)
        good = now
        if done:
            break
    return good


def judge_quality(docs: DataFrame, text_col: str = "text", rules=RULES, min_words: int = 50,
                  max_repeated: int = 50, keep_from: float = 0.5) -> DataFrame:
    """Add word counts, rule votes and the probability of good quality to each document.

    ``base_failed`` marks texts with fewer than ``min_words`` words or more
    than ``max_repeated`` per cent of their words in repeated three-word runs.
    ``kept`` is true for the others if ``quality`` (the posterior probability)
    is at least ``keep_from``.  Null and empty texts have no words and fail.
    The text column is left out of the result, so join or reread it by id;
    input columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "quality_rules")
    added = [*COUNTS, "votes", "quality", "base_failed", "kept"]
    carried = [f for f in docs.schema.fields if f.name not in (*added, text_col)]
    schema = StructType(carried + [StructField(c, LongType()) for c in (*COUNTS, "votes")])
    names = [f.name for f in carried]
    docs.mapInArrow(lambda b: _votes(b, text_col, rules, names), schema).write.parquet(f"{folder}/votes")
    voted = spark.read.schema(schema).parquet(f"{folder}/votes")
    seen = voted.groupBy("votes").count().toPandas()
    quality = fit_votes(seen["votes"].to_numpy(np.int64), seen["count"].to_numpy(float), len(rules))
    table = spark.createDataFrame(
        list(zip(seen["votes"].tolist(), quality.tolist())),
        StructType([StructField("votes", LongType()), StructField("quality", DoubleType())]))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (voted.join(F.broadcast(table), "votes")
            .select(*names, *COUNTS, "votes", "quality", failed.alias("base_failed"),
                    (~failed & (F.col("quality") >= keep_from)).alias("kept")))


def keep_good(docs: DataFrame, text_col: str = "text", rules=RULES, min_words: int = 50, max_repeated: int = 50,
              keep_from: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` would keep, with all their columns.

    Texts are read twice, once to learn from all votes and once to filter, and never shuffled.
    """
    counted = "votes long"
    seen = (docs.select(text_col).mapInArrow(
        lambda b: (x.select(["votes"]) for x in _votes(b, text_col, rules, [])), counted).groupBy("votes").count().toPandas())
    patterns = seen["votes"].to_numpy(np.int64)
    quality = fit_votes(patterns, seen["count"].to_numpy(float), len(rules))
    good = patterns[quality >= keep_from]

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            voted = next(_votes(iter([batch]), text_col, rules, []))
            words, repeated, votes = (voted.column(c).to_numpy() for c in ("n_words", "n_repeat_words", "votes"))
            passes = (words >= min_words) & (100 * repeated <= max_repeated * words) & np.isin(votes, good)
            yield batch.filter(pa.array(passes))

    return docs.mapInArrow(kept, docs.schema)


def quality_rule_report(spark, data_dir: str) -> DataFrame:
    """Counts, probability of good quality and verdict for every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return judge_quality(docs).select("doc_id", *COUNTS, "base_failed", "kept", "quality")
