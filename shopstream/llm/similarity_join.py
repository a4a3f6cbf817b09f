"""Exact similarity join of word n-gram sets, by the pigeonhole principle on parts of the universe.

Two sets of n-grams that are similar enough differ in at most ``d`` elements,
and ``d`` follows from their sizes.  All n-grams are dealt to segments by
their hash.  With ``d + 1`` segments, at least one has the same elements in
both sets.  A segment may also be compared with one element left out on either
side; it then counts for two, and fewer, larger segments do.

Sets are compared in bands of size, as the number of segments depends on it.
Each band gets the mix of both kinds of segments that costs least: more keys to
exchange, or more sets under one key that turn out to differ.  Sets that share
a key are gathered in clusters, and there the full sets decide.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import components_of_sets, connected_components
from shopstream.llm.near_duplicates import link_similar
from shopstream.llm.textbatch import find_words, mix, shingle_hashes, slices, text_bytes
from shopstream.session import run_dir, table_path

#: Shares of a band's segments that may be compared with one element left out.
SHARES = (0.0, 0.5, 1.0)
#: Keys without these bits are counted to find what a mix costs.
COUNTED = np.uint64(63)
#: What it costs to exchange a key, in comparisons of two sets.
KEY_COST = 20
#: A cluster whose sets have more elements together is compared block by block.
BLOCK = 2_000_000

NONE = np.zeros(0, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Bands:
    """Bands of set sizes: sets that are ``percent`` hundredths alike lie in the same band or in neighbours."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent, self.lowest = percent, [0, 1]
        while self.lowest[-1] <= largest:
            self.lowest.append(max(self.lowest[-1] + 1, -(-100 * self.lowest[-1] // percent)))

    def of(self, size: int) -> list[int]:
        """Bands in which a set is compared: its own, and the next one if larger sets there can be similar."""
        if not size:
            return []
        band = bisect_right(self.lowest, size) - 1
        return [band, band + 1] if 100 * size >= self.percent * self.lowest[band + 1] else [band]

    def segments(self, band: int, share: float) -> tuple[int, int]:
        """Segments to compare as they are, and with one element left out; no segments if only equal sets are similar."""
        apart = (100 - self.percent) * 2 * (self.lowest[band + 1] - 1) // (100 + self.percent)
        loose = int(share * (apart + 1) / 2)
        return (apart + 1 - 2 * loose, loose) if apart else (0, 0)


def segment_keys(grams: np.ndarray, band: int, exact: int, loose: int) -> np.ndarray:
    """Keys of a sorted set of hashes; similar sets share one.

    A key stands for the elements of a segment, in the last ``loose`` segments
    also for all of them but one.
    """
    number = exact + loose
    if not number:
        return NONE
    segment = ((grams >> np.uint64(32)) * np.uint64(number) >> np.uint64(32)).astype(np.int64)
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(grams, out=sums[1:])
    ends = sums[segment.searchsorted(np.arange(number + 1))]
    # Sums without order, each with a number for its band and segment.
    whole = ends[1:] - ends[:-1] + mix(np.arange(number, dtype=np.uint64) + np.uint64(band + 1 << 40))
    if not loose:
        return whole
    late = segment.searchsorted(exact)
    return np.concatenate([whole, whole[segment[late:]] - grams[late:]])


def gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted hashes; a shorter text is one run."""
    words = find_words(*text_bytes(texts), lower=True)
    grams, at = shingle_hashes(words, size)
    bounds = np.searchsorted(at, words.first)
    for row in range(len(texts)):
        own = grams[bounds[row]:bounds[row + 1]]
        if not len(own):
            own = words.hash[words.first[row]:words.first[row + 1]]
            if len(own):
                own = mix((own * (np.arange(len(own), dtype=np.uint64) * np.uint64(2) + _STEP)).sum(keepdims=True))
        own = np.sort(own)
        new = np.ones(len(own), bool)
        np.not_equal(own[1:], own[:-1], out=new[1:])
        yield own[new]


def _counts(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """A fixed part of the keys that each mix of segments would give."""
    bands = Bands(percent)
    for batch in slices(batches, "text"):
        seen: Counter = Counter()
        for grams in gram_sets(batch.column("text"), size):
            for band in bands.of(len(grams)):
                for choice, share in enumerate(SHARES):
                    keys = segment_keys(grams, band, *bands.segments(band, share))
                    seen.update((band, choice, key) for key in keys[keys & COUNTED == 0].view(np.int64).tolist())
        rows = list(zip(*seen)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (*rows, list(seen.values()))],
                                         ["band", "choice", "key", "sets"])


def cheapest_shares(texts: DataFrame, size: int, percent: int) -> dict[int, float]:
    """For each band, the share of loose segments that costs least over all texts."""
    lists = (texts.select("text").mapInArrow(lambda b: _counts(b, size, percent), "band long, choice long, key long, sets long")
             .groupBy("band", "choice", "key").agg(F.sum("sets").cast("double").alias("sets")))
    costs = lists.groupBy("band", "choice").agg(F.sum(F.col("sets") * (F.col("sets") - 1 + KEY_COST)).alias("cost"))
    best: dict[int, tuple[float, int]] = {}
    for row in costs.collect():
        best[row.band] = min(best.get(row.band, (float("inf"), 0)), (row.cost, row.choice))
    return {band: SHARES[choice] for band, (_, choice) in best.items()}


def _keys(batches: Iterator[pa.RecordBatch], size: int, percent: int, shares: dict[int, float]) -> Iterator[pa.RecordBatch]:
    bands = Bands(percent)
    for batch in slices(batches, "text"):
        sets = list(gram_sets(batch.column("text"), size))
        keys = [[segment_keys(grams, band, *bands.segments(band, shares.get(band, 0.0))) for band in bands.of(len(grams))]
                for grams in sets]
        ends = np.cumsum([0, *(sum(map(len, own)) for own in keys)])
        signed = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array([len(x) for x in sets], pa.int64()),
            signed([x.sum(dtype=np.uint64) for x in sets]), signed([mix(x).sum(dtype=np.uint64) for x in sets]),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), signed(np.concatenate([NONE, *(k for own in keys for k in own)])))],
            ["id", "n_shingles", "set_a", "set_b", "keys"])


def _shared_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One member for each key of a batch; the others are tied to it by keys of their own.

    A key that very many sets have is so sent once a batch.
    """
    for batch in batches:
        keys = batch.column("keys")
        owner = np.repeat(batch.column("class").to_numpy(), np.diff(keys.offsets.to_numpy()))
        key = keys.flatten().to_numpy()
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        heads = np.ones(len(key), bool)
        heads[1:] = key[1:] != key[:-1]
        first = owner[heads][np.cumsum(heads) - 1] if len(key) else owner
        ties = np.unique(np.stack([first, owner])[:, first != owner], axis=1)
        tie = mix(mix(ties[0].view(np.uint64)) + ties[1].view(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([key[heads], tie, tie])),
                                          pa.array(np.concatenate([owner[heads], *ties]))], ["key", "member"])


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the members of each key to its first one; rows come by key and member."""
    last = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, member = batch.column("key").to_numpy(), batch.column("member").to_numpy()
        heads = np.ones(len(key), bool)
        heads[1:] = key[1:] != key[:-1]
        firsts = member[heads]
        if key[0] == last:
            firsts = np.concatenate([[first], firsts[1:]])
        a = firsts[np.cumsum(heads) - 1]
        last, first = key[-1], a[-1]
        ties = np.unique(np.stack([a, member])[:, a != member], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(ties[0]), pa.array(ties[1])], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = pa.array([x.tobytes() for x in gram_sets(batch.column("text"), size)], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "cluster", "blocks")), sets],
                                         ["id", "cluster", "blocks", "grams"])


def _links(rows: pa.Table, percent: int) -> pa.Table:
    """Links that connect what similar pairs of these sets connect."""
    sets = [np.frombuffer(x, np.uint64) for x in rows.column("grams").to_pylist()]
    pairs = link_similar(rows.column("id").to_numpy(), sets, percent)
    return pa.table({name: pa.array([p[k] for p in pairs], pa.int64()) for k, name in enumerate("ab")})


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                   percent: int = 90) -> DataFrame:
    """Join documents whose sets of ``size``-word runs are similar, and group what the links connect.

    Exact: no linked pair is missed but by a collision of 64-bit hashes.  A-Z
    count as a-z.  Two documents are linked if the runs that they share make
    up at least ``percent`` hundredths of all their runs.  A text with fewer
    words is one run; one without words (or null) links to nothing.  Returns
    for each row the id column, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id reachable by links.  Rows with the same
    id count as one document; a row with a null id has a null ``component_id``.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "similarity_join")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shares = cheapest_shares(texts, size, percent)
    schema = "id long, n_shingles long, set_a long, set_b long, keys array<long>"
    texts.mapInArrow(lambda b: _keys(b, size, percent, shares), schema).write.parquet(f"{folder}/keys")
    keyed = spark.read.schema(schema).parquet(f"{folder}/keys")

    # Documents with equal sets are one class, named by its smallest id.
    same = ["n_shingles", "set_a", "set_b"]
    classes = keyed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same).agg(
        F.min("id").alias("class"), F.count(F.lit(1)).alias("members"), F.first("keys").alias("keys"))
    ties = (classes.select("class", "keys").mapInArrow(_shared_here, "key long, member long")
            .repartition("key").sortWithinPartitions("key", "member").mapInArrow(_ties, "a long, b long"))
    # A set has a first member for each of its keys at most.  Tying these to the smallest
    # of them connects the same sets, and sets of one group then share most of these ties.
    firsts = ties.groupBy("b").agg(F.collect_set("a").alias("firsts"))
    candidates = (firsts.select(F.array_min("firsts").alias("a"), F.explode(F.concat("firsts", F.array("b"))).alias("b"))
                  .where("a != b").distinct())
    clusters = connected_components(candidates, f"{folder}/clusters")
    sized = clusters.join(keyed.select(F.col("id").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(blocks, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster"), "blocks")

    # A merge join at every size: the number of members grows with the corpus.
    sets = (texts.join(members.hint("merge"), "id")
            .mapInArrow(lambda b: _sets(b, size), "id long, cluster long, blocks int, grams binary"))
    links = (sets.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "grams", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .groupBy("cluster", "i", "j").applyInArrow(lambda rows: _links(rows, percent), "a long, b long"))
    groups = connected_components(links, f"{folder}/groups")
    return components_of_sets(keyed, classes, groups, f"{folder}/named").withColumnRenamed("id", id_col)


def similar_group_report(spark, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents")))
