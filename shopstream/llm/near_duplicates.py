"""Near-duplicate groups by circulant MinHash and exact Jaccard similarity.

Two permutations give all coordinates of a signature: the first scatters the
shingles, the second is shifted by one place for each further coordinate.
Documents that agree in a band of coordinates are candidates.  Candidates are
gathered in clusters, and inside a cluster the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.textbatch import Words, find_words, mix, shingle_hashes, slices, text_bytes
from shopstream.session import run_dir, table_path

#: Two sets with a similarity of 0.75 agree in a given band with probability 0.75^5 = 0.24
#: and so miss each other in all 40 with probability 2e-5.
BANDS, BAND_ROWS = 40, 5
#: A cluster with more documents is compared block by block.
BLOCK = 4096

_SHIFTS = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]


def _shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted; a shorter text's words are its one shingle."""
    shingles, at = shingle_hashes(words, size)
    bounds = np.searchsorted(at, words.first)
    for row in range(len(words.first) - 1):
        low, high = bounds[row], bounds[row + 1]
        if low < high:
            yield np.unique(shingles[low:high])
        else:
            whole = words.hash[words.first[row]:words.first[row + 1]]
            places = np.arange(2, len(whole) + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            yield mix(np.array([(whole * places).sum()], np.uint64)) if len(whole) else whole


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash: the smallest shifted and permuted value for each shift."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_SHIFTS), 0xFFFFFFFF, np.uint32)
    for first in range(0, len(scattered), 1024):
        place = scattered[None, first:first + 1024] + _SHIFTS
        place *= np.uint32(0x7FEB352D)
        place ^= place >> np.uint32(15)
        place *= np.uint32(0x846CA68B)
        np.minimum(lowest, place.min(axis=1), out=lowest)
    return lowest


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    numbers = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in slices(batches, "text"):
        words = find_words(*text_bytes(batch.column("text")), lower=True)
        counts, first, second, bands, ends = [], [], [], [], [0]
        for shingles in _shingle_sets(words, size):
            counts.append(len(shingles))
            first.append(int(shingles.sum(dtype=np.uint64)))
            second.append(int(mix(shingles).sum(dtype=np.uint64)))
            if len(shingles):
                rows = _signature(shingles).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                key = numbers
                for column in rows.T:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(key.view(np.int64))
            ends.append(len(bands) * BANDS)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(counts, pa.int64()),
            pa.array(np.array(first, np.uint64).view(np.int64)), pa.array(np.array(second, np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*bands, np.zeros(0, np.int64)]))),
        ], ["id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = find_words(*text_bytes(batch.column("text")), lower=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("cluster"), batch.column("blocks"),
             pa.array([x.tobytes() for x in _shingle_sets(words, size)], pa.binary())],
            ["id", "cluster", "blocks", "shingles"])


def link_similar(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect exactly those documents which similar pairs connect, one pair fewer than documents at most.

    Each document that has been reached looks for similar ones among those
    not reached yet.  Copies share most elements, so each set is kept as its
    difference from the elements that more than half of all sets have, and
    only documents whose differences meet are counted for each other.  The
    pairs do not depend on the order of the rows, so a task that is run again
    finds the same ones.
    """
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[k] for k in order]
    number, sizes = len(sets), np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(number), sizes)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    often = 2 * np.bincount(element) > number
    usual, column = np.flatnonzero(often), np.cumsum(often) - 1
    lacks = np.ones((number, len(usual)), bool)
    lacks[owner[often[element]], column[element[often[element]]]] = False
    without, missing = np.nonzero(lacks)
    owner = np.concatenate([owner[~often[element]], without])
    element = np.concatenate([element[~often[element]], usual[missing]])
    differences = np.bincount(owner, minlength=number)
    holders = np.bincount(element, minlength=len(often))
    ends = np.cumsum(holders)
    members = owner[np.argsort(element, kind="stable")]
    met = holders[element] > 1
    own = np.split(element[met][np.argsort(owner[met], kind="stable")],
                   np.cumsum(np.bincount(owner[met], minlength=number))[:-1])
    pairs, waiting = [], np.ones(number, bool)
    for first in range(number):
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue:
            doc = queue.pop()
            both = np.bincount(np.concatenate([members[:0], *(members[ends[x] - holders[x]:ends[x]] for x in own[doc])]),
                               minlength=number)
            # Two sets differ by all their differences but those that they have in common.
            common = (sizes + sizes[doc] - differences - differences[doc]) // 2 + both
            found = np.flatnonzero(waiting & (common > 0) & (100 * common >= percent * (sizes + sizes[doc] - common)))
            waiting[found] = False
            pairs += [(int(ids[doc]), int(ids[other])) for other in found]
            queue += found.tolist()
    return pairs


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each run of rows with the same cluster and blocks."""
    def linked(rows):
        pairs = link_similar(np.array([r[0] for r in rows]), [np.frombuffer(r[1], np.uint64) for r in rows], percent)
        return pa.RecordBatch.from_arrays(
            [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    key, rows = None, []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("cluster", "i", "j", "id", "shingles")]
        for cluster, i, j, doc, shingles in zip(*columns):
            if key != (cluster, i, j):
                if len(rows) > 1:
                    yield linked(rows)
                key, rows = (cluster, i, j), []
            rows.append((doc, shingles))
    if len(rows) > 1:
        yield linked(rows)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar, directly or through others.

    A-Z count as a-z.  Two documents are linked if their shared shingles make
    up at least ``percent`` hundredths of all their shingles.  A text with
    fewer words is one shingle; one without words (or null) links to nothing.
    Returns a row for each input row: the id column, ``n_shingles``,
    ``component_id`` (smallest id in the group, the document's own if alone)
    and ``kept`` (whether the document is that smallest one).  Rows with the
    same id count as one document; a row with a null id is alone, has a null
    ``component_id`` and is kept.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, set_a long, set_b long, bands array<long>"
    texts.mapInArrow(lambda b: _signatures(b, size), schema).write.parquet(f"{folder}/signatures")
    signed = spark.read.schema(schema).parquet(f"{folder}/signatures")

    # Documents with equal sets are one class, named by its smallest id.
    same = ["n_shingles", "set_a", "set_b"]
    classes = (signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same)
               .agg(F.min("id").alias("class"), F.first("bands").alias("bands")))
    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class").alias("b"), F.max("class").alias("top")).where("b < top")
    # A class has a first member in each of its bands at most.  Tying the others to the
    # smallest of them connects the same classes with far fewer distinct pairs.
    firsts = (banded.join(shared, "band").where("class != b")
              .groupBy("class").agg(F.collect_set("b").alias("firsts")))
    candidates = (firsts.select(F.array_min("firsts").alias("a"),
                                F.explode(F.concat("firsts", F.array("class"))).alias("b"))
                  .where("a != b").distinct())
    clusters = connected_components(candidates, f"{folder}/clusters")

    blocks = (clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    members = clusters.join(blocks, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster"), "blocks")
    # A merge join at every size: the number of members grows with the corpus.
    sets = (texts.join(members.hint("merge"), "id")
            .mapInArrow(lambda b: _sets(b, size), "id long, cluster long, blocks int, shingles binary"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    links = (sets.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "shingles")
             .repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
             .mapInArrow(lambda b: _links(b, percent), "a long, b long"))
    groups = connected_components(links, f"{folder}/groups")

    named = (classes.drop("bands").join(groups.withColumnRenamed("node", "class"), "class", "left")
             .select(*same, F.coalesce("component", "class").alias("component")))
    return (signed.drop("bands").join(named, same, "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id, with all its columns.

    Of rows that share an id only one is kept, and rows with a null id all are.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    dropped = groups.where(~F.col("kept")).select(id_col).distinct()
    others = docs.join(dropped.hint("merge"), id_col, "left_anti").select(*docs.columns)
    repeated = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    if repeated.isEmpty():
        return others
    first = others.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    return first.union(others.where(F.col(id_col).isNull()))


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
