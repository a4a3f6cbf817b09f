"""The similarity join against comparing all pairs."""

import re
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstream.llm import similarity_join
from shopstream.llm.components import components_of_sets, connected_components
from shopstream.llm.similarity_join import SHARES, Bands, segment_keys, similar_groups
from shopstream.session import run_dir


def gram_set(text, size=3):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def by_all_pairs(texts, percent=90):
    sets = {i: gram_set(t) for i, t in texts if i is not None}
    low = {i: i for i in sets}
    pairs = [(i, j) for (i, a), (j, b) in combinations(sets.items(), 2) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return low


@pytest.mark.parametrize("percent", [90, 75])
@pytest.mark.parametrize("share", SHARES)
def test_similar_sets_share_a_key(percent, share):
    random = np.random.default_rng(7)
    bands = Bands(percent)
    for size in [*range(1, 60), 300, 2000]:
        base = random.integers(0, 1 << 63, size, dtype=np.uint64)
        for _ in range(5):
            # As many elements are taken away and added as similar sets allow.
            away = int(random.integers(0, size * (100 - percent) // 100 + 1))
            added = 0
            while 100 * (size - away) >= percent * (size + added + 1):
                added += 1
            other = np.concatenate([base[away:], random.integers(0, 1 << 63, added, dtype=np.uint64)])
            if away == added == 0:
                continue
            keys = [{int(k) for b in bands.of(len(x)) for k in segment_keys(np.sort(x), b, *bands.segments(b, share))}
                    for x in (base, other)]
            assert keys[0] & keys[1]


def made_up_copies():
    """Texts with a few words changed, around the similarity that counts, and a common passage."""
    random = np.random.default_rng(11)
    words = np.array([f"w{k}" for k in range(400)])
    texts = []
    for group in range(12):
        base = random.choice(words, int(random.integers(8, 220)))
        for copy in range(8):
            text = base.copy()
            text[random.integers(0, len(base), copy * len(base) // 150)] = f"x{group}-{copy}"
            texts.append((1000 + len(texts), " ".join(text)))
    common = " ".join(random.choice(words, 100))
    return texts + [(2000 + k, common + " " + " ".join(random.choice(words, 40))) for k in range(30)]


@pytest.mark.parametrize("block", [similarity_join.BLOCK, 500])
def test_groups_match_all_pairs(spark, odd_docs, no_docs, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    docs = odd_docs.select("doc_id", "text", "id", "label").union(
        spark.createDataFrame([(i, t, 1, 1) for i, t in made_up_copies()], "doc_id long, text string, id long, label int"))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    want = by_all_pairs(texts)
    got = similar_groups(docs).collect()
    assert sorted((repr(r.doc_id), r.n_shingles) for r in got) == sorted((repr(i), len(gram_set(t))) for i, t in texts)
    assert all(r.component_id == want.get(r.doc_id) for r in got)
    assert len(set(want.values())) < len(want) - 20
    assert similar_groups(no_docs).count() == 0


def test_groups_match_all_pairs_on_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    want = by_all_pairs([(r.doc_id, r.text) for r in docs.collect()])
    assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == want


def test_frequent_sets_find_their_groups(spark):
    # Made-up rows (id, n_shingles, set_a, set_b): a set with many rows, a linked one, a repeated one, one alone, and empty ones.
    rows = [(k, 5, 1, 1) for k in range(10, 40)] + [(3, 4, 2, 2), (4, 6, 3, 3), (5, 6, 3, 3), (6, 7, 4, 4), (7, 0, 0, 0), (8, 0, 0, 0), (None, 5, 1, 1)]
    rows = spark.createDataFrame(rows, "id long, n_shingles long, set_a long, set_b long")
    classes = rows.where("n_shingles > 0 AND id IS NOT NULL").groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("id").alias("class"), F.count("*").alias("members"))
    groups = spark.createDataFrame([(3, 3), (10, 3)], "node long, component long")
    want = {**{k: 3 for k in range(10, 40)}, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, None: None}
    for most_frequent in (1, 10, 1000):
        found = components_of_sets(rows, classes, groups, run_dir(spark, "test_sets"), most_frequent).collect()
        assert len(found) == rows.count() and {r.id: r.component_id for r in found} == want


def test_components_hold_when_edges_change_between_reads(spark):
    # Made-up edges: a star around another node each time that they are worked out.
    def star(batches):
        for batch in batches:
            centre = time.time_ns() // 1000 % 200
            yield pa.RecordBatch.from_arrays([pa.array([centre] * 200), pa.array(range(200))], ["a", "b"])

    edges = spark.range(0, 1, 1, 1).mapInArrow(star, "a long, b long")
    found = connected_components(edges, run_dir(spark, "test_stars")).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(200), 0)


def test_very_long_words_differ_by_where_letters_stand(spark):
    # Made-up words: one letter of the second stands 4,096 places further on.
    texts = []
    for place in range(12):
        for moved in (0, 4096):
            word = ["x"] * 9000
            word[place + moved] = "y"
            texts.append((len(texts), "".join(word)))
    found = similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found)
