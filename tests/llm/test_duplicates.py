"""Near duplicates and repeated passages against brute force."""

import re
import time
from collections import Counter

import numpy as np

from shopstream.llm.near_duplicates import drop_near_duplicates, link_similar, near_duplicate_groups
from shopstream.llm.repeated_passages import cut_repeated_passages


def shingle_set(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def groups_by_force(texts):
    docs = [(i, shingle_set(t)) for i, t in texts if i is not None]
    low = {i: i for i, _ in docs}
    changed = True
    while changed:
        changed = False
        for i, a in docs:
            for j, b in docs:
                if low[j] < low[i] and a and 100 * len(a & b) >= 75 * len(a | b):
                    low[i], changed = low[j], True
    return low


def test_groups_match_brute_force(odd_docs, no_docs):
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()]
    want = groups_by_force(texts)
    got = near_duplicate_groups(odd_docs).collect()
    assert Counter((r.doc_id, r.n_shingles) for r in got) == Counter((i, len(shingle_set(t))) for i, t in texts)
    assert all(r.component_id == want.get(r.doc_id) and r.kept == (r.doc_id == r.component_id or r.doc_id is None)
               for r in got)
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, *{i for i, low in want.items() if i == low}])
    assert near_duplicate_groups(no_docs).count() == 0 == drop_near_duplicates(no_docs).count()


def test_groups_match_brute_force_on_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    want = groups_by_force([(r.doc_id, r.text) for r in docs.collect()])
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == want


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    from shopstream.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    # Made-up copies of one text, each with two other words.
    words = [f"w{k}" for k in range(200)]
    copies = [(k, " ".join(words[:k * 4] + ["x", f"y{k}"] + words[k * 4 + 2:])) for k in range(40)]
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == groups_by_force(copies)


def test_links_reach_documents_that_only_others_connect():
    chain = [np.arange(k, k + 100, dtype=np.uint64) for k in range(0, 60, 10)]
    apart = np.arange(1000, 1100, dtype=np.uint64)
    pairs = link_similar(np.arange(7), [*chain, apart], 75)
    assert len(pairs) == 5 and {x for p in pairs for x in p} == set(range(6))


def cut_by_force(texts, length):
    out = []
    for i, text in texts:
        data = (text or "").encode()
        earlier = {b[p:p + length] for j, t in texts if j is not None and (i is None or j < i)
                   for b in [(t or "").encode()] for p in range(len(b) - length + 1)}
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in earlier:
                gone[p:p + length] = [True] * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return Counter(out)


def test_cuts_match_brute_force(odd_docs, no_docs):
    docs = odd_docs.where("length(text) < 9999 OR text IS NULL")
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    for length in (50, 30):
        cut = cut_repeated_passages(docs, length=length)
        got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text)) for r in cut.collect())
        assert got == cut_by_force(texts, length)
    assert set(docs.columns) <= set(cut.columns)
    assert cut_repeated_passages(no_docs).count() == 0


def test_cuts_match_brute_force_on_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").where("doc_id < 60 AND n_chars < 4000")
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text))
                  for r in cut_repeated_passages(docs).collect())
    assert got == cut_by_force([(r.doc_id, r.text) for r in docs.collect()], 50)


def test_thousands_of_copies_take_seconds():
    # Made-up sets: copies of one set, each with up to 14 runs of three elements changed.
    random = np.random.default_rng(3)
    base, copies = np.arange(400, dtype=np.uint64), []
    for _ in range(5000):
        copy = base.copy()
        for place in random.integers(0, 397, random.integers(0, 15)):
            copy[place:place + 3] = random.integers(1000, 1 << 63, 3, dtype=np.uint64)
        copies.append(np.sort(copy))
    start = time.process_time()
    pairs = link_similar(np.arange(5000), copies, 90)
    assert time.process_time() - start < 15
    near = {k for k, copy in enumerate(copies) if 100 * len(np.intersect1d(base, copy)) >= 98 * len(base)}
    assert len(near) > 100 and near <= {k for pair in pairs for k in pair}


def test_links_do_not_depend_on_the_order_of_rows():
    # Made-up sets: a chain in which each is similar to its next neighbours only.
    chain = [np.arange(k, k + 100, dtype=np.uint64) for k in range(0, 300, 10)]
    want = set(link_similar(np.arange(30), chain, 75))
    for seed in range(5):
        order = np.random.default_rng(seed).permutation(30)
        assert set(link_similar(order, [chain[k] for k in order], 75)) == want
