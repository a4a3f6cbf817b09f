"""Clustering against the same rounds in plain Python integers."""

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np

from shopstream.llm import centroids
from shopstream.llm.centroids import cluster_report, cluster_vectors


def by_hand(rows, dims, k, rounds=3):
    kept = [(i, [floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        for i, v in kept:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
            yield i, v, far.index(min(far)), min(far)
    for _ in range(rounds):
        members = [[v for _, v, own, _ in found if own == c] for found in [list(assign())] for c in range(len(centres))]
        centres = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, centres)]
    return sorted(((i, c, d) for i, _, c, d in assign()), key=repr), centres


def test_clusters_match_plain_integers(spark, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK", 7)
    random = np.random.default_rng(5)
    # Made-up vectors: ties, repeated rows, a null id, other lengths, nulls and numbers that are not finite.
    rows = [(k, [float(x) for x in random.normal(k % 3, 0.4, 20)]) for k in range(90)]
    rows += [(200 + k, [0.25] * 20) for k in range(12)] + [rows[0], (None, [0.5] * 20), (300, None), (301, []), (302, [1.0] * 19)]
    rows += [(303 + k, [0.0] * 19 + [x]) for k, x in enumerate([None, nan, inf, -inf, -0.001, 1e6])]
    vectors = spark.createDataFrame([(i, v, 1, "c") for i, v in rows], "vec_id long, embedding array<double>, cluster int, id string")
    for k in (1, 5, 16, 500):
        got, centres = cluster_vectors(vectors.repartition(3), dims=20, k=k)
        assert (sorted(map(tuple, got.collect()), key=repr), centres) == by_hand(rows, 20, k)
    got, centres = cluster_vectors(vectors.limit(0), dims=20)
    assert got.columns == ["vec_id", "cluster", "distance"] and got.count() == 0 and centres == []


def test_report_matches_plain_integers(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, centres = by_hand(rows, 64, 16)
    spread = {c: sum(d for _, own, d in want if own == c) for c in range(16)}
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert sorted(map(tuple, cluster_report(spark, tiny).collect()), key=repr) == \
        [(i, c, d, spread[c], sum(spread.values()), digest[c]) for i, c, d in want]


def test_report_on_no_vectors(spark, tiny, tmp_path):
    spark.read.parquet(f"{tiny}/embeddings.parquet").limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert cluster_report(spark, str(tmp_path)).count() == 0
