import hashlib

import pytest
from pyspark.sql import functions as F

from shopstream.llm.fingerprints import combine, encode, fingerprint_documents, fingerprint_vectors, likeness
from shopstream.llm.mixing import mix_documents, rake
from shopstream.session import run_dir


def fingerprint(text):
    exact, counts = fingerprint_vectors([text])
    return encode(exact[0], counts[0])


def test_paragraphs_add_up_in_any_order():
    a, b = "first paragraph of three\nsecond one", "and a third\n"
    assert fingerprint(a + "\n" + b) == fingerprint(b + a) == combine(fingerprint(a), fingerprint(b))
    assert combine(fingerprint(b + a), fingerprint(b), -1) == fingerprint(a) != fingerprint(b)


def test_likeness_of_texts_without_word_pairs():
    # Made-up texts: lists of one word a line, and long runs of Chinese characters without spaces.
    lists = ["\n".join(f"{name}{k}" for k in range(600)) for name in ("item", "part")]
    signs = ["".join(chr(0x4E00 + (k * k * step + k) % 5003) for k in range(600)) for step in (7, 11)]
    for text, other in (lists, signs):
        half = text[:len(text) // 2] + other[len(other) // 2:]
        exact, counts = fingerprint_vectors([text, half, other])
        to = lambda k: likeness((exact[:1], counts[:1]), (exact[k:k + 1], counts[k:k + 1]))[0]
        assert 0.3 < to(1) < 0.7 and to(2) < 0.25


def test_edited_texts_and_neighbours(odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda x: (x[0] is None, x[0]))
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(rows) == len(texts)
    for (doc, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = rows[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert 0 <= row.near_edited <= 1 and (row.near_next == 1) == (fingerprint(text) == fingerprint(after))
    assert fingerprint_documents(no_docs).count() == 0
    assert fingerprint_documents(odd_docs).count() == odd_docs.count()


def test_sampling_meets_the_targets(spark, odd_docs, no_docs):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 6, "big").otherwise(F.when(F.col("id") % 10 < 9, "mid")).alias("source"),
        F.when(F.col("id") % 7 < 5, "en").otherwise("de").alias("lang"), F.lit("three words here").alias("text"))
    mixed = mix_documents(docs, {"source": 0.5, "lang": {"en": 0.4, "de": 0.6}})
    total = mixed.agg(F.sum(F.col("probability") * F.col("n_tokens"))).first()[0]
    share = lambda column: {r[0]: r[1] / total for r in mixed.groupBy(column).agg(
        F.sum(F.col("probability") * F.col("n_tokens"))).collect()}
    assert share("lang") == pytest.approx({"en": 0.4, "de": 0.6}, abs=0.01)
    roots = {"big": 0.6 ** 0.5, "mid": 0.3 ** 0.5, None: 0.1 ** 0.5}
    assert share("source") == pytest.approx({k: v / sum(roots.values()) for k, v in roots.items()}, abs=0.01)
    chosen = mixed.where("sampled")
    assert chosen.count() == pytest.approx(total / 3, rel=0.05) and mixed.agg(F.max("probability")).first()[0] == pytest.approx(1)
    odd = mix_documents(odd_docs, {"source": 0.8, "lang": 0.8})
    assert odd.count() == odd_docs.count() and odd.where("probability IS NULL OR sampled IS NULL").count() == 0
    assert mix_documents(no_docs, {"source": 0.8}).count() == 0


def test_a_tiny_cell_does_not_shrink_the_corpus(spark):
    docs = spark.range(20_001).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") == 20_000, "tiny").when(F.col("id") % 10 < 7, "big").otherwise("mid").alias("source"),
        F.when(F.col("id") % 9 < 6, "en").otherwise("de").alias("lang"), F.lit("three words here").alias("text"))
    mixed = mix_documents(docs, {"source": 0.85, "lang": 0.85}, budget=0.9)
    kept = {r.source: (r.kept, r.all) for r in mixed.groupBy("source").agg(
        F.sum("probability").alias("kept"), F.count("*").alias("all")).collect()}
    assert sum(k for k, _ in kept.values()) == pytest.approx(0.9 * 20_001, rel=1e-3)
    assert kept["tiny"] == (pytest.approx(1, abs=1e-3), 1)
    # The two large sources have the shares that they want of each other.
    assert kept["big"][0] / kept["mid"][0] == pytest.approx((7 / 3) ** 0.85, rel=0.01)
    # Nothing of a value without a share, even if the budget is then not reached.
    only = mix_documents(docs, {"lang": {"en": 1.0}}, budget=0.9)
    assert {(r.lang, r.probability) for r in only.select("lang", "probability").distinct().collect()} == {("en", 1.0), ("de", 0.0)}


def raked_plainly(cells, shares):
    """Weights of ``cells`` {(source, lang): tokens}, scaled to the shares of each column in turn a thousand times."""
    weights = {cell: float(tokens) for cell, tokens in cells.items()}
    for _ in range(1000):
        for column, wanted in enumerate(shares):
            sums = {}
            for cell, weight in weights.items():
                sums[cell[column]] = sums.get(cell[column], 0) + weight
            weights = {cell: weight * wanted[cell[column]] / sums[cell[column]] for cell, weight in weights.items()}
    return weights


def test_raking_matches_plain_scaling(spark):
    cells = {("web", "en"): 9000, ("web", "de"): 500, ("web", None): 30, ("books", "en"): 700, ("books", "de"): 900,
             (None, "en"): 10, (None, None): 200}
    shares = [{"web": 0.5, "books": 0.3, None: 0.2}, {"en": 0.6, "de": 0.25, None: 0.15}]
    rows = spark.createDataFrame([(*cell, tokens) for cell, tokens in cells.items()], "source string, lang string, tokens long")
    named = rows.withColumns({c: F.coalesce(c, F.lit("none")) for c in ("source", "lang")})
    targets = {c: {k or "none": v for k, v in wanted.items()} for c, wanted in zip(("source", "lang"), shares)}
    got = {(r.source, r.lang): r.weight for r in rake(named, targets, run_dir(spark, "test_raking")).collect()}
    want = raked_plainly(cells, shares)
    assert got == {tuple(k or "none" for k in cell): pytest.approx(weight, abs=2e-3) for cell, weight in want.items()}
