"""Fill-in-the-middle texts against plain Python string cuts."""

from hashlib import sha256

import numpy as np

from shopstream.llm.fill_in_middle import CodePoints, fill_in_middle, original_text


def by_hand(doc, text):
    text = text or ""
    digest = sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_fall_between_code_points():
    random = np.random.default_rng(3)
    for size in (*range(20), 500):
        text = "".join("aé日😀\n\0"[k] for k in random.integers(0, 6, size))
        points = CodePoints(np.frombuffer(text.encode(), np.uint8))
        ends = np.array([len(text[:k].encode()) for k in range(size + 1)])
        assert (points.after(np.arange(size + 1)) == ends).all()
        assert (points.until(ends) == np.arange(size + 1)).all()


def test_texts_match_plain_cuts(spark, odd_docs, no_docs, tiny):
    marked = spark.createDataFrame([(k, f"with <{m}> inside 😀", *[None] * 8) for k, m in enumerate("PSMX", 50)], odd_docs.schema)
    # Made-up texts: an unfinished marker at every place.
    marked = marked.union(spark.createDataFrame([(k, "<P<S<M" * 5, *[None] * 8) for k in range(60, 90)], odd_docs.schema))
    for docs in (odd_docs.union(marked), spark.read.parquet(f"{tiny}/documents.parquet")):
        docs = docs.withColumnsRenamed({"votes": "form"})
        done = fill_in_middle(docs)
        assert set(docs.columns) <= set(done.columns)
        got = done.withColumn("back", original_text(done.text, done.form)).collect()
        key = lambda row: tuple(map(repr, row))
        assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in got), key=key) == \
            sorted(((r.doc_id, *by_hand(r.doc_id, r.text)) for r in docs.collect()), key=key)
        assert sorted((repr(r.doc_id), r.back) for r in got) == sorted((repr(r.doc_id), r.text or "") for r in docs.collect())
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs).count() == 0


def test_other_columns_stay(odd_docs):
    done = fill_in_middle(odd_docs)
    same = [c for c in odd_docs.columns if c != "text"]
    assert sorted(map(repr, done.select(same).collect())) == sorted(map(repr, odd_docs.select(same).collect()))
