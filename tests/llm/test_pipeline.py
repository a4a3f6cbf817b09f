"""The corpus pipeline: each stage alone on odd documents, and all in a row."""

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.test_duplicates import cut_by_force

# Made-up columns that are named like those the operators add.
CLASHING = {"topic": "sports", "n_removed": "x", "n_bytes": 1.5, "n_spans": None, "kept_text": "k", "votes": "v",
            "probability": "p", "sampled": "s", "n_tokens": "t", "kept": 3, "others": "o"}


def with_clashing_columns(docs):
    return docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"),
                       *(F.lit(v).cast("string").alias(k) for k, v in CLASHING.items()))


def test_stages_keep_columns(spark, odd_docs, no_docs):
    for docs in (with_clashing_columns(odd_docs), with_clashing_columns(no_docs)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            done = stage(spark, docs, "")
            assert done.dtypes == docs.dtypes, name
            changed = ["text", "n_chars"] if name == "repeated_passages" else []
            assert not Counter(done.drop(*changed).collect()) - Counter(docs.drop(*changed).collect()), name


def test_cuts_take_whole_characters_only(spark):
    shared = "ü" * 40
    # Made-up texts: one begins within a character of the shared passage, and has a replacement character of its own.
    texts = [(1, "x" + shared), (2, "�keep é" + shared + "é� end"), (3, "é" * 30), (4, None)]
    docs = with_clashing_columns(spark.createDataFrame([(i, t, "en", "web") for i, t in texts], "doc_id long, text string, lang string, source string"))
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_passages(spark, docs, "").collect()}
    assert left[2] == ("�keep é� end", 12) or left[2][0].startswith("�keep ") and left[2][0].endswith("� end")
    assert left[1][0] == texts[0][1] and left[3][0] == texts[2][1] and left[4] == (None, 0)
    cut = {i: n for i, _, n, _, _ in cut_by_force(texts, 50)}
    assert cut[2] >= 80


def test_run_packs_what_the_stages_keep(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    used = Counter(r.doc_id for r in packed.select("doc_id").distinct().collect())
    assert set(used) <= {r.doc_id for r in documents.select("doc_id").collect()}
    assert 0.2 * documents.count() < len(used) < documents.count()
