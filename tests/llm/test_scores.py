"""Quality rules, classifiers and main text: counts by brute force, accuracy on rows held out."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm.example_pages import PAGES
from shopstream.llm.labels import held_out, training_labels
from shopstream.llm.main_text import extract_main_text, main_text, parse, sampled_pages, train, train_on
from shopstream.llm.quality_classifier import FEATURES, QuadraticDiscriminant, score_quality
from shopstream.llm.quality_rules import fit_votes, judge_quality, keep_good
from shopstream.llm.toxicity import CompressionDistance, score_toxicity


def counts_by_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_match_brute_force(spark, odd_docs, no_docs, tiny):
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    for docs in (odd_docs, documents):
        judged = judge_quality(docs).collect()
        got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged)
        assert got == Counter((r.doc_id, *counts_by_force(r.text)) for r in docs.collect())
        assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in judged)
        good = keep_good(docs)
        assert good.columns == docs.columns
        assert Counter(r.doc_id for r in good.collect()) == Counter(r.doc_id for r in judged if r.kept)
    assert judge_quality(no_docs).count() == 0 == keep_good(no_docs).count()


def test_votes_are_weighed_by_agreement():
    # Three rules that mostly agree, and one that votes at random.
    random = np.random.default_rng(3)
    good = random.random(20_000) < 0.8
    right = lambda p: np.where(random.random(len(good)) < p, good, ~good) * 2
    votes = np.stack([right(0.95), right(0.9), right(0.9), right(0.5)])
    patterns, place, count = np.unique(votes.T @ 3 ** np.arange(3, -1, -1), return_inverse=True, return_counts=True)
    found = fit_votes(patterns, count.astype(float), 4)[place] >= 0.5
    assert (found == good).mean() > 0.95


def accuracy(spark, data_root, score, label, folds, fold, from_score):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score(docs, training_labels(labels, label, folds, fold)).join(labels, "doc_id").where(held_out("doc_id", folds, fold))
    rows = scored.select((F.col("score") >= from_score).alias("found"), (F.col(label) == 1).alias("is")).collect()
    hits = sum(r.found and r["is"] for r in rows)
    return 2 * hits / (sum(r.found for r in rows) + sum(r["is"] for r in rows))


def test_quality_scores_hold_on_unseen_labels(spark, data_root, odd_docs, no_docs):
    assert accuracy(spark, data_root, score_quality, "quality", 3, 1, 0.5) > 0.97
    labels = spark.createDataFrame([(1, 1), (3, 0), (8, 0)], "doc_id long, label int")
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in score_quality(odd_docs, labels).where("score BETWEEN 0 AND 1").collect()) == \
        sorted((r.doc_id is None, r.doc_id or 0) for r in odd_docs.collect())
    assert score_quality(no_docs, labels).count() == 0
    assert score_quality(odd_docs, labels.limit(0)).count() == odd_docs.count()


def test_discriminant_matches_plain_densities():
    rng, size = np.random.default_rng(3), len(FEATURES)
    classes = [rng.normal(0, 1, (400, size)), rng.normal(0.7, 1, (250, size)) @ rng.normal(0, 0.6, (size, size))]
    model = QuadraticDiscriminant.fit({k: (float(len(x)), x.sum(axis=0), x.T @ x) for k, x in enumerate(classes)})
    ridge, total = 1e-3 * np.eye(size), sum(map(len, classes))
    pooled = sum(len(x) * np.cov(x.T, bias=True) for x in classes) / total + ridge
    unseen = rng.normal(0.3, 1, (50, size))
    logs = []
    for x in classes:
        spread = 0.9 * (np.cov(x.T, bias=True) + ridge) + 0.1 * pooled
        away = unseen - x.mean(axis=0)
        logs.append(np.log((len(x) + 1) / (total + 2)) - np.log(np.linalg.det(spread)) / 2
                    - np.einsum("ni,ij,nj->n", away, np.linalg.inv(spread), away) / 2)
    assert np.allclose(model.score(unseen), 1 / (1 + np.exp(logs[0] - logs[1])), atol=1e-9)


def test_toxicity_scores_hold_on_unseen_labels(spark, data_root, odd_docs, no_docs):
    # About a third of the toxic documents here show it only by how often common word parts occur.
    assert accuracy(spark, data_root, score_toxicity, "toxic", 4, 2, 0.3) > 0.7
    labels = spark.createDataFrame([(1, 1), (3, 0), (8, 0)], "doc_id long, label int")
    assert score_toxicity(odd_docs, labels).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert score_toxicity(no_docs, labels).count() == 0
    assert score_toxicity(odd_docs, labels.limit(0)).count() == odd_docs.count()


def test_toxic_terms_count_wherever_they_stand():
    common, toxic, plain = b" the words that all texts have", " grumblefrotz snarkwobble", " afternoontea breadbasket"
    distance = CompressionDistance(common + toxic.encode(), common + plain.encode())
    # Made-up texts, with made-up words in place of toxic ones, longer than the window of the compressor.
    words = [f"word{k}" for k in range(12_000)] + toxic.split() * 3
    with_spaces = distance.features(" ".join(words))
    assert with_spaces[0] > 0
    for space in "\n\t":
        assert distance.features(space.join(words)) == with_spaces
    unspaced = "".join(chr(0x4E00 + k * k % 5003) for k in range(20_000))
    assert distance.features(unspaced + "grumblefrotz" + unspaced)[0] > distance.features(unspaced * 2)[0]


def test_main_text_of_pages_with_an_article(spark, tiny):
    pages = spark.read.parquet(f"{tiny}/pages.parquet")
    model = train_on(pages)
    texts = {r.page_id: r.text for r in extract_main_text(pages, model=model).collect()}
    right = 0
    for page in pages.collect():
        inner = re.search(r"<article>(.*?)</article>", page.html, re.S)[1]
        right += texts[page.page_id] == "\n".join(t for t in parse(inner).text if t)
    assert right >= 0.98 * len(texts)


def test_huge_tables_also_give_training_pages(spark):
    assert 25 <= sampled_pages(spark.range(100_000_000), "id", 60).count() <= 110
    assert sampled_pages(spark.range(50), "id", 60).count() == 50


def test_main_text_beside_elements_named_like_skipped_ones():
    model = train(PAGES)
    article = "<article><h1>A title</h1><p>One two three, and <math><mi>x</mi><mo>=</mo><mn>2</mn></math> follows.</p></article>"
    want = "A title\nOne two three, and x=2 follows."
    for icon in ("", "<svg-icon></svg-icon>", '<svg class="a > b" />', "<svg/>", "<button-group></button-group>",
                 "<video-js></video-js>", "<svg><text>no text</text></svg>", "<button>Menu</button>"):
        assert main_text(f"<header>{icon}</header>{article}", model) == want, icon


def test_main_text_of_odd_pages(spark):
    model = train(PAGES)
    assert main_text(None, model) == main_text("", model) == main_text("<<<>", model)[:0]
    page = "<article><h1>A &amp; B</h1><p>One\n two<b> three</b>&nbsp;x<p>Next<script>if (a < b) {}</script></article><footer>&copy; me</footer>"
    assert main_text(page, model) == "A & B\nOne two three x\nNext"
    # Made-up rows with columns named like the new ones.
    rows = spark.createDataFrame([(1, page, "old", 3), (2, None, None, None)], "page_id long, html string, text string, n_chars int")
    assert [tuple(r) for r in extract_main_text(rows, model=model).orderBy("page_id").collect()] == [
        (1, "A & B\nOne two three x\nNext", 26), (2, "", 0)]
    assert extract_main_text(rows.limit(0)).count() == 0
