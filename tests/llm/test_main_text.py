"""Main text of made-up pages, and marginals against adding up all states of small trees."""

import time
from itertools import product
from math import exp, log

import numpy as np
import pytest

from shopstream.llm.example_pages import PAGES
from shopstream.llm.main_text import Tree, TreeModel, extract_main_text, main_text, marked, parse, train, train_on

STORY = "<h1>Head line</h1><p>First part of the story, with words.</p>"
TEXT = "Head line\nFirst part of the story, with words."


@pytest.fixture(scope="module")
def model(spark, tiny):
    return train_on(spark.read.parquet(f"{tiny}/pages.parquet"))


@pytest.mark.parametrize("page, text", [
    *((f"<header>{left_open}</header><article>{STORY}</article>", TEXT) for left_open in
      ("<button>Menu", "<video src=x>", "<canvas>", "<select><option>A", "<svg/>", "<svg-icon></svg-icon>", "<object>")),
    (f"<article>{STORY}<div class='ad'>Buy new shoes today and save a lot.</div><p>Second part of the story.</p>"
     "<section class='comments'><h3>Comments</h3><p>I liked this story very much indeed.</p></section></article>",
     TEXT + "\nSecond part of the story."),
    (f"<main><article>{STORY}<div id='comments'><div class='comment'><p>Nice, but too short for me.</p></div></div></article>"
     "<div class='cards'><a href='/x'><h3>Other story</h3><p>A teaser for another story of ours.</p></a></div></main>", TEXT),
    ("<article><p>A <button>Copy<p>x</p></button> b &amp; c<script>if (a<b) 'x</script>\n d < e.</p></article>", "A b & c d < e."),
    ("<article><p>Kept <textarea><p>not</textarea>text <!-- <p>none --> here.</p></article>", "Kept text here."),
])
def test_nothing_is_lost_or_added(model, page, text):
    page = f"<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>{page}<footer><p>Imprint</p></footer></body></html>"
    assert main_text(page, model) == text


@pytest.mark.parametrize("page", [
    "a < b <i " * 120_000, "<i '>' " * 150_000 + '"', "<button>" * 130_000, "<div>" * 100_000 + "</p>" * 100_000,
    "<div>" * 90_000 + "</div>" * 90_000, "<script>" * 130_000, "<!--" * 250_000, "<a '" * 250_000])
def test_long_odd_pages_take_seconds(page):
    start = time.monotonic()
    parse(page)
    assert time.monotonic() - start < 10


def test_marginals_match_enumeration():
    random = np.random.default_rng(2)
    for _ in range(20):
        tree, size = Tree(), int(random.integers(2, 9))
        for k in range(1, size):
            tree.add(int(random.integers(0, k)), [f"t{random.integers(4)}"], "x" if random.random() < 0.5 else None)
        edges = np.log(random.dirichlet([1, 1], 2)).tolist()
        model = TreeModel({False: 0.3, True: -0.4}, {f"t{k}": float(random.normal()) for k in range(4)}, edges)
        own = [model.constant[text is not None] + sum(model.traits.get(t, 0.0) for t in traits)
               for traits, text in zip(tree.traits, tree.text)]
        weight = np.zeros((size, 2))
        for states in product((0, 1), repeat=size):
            total = exp(sum(o for o, s in zip(own, states) if s) + sum(
                edges[states[tree.parent[k]]][states[k]] for k in range(1, size)))
            weight[np.arange(size), states] += total
        assert np.allclose(model.marginals(tree), [log(b / a) for a, b in weight])


def test_odd_rows(spark, model):
    rows = [(1, "u", None), (1, "u", None), (2, None, ""), (None, "u", f"<article>{STORY}</article>"), (3, "u", "plain")]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    got = extract_main_text(pages, model=model)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert [(r.page_id, r.n_chars) for r in got.collect()][:4] == [(1, 0), (1, 0), (2, 0), (None, len(TEXT))]
    assert extract_main_text(pages.limit(0), model=model).count() == 0


def test_unseen_kinds_of_pages(spark, tiny):
    """Each example page is left out of training in turn."""
    rows = spark.read.parquet(f"{tiny}/pages.parquet").select("html").collect()
    own = tuple(p for p in (marked(r.html) for r in rows[:60]) if p)
    shared = found = 0
    for k, page in enumerate(PAGES):
        tree = parse(page)
        right = {text for text, main in zip(tree.text, tree.main) if text is not None and main}
        got = set(main_text(page.replace("<x-main>", "").replace("</x-main>", ""), train((PAGES[:k] + PAGES[k + 1:]) * 3 + own)).split("\n"))
        shared, found = shared + len(right & got), found + len((right | got) - {""})
    assert shared > 0.7 * found
