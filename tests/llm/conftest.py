import pytest

LONG = "A passage that several documents share, long enough to be cut from the later ones. "
# Made-up documents: null and empty texts, ties, repeated rows, null ids, other scripts, one very long text.
TEXTS = [
    (3, "one two three four five six seven eight nine ten\n" + LONG + "first"),
    (1, "other words in front here. " + LONG + "second"),
    (2, None), (4, ""), (5, "  \n\t "), (6, "word"), (7, "WORD"), (8, "tie tie tie tie tie tie tie"),
    (9, "tie tie tie tie tie tie tie"), (9, "tie tie tie tie tie tie tie"), (None, "a row without an id, but with words"),
    (10, "größe über " * 40 + LONG), (11, "größe über " * 40), (12, "x" * 300), (13, "x" * 120 + "y"),
    (14, " ".join(f"w{k}" for k in range(30_000))), (15, " ".join(f"w{k}" for k in range(29_000))),
    (16, "日本語の文章です。" * 20 + "　end"), (17, LONG + LONG), (-5, LONG),
]
SCHEMA = "doc_id long, text string, id long, bands string, votes int, n_removed string, label int, range int, source string, lang string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd documents with extra columns that are named like internal ones."""
    rows = [(i, t, 7, "b", None, "n", 1, 0, "s" if k % 3 else None, "xx") for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
