"""From raw documents to packed training sequences, in five stages.

``run`` takes a data folder with the table ``documents`` (doc_id, text, lang,
source, n_chars).  Every stage is written to shared storage and read again
before the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.mixing import FLATTENED, KEPT_WORDS, mix_documents, text_form
from shopstream.llm.near_duplicates import drop_near_duplicates
from shopstream.llm.packing import pack_documents
from shopstream.llm.quality_rules import keep_good
from shopstream.llm.repeated_passages import cut_repeated_passages
from shopstream.session import run_dir, table_path


def apart(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one: operators then neither take them for their own nor replace them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``apart``."""
    return docs.select(*(c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weighed quality rules reject."""
    return keep_good(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; drop documents of which nothing is left.

    A cut within a character takes the whole character.  ``n_chars`` is counted anew.
    """
    cut = cut_repeated_passages(apart(docs), whole_characters=True).where("n_removed = 0 OR n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text").cast("string"))
    return together(cut.withColumn("text", text), docs.columns).withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and kinds of text have evened-out shares."""
    mixed = apart(docs).select("*", "others.source", "others.lang", text_form(F.col("text")).alias("topic"))
    return together(mix_documents(mixed, FLATTENED, budget=KEPT_WORDS).where("sampled"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of at most 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_duplicates),
    ("repeated_passages", cut_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    folder = run_dir(spark, "corpus_pipeline", sf_dir)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
