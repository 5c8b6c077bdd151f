"""Prepares a document table for training: from raw texts to packed token sequences.

``run(spark, tables_dir)`` applies the stages to the folder's ``documents``.
Every stage's result is written to the shared folder and read back, so a later
failure doesn't repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fsledger.llm import language, mixing, outliers, packing, simhash
from fsledger.llm.common import stored, table
from fsledger.llm.tokens import vocabulary

#: A text of which less than this share reads like a learned language is in none of them.
LEAST_KNOWN = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts in none of the languages that the table names; a missing language is filled in."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    found = language.identified(whole, language.learn(docs), "document.text")
    known = found.where((F.col("language.lang") != language.UNKNOWN) & (F.col("language.known") >= LEAST_KNOWN))
    return known.select(*(
        F.coalesce("document.lang", "language.lang").alias(c) if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns
    ))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops very short and repetitive texts, and outliers of their language and source."""
    return outliers.judged(docs, docs.columns).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Brings the sources to weights of 1, 2, 3 in turn; documents of scarce sources are repeated."""
    sizes = mixing.measured(docs)
    totals = mixing.source_sizes(sizes)
    return mixing.mix(docs, mixing.mixing_plan(sizes, mixing.repeating_weights([s for s, _ in totals]), totals=totals))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of 2048."""
    return packing.pack(packing.pieces(docs, vocabulary()))


STAGES = [
    ("identify languages", identify_languages),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
