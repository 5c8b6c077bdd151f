"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, tables_dir)``, works on all rows of its table and
returns one row per document, piece or page.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fsledger.llm import fill_in_middle, fingerprint, kd_shards, language, mixing, ngram_model, outliers, packing, rule_ensemble, simhash, warc, whitening
from fsledger.llm.common import id_remainder, stored, table
from fsledger.llm.successors import map_with_next
from fsledger.llm.tokens import vocabulary


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    sizes = mixing.measured(table(spark, tables_dir, "documents"))
    totals = mixing.source_sizes(sizes)
    plan = mixing.mixing_plan(sizes, mixing.repeating_weights([s for s, _ in totals]), totals=totals)
    taken = sizes.join(plan, F.col("source").eqNullSafe(F.col("mix_source")))
    return taken.select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * mixing.copies(F.col("place"))).alias("taken"), "source",
    )


def scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score by rules learned from the labels of four fifths of the ids."""
    statistics = stored(rule_ensemble.described(table(spark, tables_dir, "documents"), ["doc_id"]), "statistics")
    held_out = id_remainder(F.col("document.doc_id"), 5) == 0
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).distinct()
    labelled = statistics.where(~held_out).join(labels, F.col("document.doc_id") == F.col("doc_id"))
    ensemble = rule_ensemble.fit(labelled, F.col("doc_id"))
    score = ensemble.score()
    return statistics.select("document.doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from WARC archives, in which equal pages are stored once."""
    pages = warc.with_responses(table(spark, tables_dir, "pages"), "page_id", "html")
    name = lambda page_id: F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))
    records = pages.select(
        name(F.col("page.page_id")).alias("record_id"), "page.url", F.col("page.html").alias("payload"),
        F.when(F.col("refers_to").isNotNull(), name(F.col("refers_to"))).alias("refers_to"),
    )
    number = lambda record_id: F.nullif(F.substring_index(record_id, ":", -1), F.lit("")).cast("long")
    return warc.read_archives(warc.write_archives(records)).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", number(F.col("refers_to")).alias("refers_to"), "url"
    )


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how alike it is to those of its edited text and of the next document.

    The edited text ends with the next document's beginning instead of its own second half.
    """

    def compare(text: str, own: str, following: str, following_print: str) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        edited_print = fingerprint.fingerprint(edited)
        near = 1 - fingerprint.difference(own, edited_print), 1 - fingerprint.difference(own, following_print)
        return len(text), sha256(edited.encode()).hexdigest(), own, edited_print, *near

    columns = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_with_next(table(spark, tables_dir, "documents"), fingerprint.fingerprint, compare, columns)


def scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability by a model of word pairs, learned from six sevenths of the ids."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    model = ngram_model.learn(documents.where(~held_out))
    return ngram_model.scored(documents, model).select(
        "doc_id", held_out.alias("held_out"), "scores.n_tokens", "scores.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "scores.base_score", "scores.score"
    )


def identified_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled texts of four fifths of the ids."""
    documents = table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = language.learn(documents.where(~held_out))
    found = language.identified(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, each with its sequence of at most 2048 tokens and its place there."""
    return packing.pack(packing.pieces(table(spark, tables_dir, "documents"), vocabulary()))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash of 3-word shingles, and its group at 2 differing bits or fewer."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept as no outlier of its source."""
    return outliers.judged(table(spark, tables_dir, "documents"), ["doc_id"]).select("document.doc_id", *outliers.COUNTS, "base_failed", "kept", "distance")


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the result and of the text rebuilt from it."""
    found = fill_in_middle.rearranged(table(spark, tables_dir, "documents"), ["doc_id"])
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select("document.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, split by length, id, source and language."""
    text = F.coalesce("text", F.lit(""))
    metadata = [F.ln(kd_shards.size_of(text)), F.col("doc_id"), kd_shards.category(F.col("source")), kd_shards.category(F.col("lang"))]
    keep = {"doc_id": F.col("doc_id"), "text_crc32": F.crc32(text.cast("binary"))}
    found = kd_shards.sharded(table(spark, tables_dir, "documents"), keep, metadata, shards=16)
    return found.select("document.doc_id", "size", "document.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place along the four directions in which embeddings vary most, in standard deviations."""
    found = whitening.by_component(table(spark, tables_dir, "embeddings"), ["vec_id"])
    return found.select("row.vec_id", "component", "n", F.col("deviation").cast("long").alias("deviation"), "whitened", "explained", "identity_error")
