"""Jobs of ``(spark, tables_dir)`` over the tables ``documents``, ``pages``,
``labels`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm import near_duplicates as duplicates
from audiencekit.llm import collocations, html_text, mixing, packing, quality_rules, quality_trees, token_records, toxicity, url_filter
from audiencekit.session import new_store
from audiencekit.sources.tables import read_table

#: Rules of the crawl: whole registries, or one host's section in a language.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each to keep."""
    return duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping."""
    return quality_rules.quality_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the IDs is held out of training,
    so their labels can measure the scores."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    score = F.col("toxicity.score")
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.col("toxicity.sentence").alias("worst_sentence"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.packed(read_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records in ID order; return what is read back."""
    path = new_store(spark, "tokens")
    index = token_records.write_records(read_table(spark, tables_dir, "documents"), path)
    return token_records.checksums(index, path)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is to be crawled, and the rule that said so."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judged(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated or thinned so that small sources weigh more, in random order."""
    return mixing.mixed(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other boilerplate."""
    pages = html_text.extracted(read_table(spark, tables_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is good. A fifth of the IDs is held out of training,
    so their labels can measure the scores."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_trees.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality_trees.with_quality(docs.select("doc_id", "text"), model, column="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality_trees.THRESHOLD).cast("int").alias("predicted")
    )
