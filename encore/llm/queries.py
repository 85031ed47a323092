"""Training-data jobs over a folder of corpus tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.centroids import cluster_vectors
from encore.llm.decontamination import find_leaks, split_items
from encore.llm.language import identify_language, train_on
from encore.llm.mixing import plan_mix
from encore.llm.near_duplicates import near_duplicate_classes
from encore.llm.neighbour_graph import nearest_neighbours
from encore.llm.quality_rules import judge_quality
from encore.llm.ranked_search import best_documents
from encore.llm.repeated_spans import remove_repeated_spans
from encore.llm.resampling import good_labels, importance_resample
from encore.llm.token_counts import UnigramModel, with_token_counts
from encore.llm.url_templates import Rule, filter_urls
from encore.llm.web_archives import archived_pages, write_archives
from encore.sources.storage import run_folder
from encore.sources.store import table_path

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table of the folder."""
    return spark.read.parquet(table_path(base, name))


def repeated_span_removal(spark: SparkSession, base: str) -> DataFrame:
    """Words each document keeps once 13-word windows of earlier documents are cut out."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's class of near duplicates (similarity 0.8 or more) and its number of links."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    return near_duplicate_classes(docs).select(F.col("id").alias("doc_id"), "class_id", "n_links")


def page_archive_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write every page into web archives, read them back and report each page's stored payload."""
    folder = run_folder(spark, "archives")
    write_archives(corpus_table(spark, base, "pages"), folder)
    return archived_pages(spark, folder)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the overlap of its question and answer."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    items = split_items(corpus_table(spark, base, "benchmark"))
    return find_leaks(docs, items).drop("text_key").withColumnRenamed("id", "doc_id")


def quality_resample(spark: SparkSession, base: str) -> DataFrame:
    """The documents that importance resampling towards the labelled good texts draws."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    drawn = importance_resample(docs, good_labels(corpus_table(spark, base, "labels")))
    return drawn.where("kept").select("doc_id", "log_ratio", "kept")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language; a third of the documents is held out from training."""
    docs = corpus_table(spark, base, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    network = train_on(docs.where(fold != 1).select("text", "lang"))
    judged = identify_language(docs.select("doc_id", "text", F.coalesce(fold == 1, F.lit(False)).alias("held_out")), network)
    return judged.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2, 3 in turn."""
    plan = plan_mix(corpus_table(spark, base, "documents").select("doc_id", "text", "source"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what the rules teach about URL templates."""
    pages = corpus_table(spark, base, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each whole document, with the 32,000 pieces of the file in TOKENIZER_DIR."""
    model = UnigramModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_token_counts(corpus_table(spark, base, "documents").select("doc_id", "text"), model).drop("text")


def learned_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of each document, and whether fixed and learned quality rules keep it."""
    labels = corpus_table(spark, base, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    judged = judge_quality(corpus_table(spark, base, "documents").select("doc_id", "text"), labels)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product."""
    found = nearest_neighbours(corpus_table(spark, base, "embeddings"), F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's cluster after ten rounds of k-means with eight centroids."""
    return cluster_vectors(corpus_table(spark, base, "embeddings")).withColumnRenamed("id", "vec_id")


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the rarity and frequency of its words."""
    found = best_documents(corpus_table(spark, base, "documents"), corpus_table(spark, base, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
