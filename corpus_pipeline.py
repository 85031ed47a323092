"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder of the corpus tables) and returns the
documents it keeps, with the columns it was given. Stages are written to Parquet
in the shared folder and read again, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontamination import split_items, without_leaks
from encore.llm.mixing import mixed_documents
from encore.llm.near_duplicates import keep_one_per_class
from encore.llm.queries import corpus_table
from encore.llm.repeated_spans import remove_repeated_spans
from encore.llm.resampling import good_labels, importance_resample
from encore.sources.storage import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling towards the labelled good texts draws."""
    drawn = importance_resample(docs, good_labels(corpus_table(spark, sf_dir, "labels")))
    return drawn.where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without what earlier documents already say; one that says nothing else goes."""
    cut = remove_repeated_spans(docs).where("n_removed = 0 or n_removed < n_words")
    kept = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return cut.select(*[kept.get(c, F.col(c)).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, split_items(corpus_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of words it takes from each."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage on what its predecessor kept, beginning with the folder's documents."""
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = run_folder(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
