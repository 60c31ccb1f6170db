"""Turn raw documents into a training mix.

Every stage takes the documents that the one before it kept, with the columns of
``documents``, and its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm import decontaminate, language, neardup, repeats
from prodlens.llm.jobs import mixed, read
from prodlens.session import new_output_dir

#: Documents whose likeliest language is less likely than this are in none that the model knows.
#: Clean texts of a few words, and texts in two languages, lie around one half.
LEAST_SURE = 0.35


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus has labels for."""
    model = language.train(docs, ~language.held_out())
    name = "_language"
    known = (F.col(f"{name}.lang") != language.UNDETERMINED) & (F.col(f"{name}.score") >= LEAST_SURE)
    return language.identify(docs, model, name=name).where(known).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near-duplicates, and repeated rows once."""
    return neardup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go."""
    name = "_rest"
    rest = repeats.remove_repeats(docs, name=name)
    left = rest.where((F.col(f"{name}.n_removed") == 0) | (F.col(f"{name}.n_removed") < F.col(f"{name}.n_words")))
    return left.withColumns({"text": F.col(f"{name}.kept_text"), "n_chars": F.length(f"{name}.kept_text").cast("long")}).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that aren't contaminated by the benchmark."""
    return decontaminate.remove_contaminated(docs, read(spark, sf_dir, "benchmark")).select(docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target token shares."""
    name = "_mix"
    return mixed(docs, docs.columns, name).where(F.col(f"{name}.drawn")).select(docs.columns)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_texts),
    ("mix", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
