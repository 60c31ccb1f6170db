"""Jobs over the tables of a text corpus; each takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm import (decontaminate, language, licences, mixing, neardup, packing, phrases, repeats, urls, vectors,
                          warc)
from prodlens.session import new_output_dir

#: Which sites' pages may be used: host (with its subdomains), path prefix, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]

#: Token shares of the training mix, in proportion; what isn't named keeps its share.
MIX_TARGETS = {
    "source": {"src0": 1.0, "src1": 1.0, "src2": 1.0, "src3": 1.0},
    "language": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
    "topic": {"legal": 1.0, "contact": 1.0, "table": 1.0},
}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read(spark, folder, "documents")
    model = language.train(docs, ~language.held_out())
    return language.identify(docs, model, ["doc_id"]).select(
        "doc_id", language.held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the site rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, folder, "pages"), rules, keep=["page_id"])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontaminate.benchmark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"), ["doc_id"])
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"), F.col("found.longest").alias("longest_match"))


def topic(text: Column) -> Column:
    """A coarse topic by telltale signs: licence terms, mail addresses, tables; else prose."""
    return F.when(text.contains("icense"), "legal").when(text.contains("@"), "contact").when(
        text.contains(" | "), "table").otherwise("prose")


def mixed(docs: DataFrame, keep: list[str], name: str = "mix") -> DataFrame:
    """Documents with their chance in the training mix."""
    text = F.col("text")
    return mixing.mix(docs, {"source": F.col("source"), "language": F.col("lang"), "topic": topic(text)}, MIX_TARGETS,
                      F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), keep=keep, name=name)


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix: every document's chance to be drawn, and the draw."""
    return mixed(read(spark, folder, "documents"), ["doc_id"]).select("doc_id", "mix.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    return vectors.top_matches(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read these back and list the captures."""
    path = new_output_dir(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), path)
    captures = warc.assemble(warc.read_records(spark, path, payloads=False))
    number = lambda text, pattern: F.regexp_extract(text, pattern, 1).cast("long")
    return captures.select(
        number(F.get("metadata", F.lit(0)).payload.cast("string"), r"page-id: (-?\d+)").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), F.when(F.col("response.refers_to").isNotNull(), number(F.col("response.refers_to"), r":(-?\d+)>$")).alias("refers_to"),
        F.col("response.uri").alias("uri"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices found in every document."""
    docs = read(spark, folder, "documents")
    found = licences.find_licences(docs, licences.train_licences(docs), ["doc_id"])
    return found.select("doc_id", F.array_sort(F.array_distinct("licences.family")).alias("families"), "licences")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are removed."""
    return repeats.remove_repeats(read(spark, folder, "documents"), ["doc_id"], with_text=False).select(
        "doc_id", "found.n_words", "found.n_removed", "found.kept_sha256")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return neardup.group_near_duplicates(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, dealt into training sequences of at most 4096."""
    return packing.pack(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens")


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read(spark, folder, "documents"))
