"""Corpus questions over a folder of tables: each function takes (spark, tables_dir) and returns a result table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import find_leaks
from starloom.llm.exact_dedup import dedup_exact
from starloom.llm.filter_audit import audit_filters, text_filters
from starloom.llm.language_id import identify_languages
from starloom.llm.mixing import mix_sources
from starloom.llm.near_dedup import group_near_duplicates
from starloom.llm.personal_data import KINDS, find_personal_data
from starloom.llm.quality import quality_scorer
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.toxicity import toxicity_scorer
from starloom.llm.url_filters import ALLOW, BLOCK, filter_urls
from starloom.llm.vector_codes import codebook_digest, compress_vectors, with_label_errors
from starloom.llm.warc import page_id, read_archives, write_archives
from starloom.llm.words import learns
from starloom.session import read_table, work_folder

URL_RULES = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW)]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every page's URL."""
    return filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of 35 words found more than once, and a digest of the rest."""
    parsed = remove_repeated_passages(read_table(spark, tables_dir, "documents"), window=35)
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which document of the group stays."""
    return dedup_exact(read_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    score = toxicity_scorer(docs, read_table(spark, tables_dir, "labels").where(learns()))
    scored = docs.select("doc_id", (~learns()).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus, with sources weighted 5, 2, 1."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to, and which one of the class stays."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"), least=0.8, length=5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    score = quality_scorer(docs, read_table(spark, tables_dir, "labels").where(learns()))
    scored = docs.select("doc_id", (~learns()).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", F.expr("int(score >= 0.3)"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read the archives back, and describe each page's record and full payload."""
    folder = work_folder(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = read_archives(spark, folder).select(
        page_id(F.col("record_id")).cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        page_id(F.col("refers_to")).cast("long").alias("refers_to"),
    )
    first = records.where("record_type = 'response'").select(
        F.col("page_id").alias("first_id"), F.struct("payload_bytes", "payload_digest").alias("first")
    )
    # Responses refer to nothing; their own ids spread them over the tasks of the join.
    target = F.coalesce("refers_to", "page_id")
    own = F.col("refers_to").isNull()
    return records.join(first.dropDuplicates(["first_id"]), target == F.col("first_id"), "left").select(
        "page_id",
        F.when(own, F.col("payload_bytes")).otherwise(F.col("first.payload_bytes")).alias("payload_bytes"),
        F.when(own, F.col("payload_digest")).otherwise(F.col("first.payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those whose language is known."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, docs.where(learns()))
    return found.select("doc_id", (~learns()).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item and the place of the quotation."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source at every step of every order, and each filter's fair share."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), text_filters(), repeats="E")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight code digits, with its error, that of all embeddings with its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings"), parts=8, entries=16, rounds=6)
    rows = with_label_errors(coded).withColumn("codebooks_sha256", F.lit(codebook_digest(books)))
    return rows.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document; the counts and the digest are of those in their usual forms."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    usual = F.filter("spans", lambda span: span["usual"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS], F.sha2(written(usual), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["usual"])).cast("long").alias("n_added"),
    )
