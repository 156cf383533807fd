"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and mix, one stage after the other.

Each stage is a function of (spark, docs, tables_dir) that returns the rows it
keeps.  ``run`` writes the result of each stage below the session's shared
folder and hands it to the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import drop_leaks
from starloom.llm.exact_dedup import dedup_exact
from starloom.llm.mixing import mix_sources
from starloom.llm.near_dedup import group_near_duplicates
from starloom.llm.toxicity import toxicity_scorer
from starloom.session import read_table, work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the classifier, trained on the table ``labels``, scores below 0.5.

    Equal texts have equal scores, null and empty ones included; without labels every document stays.
    """
    score = toxicity_scorer(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(score("text") < 0.5)


def _keep_one_of_each(docs: DataFrame, group: Callable[..., DataFrame]) -> DataFrame:
    """One row of each group that ``group`` finds.

    Rows are numbered and stored first, so exactly one row of a group stays,
    even where ids are missing or repeated or whole rows repeat.
    """
    path = f"{work_folder(docs.sparkSession, 'numbered')}/rows"
    docs.withColumn("row_number_", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    kept = group(rows, id_col="row_number_").where("kept").select("row_number_")
    return rows.join(kept, "row_number_", "left_semi").drop("row_number_")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of texts that are equal but for case; null counts as empty, and empty texts are equal."""
    return _keep_one_of_each(docs, dedup_exact)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates; texts without letters or digits are only near to equal ones."""
    return _keep_one_of_each(docs, group_near_duplicates)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that quote no item of the table ``benchmark``; documents without words always stay."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that enter the mix, with the number of ``copies`` to train on and the time ``finish`` that orders them.

    Rows that repeat an id and its text enter together, each with the copies planned for one of them.
    """
    plan = mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("mixed_id"), "text_key", "copies", "finish")
    taken = docs["doc_id"].eqNullSafe(plan["mixed_id"]) & (F.xxhash64(docs["text"]) == plan["text_key"])
    return docs.join(plan.dropDuplicates(["mixed_id", "text_key"]), taken).drop("mixed_id", "text_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = work_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
