"""From raw documents to packed training sequences.

Each stage takes the session, the documents left so far and the folder of the
source tables. What it returns is written before the next stage reads it, so a
stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import queries
from ridelake.llm.lines import remove_repeated_runs
from ridelake.llm.minhash import near_duplicates
from ridelake.llm.packing import pack_documents
from ridelake.llm.pseudonyms import pseudonymise_documents
from ridelake.llm.quality import keep_good_documents
from ridelake.llm.scratch import Scratch
from ridelake.llm.workers import share_package


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where a stage has changed it."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    share_package(spark)
    return keep_good_documents(docs, queries.trusted_documents(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated lines; those of which nothing
    is left go."""
    found = remove_repeated_runs(docs).where(r"n_removed = 0 or document.text rlike '\\S'")
    return _counted(found.select("document.*"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id.

    Ids may be missing or repeated, so each row is compared under a number of its
    own, which is written with the table as it could differ when computed again.
    """
    share_package(spark)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    rows = Scratch(spark, "near-dedup").save(rows, "rows")
    groups = near_duplicates(rows, doc_id="row", text="document.text").select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select("row", F.col("document.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept.hint("shuffle_hash"), "row", "left_semi").select("document.*")


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    share_package(spark)
    return _counted(pseudonymise_documents(docs, queries.pseudonym_key(spark)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in the training sequences."""
    share_package(spark)
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of a folder."""
    scratch = Scratch(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
