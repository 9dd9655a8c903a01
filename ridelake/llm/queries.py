"""The operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents``,
``embeddings``, ``conversations`` and ``labels`` as Parquet tables.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.chats import format_chats
from ridelake.llm.classifier import classify_quality
from ridelake.llm.lines import remove_repeated_runs
from ridelake.llm.minhash import Similarity, near_duplicates
from ridelake.llm.packing import pack_documents
from ridelake.llm.pseudonyms import pseudonymise_documents
from ridelake.llm.quality import measure_quality
from ridelake.llm.segmentation import sample_segmentations
from ridelake.llm.substrings import remove_repeated_strings
from ridelake.llm.vectors import near_vectors
from ridelake.llm.whitening import whiten_vectors
from ridelake.llm.workers import share_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret ``ridelake.pseudonyms.key``.

    Without one a public word is used and a warning given, as anybody could then
    trace the pseudonyms back.
    """
    key = spark.conf.get("ridelake.pseudonyms.key", None)
    if not key:
        warnings.warn("ridelake.pseudonyms.key is not set: the pseudonyms are not secret", stacklevel=2)
    return key or "ridelake"


def tokenizer_file(name: str) -> str:
    """A tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, score and verdict of each document."""
    return measure_quality(table(spark, folder, "documents"), trusted_documents(spark, folder))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each vector."""
    return near_vectors(table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document by its pairs of neighbouring words."""
    return near_duplicates(table(spark, folder, "documents"), Similarity(words=2))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document, as counts and a digest."""
    found = remove_repeated_strings(table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct segmentations of each document."""
    return sample_segmentations(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def documents_with_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with pseudonyms in place of personal data."""
    return pseudonymise_documents(table(spark, folder, "documents"), pseudonym_key(spark))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal conversations as training text."""
    return format_chats(table(spark, folder, "conversations"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without later copies of runs of lines, with their counts."""
    found = remove_repeated_runs(table(spark, folder, "documents"))
    return found.select("document.doc_id", "document.text", "n_lines", "n_removed")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector along the four leading components, scaled to a variance of 1."""
    return whiten_vectors(table(spark, folder, "embeddings"))


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document as a classifier sees it.

    A quarter of the ids, dealt by checksum, is held out: their labels are never
    learned from, so that the scores can be tested on them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, folder, "labels").where(~held_out).withColumnRenamed("quality", "label")
    found = classify_quality(table(spark, folder, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
