"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.llm import language, near_copies, packing, personal_data
from citelens.llm.stored import stored
from citelens.llm.text_ids import tokenizer_file
from citelens.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones show; texts without letters or unlike all of them go."""
    models = language.fit_languages(docs.select("doc_id", "text", "lang"))
    return language.identified(docs, models).where(~F.col("lang_rejected")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Rows that share a doc_id are one document and stay together; rows
    without one stay.
    """
    groups = near_copies.near_copies(docs, percent=80)
    return docs.join(groups.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with e-mail and IP addresses, card and phone numbers masked."""
    return personal_data.masked(docs, personal_data.fit_tagger(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 1024 tokens."""
    pieces = packing.document_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack_pieces(stored(pieces, "pieces"))


STAGES = [
    ("language", known_languages),
    ("near_copies", one_of_each),
    ("personal_data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the one before it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
