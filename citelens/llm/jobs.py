"""Jobs over the stored tables ``documents``, ``embeddings`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.llm import (byte_pairs, common_lines, language, main_text, near_copies, packing, personal_data, shards,
                          target_sampling, token_matrix, vector_groups, vector_search)
from citelens.llm.stored import stored
from citelens.llm.text_ids import special_tokens, tokenizer_file
from citelens.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"


def token_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 1024 token ids."""
    return token_matrix.token_matrix(read_table(spark, folder, "documents"), tokenizer_file(RANKS))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by integer inner product."""
    vectors = vector_search.integer_vectors(read_table(spark, folder, "embeddings"))
    return vector_search.top_scores(vectors, F.col("vec_id") % 100 == 0)


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens, special tokens in the texts recognised."""
    pieces = packing.document_pieces(read_table(spark, folder, "documents"), tokenizer_file(RANKS),
                                     special=special_tokens(tokenizer_file("byte_bpe_50k.json")))
    return packing.pack_pieces(stored(pieces, "pieces"))


def shuffled_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order, dealt into 16 shards of equal row counts."""
    dealt = shards.shuffle_into_shards(read_table(spark, folder, "documents"))
    return dealt.select("doc_id", shards.text_size().alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_pairs.encoding_digests(read_table(spark, folder, "documents"), tokenizer_file(RANKS))


def similar_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of at least 0.93."""
    return vector_groups.similar_vectors(read_table(spark, folder, "embeddings"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), percent=85)


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; models are fitted on two thirds of the labelled ones.

    ``held_out`` marks the third by checksum of the id that no model has seen.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    models = language.fit_languages(docs.where(~held_out))
    return language.identified(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def main_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page; tag costs come from a sample of pages that label their article."""
    pages = read_table(spark, folder, "pages")
    return main_text.main_texts(pages, main_text.fit_tag_costs(pages))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail, IP, card and phone spans of every document."""
    docs = read_table(spark, folder, "documents")
    return personal_data.found_personal_data(docs, personal_data.fit_tagger(docs))


def target_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that is drawn towards the words of the benchmark texts, with every score."""
    return target_sampling.draw_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def common_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return common_lines.without_common_lines(docs, digest=True).select(
        "doc_id", "n_lines", "n_dropped", F.col("text").alias("kept_sha256"))
