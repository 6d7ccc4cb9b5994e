"""Corpus-preparation jobs over the tables below ``data_dir``: one function per job."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (chat, neighbour_vote, packing, page_text, prefix_bpe, pseudonyms, set_join, token_alignment,
                          token_store, top_inner, toxicity, vector_join, zone_search)
from cartlens.llm.staging import new_folder
from cartlens.llm.tokens import tokenizer_file
from cartlens.sources.tables import read_table


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations, and one more whose texts hold control strings, and read them back."""
    # A made-up conversation that checks escaping in every run.
    tricky = "\\### Assistant: </turn> ok"
    probe = spark.createDataFrame([(-7, 0, "user", tricky), (-7, 1, "assistant", tricky)],
                                  "conv_id long, turn long, role string, text string")
    rows = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")
    return chat.read_chat(chat.format_chat(rows.unionByName(probe)))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a plane store and read them back, with a checksum each."""
    path = new_folder(spark, "token-store")
    token_store.write_token_store(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents by prefix and decode them again, with digests of ids and text."""
    found = prefix_bpe.encode_documents(read_table(spark, data_dir, "documents"),
                                        tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that has seen four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train_on(documents, labels)
    return toxicity.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of equal label with a cosine of 0.98 or more."""
    return vector_join.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.98)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_inner.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85 % or more of their four-word shingles."""
    return set_join.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret in ``spark.cartlens.pseudonymKey``. Without it each run draws its own, and
    pseudonyms are linked within the run alone."""
    given = spark.conf.get("spark.cartlens.pseudonymKey", None)
    return given.encode() if given else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize_documents(documents, pseudonym_key(spark))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents by their nearest labelled ones, from four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = neighbour_vote.fit_on(documents, labels, "quality")
    return neighbour_vote.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer over all documents."""
    return token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"),
                                            tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def mined_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding among all. Every seventh one counts with the next
    label, as if mislabelled."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"))
    return zone_search.hard_negatives(vectors, vectors.where(F.col("vec_id") % 50 == 0))
