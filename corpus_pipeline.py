"""A training corpus from raw documents: drop toxic texts, keep one of each group of near
duplicates, replace personal data, and pack what is left into training sequences.

Each stage is a function of (spark, docs, data folder) that returns a DataFrame. ``run`` writes each
result as Parquet to the shared folder and gives it to the next stage, so a failed or lost task
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import packing, pseudonyms, set_join, toxicity
from cartlens.llm.queries import pseudonym_key
from cartlens.llm.staging import stored
from cartlens.llm.tokens import tokenizer_file
from cartlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a toxicity below one half, by a model trained on the labelled ones."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train_on(docs, labels)
    return toxicity.filter_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group of near duplicates (shingles of five
    words, Jaccard similarity of 0.8 or more), and all documents without words or id."""
    # Ids may repeat, so each row gets a key of its own; stored, as it could change when read again.
    key = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    rows = stored(docs.withColumn("row_key", key), "keyed-documents")
    groups = set_join.near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text"), width=5, percent=80)
    members = stored(groups.select(F.col("doc_id").alias("row_key"), "component_id")
                     .join(rows.select("row_key", "doc_id"), "row_key"), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    dropped = stored(members.join(first.select("first.row_key"), "row_key", "left_anti").select("row_key"), "dropped-rows")
    return set_join.restrict(rows, dropped, "left_anti", "row_key").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms and bring the character counts up to date."""
    found = pseudonyms.pseudonymize_documents(docs, pseudonym_key(spark))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 1,024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
