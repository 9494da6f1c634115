"""The corpus pipeline: from raw documents to token ids, one stored table per stage.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables. It returns documents again, the last one token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import boilerplate, decontamination, pieces, queries, simhash, toxicity
from postflow.session import store
from postflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7."""
    return docs.filter(toxicity.toxicity(F.col("text"), queries.toxicity_model(spark, sf_dir)) < 0.7)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that five sites or more share; each such line stays in one document."""
    kept = boilerplate.remove_boilerplate(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that share an id stay or go together. Documents without an id can't be told apart, so all stay.
    """
    first = simhash.near_duplicates(docs).filter("doc_id = component").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).unionByName(docs.filter("doc_id IS NULL"))


def cut_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the words that stand in test items; those that are mostly such words go."""
    kept = decontamination.remove_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens`` of every document."""
    return pieces.encoded(docs, pieces.read_vocabulary(pieces.default_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", cut_test_items),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is stored and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
