"""From raw documents to token ids: the corpus pipeline.

Each stage takes what the one before it kept, and its result is written as a
table before the next stage reads it, so a lost executor costs one stage at
most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.common import read_table, tokenizer_file
from ratecraft.llm.decontaminate import drop_contaminated
from ratecraft.llm.pieces import encode_pieces
from ratecraft.llm.secrets import redact_secrets
from ratecraft.llm.simhash import drop_near_duplicates
from ratecraft.llm.toxicity import drop_toxic, fit_toxicity, training_labels
from ratecraft.session import written


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score 0.7 or more on a model of the labelled documents."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(read_table(spark, sf_dir, "labels"))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets inside the texts; every document stays."""
    return redact_secrets(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("secrets", without_secrets),
    ("token_ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder; returns the last stage's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
