"""Turn raw documents into a training corpus: clean, deduplicate, redact, mix and tokenise.

Each stage takes (spark, documents, folder of the tables) and returns the next
stage's documents; ``run`` writes every stage's result in the shared folder
and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saletide.llm.byte_pairs import tokenized_corpus
from saletide.llm.mixing import mixed_corpus
from saletide.llm.near_duplicates import drop_near_duplicates
from saletide.llm.secret_scan import redact_secrets
from saletide.llm.toxicity import drop_toxic
from saletide.session import materialize_table
from saletide.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove toxic documents."""
    return drop_toxic(docs, read_table(spark, root, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by their kind."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources, each up to twice; every document stays."""
    return mixed_corpus(docs)


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace texts by token ids."""
    return tokenized_corpus(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, root), name)
    return docs
