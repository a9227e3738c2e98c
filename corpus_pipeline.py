"""The corpus pipeline: documents in, training sequences out.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import jaccard_join, mixing, packing, pseudonyms, toxicity
from shoplens.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80% alike."""
    return jaccard_join.one_of_each_group(docs, words=5, percent=80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms."""
    return pseudonyms.pseudonymize_documents(docs, pseudonyms.session_key(spark))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


# Workers keep known words while they run other stages, so fewer than packing would take alone.
CACHED_WORDS = 200_000


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack_pieces(packing.tokenized_pieces(docs, path, with_ids=True, cached_words=CACHED_WORDS))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("hide personal data", hide_personal_data),
    ("mix sources", mix_by_source),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{job_dir(spark, 'corpus_pipeline')}/{name.replace(' ', '_')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
