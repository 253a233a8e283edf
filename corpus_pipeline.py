"""From raw documents to tokens: drop poor texts and near duplicates, blot out secrets, mix the sources, encode.

`run(spark, data_dir)` applies the stages to the table documents. Each stage's result is stored as Parquet in the
cluster's shared folder and read again, so that a restart or a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.llm import byte_tokens, jaccard_join, mixing, quality, secret_scan
from pluvio.llm.common import keep
from pluvio.llm.jobs import byte_ranks
from pluvio.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the table labels, does not reject."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each(docs)


def harmless_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    forest = secret_scan.train(secret_scan.made_up_findings(docs))
    return secret_scan.without_secrets(docs, secret_scan.scan(docs, forest))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights; a document can occur up to three times."""
    return mixing.mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids of every document of the mix."""
    return byte_tokens.encode(docs, byte_ranks())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", harmless_documents),
    ("source mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
