"""Corpus jobs over a data folder: each reads its whole tables, applies one operator and returns the full result.

Tables: documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality), pages (page_id, url, html),
benchmark (item_id, text) and embeddings (vec_id, embedding, label). Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import (byte_tokens, curve_search, divergence, importance, jaccard_join, lm_scores, mixing, page_text,
                        quality, secret_scan, token_codes, vector_codes)
from pluvio.sources.tables import read_table


def byte_ranks(folder: str | None = None) -> dict[bytes, int]:
    return byte_tokens.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, among all whose five-word shingles agree to 0.8 or more."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, learned from the labels that are not held out."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract(read_table(spark, data_dir, "pages"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether the base rules and the distance to its language let it pass."""
    return divergence.judge(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, there and back, as digests."""
    return byte_tokens.digests(read_table(spark, data_dir, "documents"), byte_ranks())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest others of every vector whose id is divisible by 100."""
    return curve_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to files in order of doc_id; place, number and checksum of each as read back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    return token_codes.read_documents(token_codes.write_tokens(read_table(spark, data_dir, "documents"), definition))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string that might be a secret, judged by a forest trained on made-up findings in this corpus' words."""
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.report(secret_scan.scan(docs, secret_scan.train(secret_scan.made_up_findings(docs))))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector in 16 bytes, with the error of its code and that of all vectors with its label."""
    return vector_codes.compress(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, for a model that learns from nine in ten of them."""
    return lm_scores.score(read_table(spark, data_dir, "documents"), byte_ranks())


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the table benchmark."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
