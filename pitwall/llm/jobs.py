"""The operators applied to whole tables: each job takes (spark, root) and returns its result.

Jobs that need a tokenizer's file take the folder that holds it, by default
the one named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (html_text, language_id, mixing, nearest_codes, nearest_vectors, ranked_search, recurrent_lm,
                         sentencepiece, simhash, token_counts, toxicity, warc)
from pitwall.llm.common import read_table

#: The rows whose neighbours the search jobs look for.
QUERIES = "vec_id % 20 = 0"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, their number, and the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    tokens = sentencepiece.encode_texts(documents, model).drop("text")
    return sentencepiece.decode_texts(tokens, model).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.main_text(read_table(spark, root, "pages"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents at the standard source weights takes of each one."""
    return mixing.mixing_report(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they exceed a 512-token window."""
    return token_counts.count_tokens(read_table(spark, root, "documents"),
                                     tokenizer_file("byte_bpe_50k.json", tokenizers))


def nearest_vectors_found(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one, by inner product."""
    return nearest_vectors.nearest_vectors(read_table(spark, root, "embeddings"), QUERIES)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under the recurrent language model and by word frequency."""
    return recurrent_lm.score_documents(read_table(spark, root, "documents"))


def nearest_codes_found(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest sign codes of embeddings for every twentieth one, exactly, by Hamming distance."""
    return nearest_codes.nearest_codes(nearest_codes.sign_codes(read_table(spark, root, "embeddings")), QUERIES)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The records of all pages, written to web archives and read back."""
    return warc.archived_pages(read_table(spark, root, "pages"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score, decision and evidence for every document."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by shared words."""
    return ranked_search.ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify_languages(read_table(spark, root, "documents"))
