"""Corpus preparation: from raw documents to token ids, one written table after another.

``run(spark, root)`` applies STAGES to the ``documents`` table below ``root``.
Each stage takes (spark, docs, root) and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import mixing, sentencepiece, simhash, toxicity
from pitwall.llm.common import read_table, written
from pitwall.llm.jobs import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents whose nearest labelled examples are mostly toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin each source's documents towards its target weight."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the SentencePiece ids of every document's text."""
    return sentencepiece.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The encoded corpus of all documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
