"""Counting the tokens of whole texts without running a tokenizer over every word.

A byte-level BPE tokenizer handles each pre-token on its own, and a space
before a visible character always starts a new one.  So a text's count is the
sum over the pieces between such spaces, and most pieces are seen again and
again.  Their lengths come from two tiers, both inside the task that reads the
text: a broadcast table of the most frequent pieces of the whole corpus, and a
cache in each worker process that the tokenizer fills.  No piece is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import map_slices

_CUT = re.compile(r" (?=\S)")
_UNEVEN = re.compile(r" (?:\s|$)")


def pieces(text: str) -> list[str]:
    """``text`` cut at every space before a visible character; those spaces are left out."""
    return _CUT.split(text) if _UNEVEN.search(text) else text.split(" ")


class TokenCounter:
    """Token counts by piece, from a table of known lengths and a bounded cache."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int], cache_size: int = 500_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = re.compile("|".join(re.escape(t.content) for t in
                                           self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.frequent, self.known, self.cache_size = frequent, dict(frequent), cache_size

    def lengths(self, texts: list[str]) -> list[int]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [len(x) for x in found]

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text.  Texts with a special token's string go to the tokenizer whole."""
        whole = [i for i, text in enumerate(texts) if self.special.search(text)]
        cut = [pieces(text) for text in texts]
        for i in whole:
            cut[i] = [""]
        missing = list(set(chain.from_iterable(x[1:] for x in cut)).difference(self.known))
        if len(self.known) + len(missing) > self.cache_size + len(self.frequent):
            self.known = dict(self.frequent)
            missing = list(set(chain.from_iterable(x[1:] for x in cut)).difference(self.known))
        self.known.update(zip(missing, self.lengths([" " + piece for piece in missing])))
        # The first piece has no space before it.
        totals = self.lengths([x[0] for x in cut])
        for i, x in enumerate(cut):
            totals[i] += sum(map(self.known.__getitem__, x[1:]))
        for i, n in zip(whole, self.lengths([texts[i] for i in whole])):
            totals[i] = n
        return totals


def frequent_pieces(documents: DataFrame, size: int = 50_000) -> list[str]:
    """The pieces that occur most often in all texts, at most ``size``.

    Each task counts all its texts and passes on its ``size`` most frequent
    pieces, so what is shuffled does not grow with the length of the texts.
    The choice affects speed alone, never a count.
    """
    def counted(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pieces(text.as_py())[1:])
            if len(seen) > 20 * size:
                seen = Counter(dict(seen.most_common(10 * size)))
        top = seen.most_common(size)
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    found = (documents.where("text is not null").select("text").mapInArrow(counted, "piece string, n long")
             .groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size))
    return [row["piece"] for row in found.select("piece").collect()]


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512,
                 table_size: int = 50_000) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document.

    A null text counts as empty and has no tokens.  No token is added, cut or
    padded; a special token's string inside a text counts as that token.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    frequent = frequent_pieces(documents, table_size)
    lengths = TokenCounter(tokenizer_json, {}).lengths([" " + piece for piece in frequent])
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((tokenizer_json, dict(zip(frequent, lengths))))

    def counted(batches):
        counter = TokenCounter(*shared.value)

        def count(batch):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counter.counts(texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])
        return map_slices(count, 200)(batches)

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return (documents.select(F.col("doc_id").cast("long"), "text", size)
            .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
