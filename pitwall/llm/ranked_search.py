"""Ranked search: the documents that score highest for each query, by the words they share.

Every slice of the documents gets an inverted index.  A term's posting list is
cut into blocks of similar documents, found by clustering short sketches of
their word weights, and each block keeps a summary: the greatest weight of
every term among its documents.  A query's score against the summary is at
least that of any document in the block, so a block is skipped only when this
bound cannot reach the query's k-th best score so far.  Lists are cut into
blocks when a query first needs them; a query stops at the terms that together
could not lift a new document into its results.

Queries are handled in blocks of bounded size, each against all documents.
Counts cover all documents.  All scores and bounds are whole numbers, so the
result is exact.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import found_in_texts, written

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))

#: The same ranking in SQL over the tables ``documents`` and ``benchmark``.
RANKED_SEARCH_SQL = r"""
WITH folded AS (
  SELECT doc_id AS id, 0 AS kind, text FROM documents UNION ALL SELECT item_id, 1, text FROM benchmark),
words AS (
  SELECT id, kind, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM folded),
counts AS (SELECT id, kind, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT id AS doc_id, sum(tf)::BIGINT AS n FROM counts WHERE kind = 0 GROUP BY id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, totals WHERE kind = 0 GROUP BY term),
scores AS (
  SELECT q.id AS item_id, doc_id,
         sum(q.tf * w * ((1000000000 * d.tf) // (1000 * d.tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
  FROM counts q JOIN counts d ON q.term = d.term AND q.kind = 1 AND d.kind = 0
  JOIN weights ON weights.term = q.term JOIN sizes ON doc_id = d.id, totals GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order; only A-Z are lower-cased."""
    return text.translate(_FOLD).split()


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms), and number and count of the ``vocabulary`` terms of every document with a term."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def task():
        number = shared.value.get

        def count(texts):
            words = [terms(text) for text in texts]
            found = [Counter(map(number, own)) for own in words]
            for own in found:
                own.pop(None, None)
            return [pa.array([len(own) for own in words], pa.int64()),
                    pa.array([list(own) for own in found], pa.list_(pa.int32())),
                    pa.array([list(own.values()) for own in found], pa.list_(pa.int64()))]
        return count

    return found_in_texts(documents.where("doc_id is not null"), "n long, terms array<int>, counts array<long>",
                          task).where("n > 0")


class BlockIndex:
    """An index of one slice of documents, with summarised blocks in every posting list."""

    def __init__(self, doc_ids: np.ndarray, first: np.ndarray, term: np.ndarray, impact: np.ndarray,
                 weights: np.ndarray, block: int = 64, sketch: int = 16) -> None:
        """Document i has the entries ``first[i]:first[i + 1]`` of ``term`` and ``impact``, at least one."""
        self.doc_ids, self.first, self.term, self.impact, self.block = doc_ids, first, term, impact, block
        axes = np.random.default_rng(0).standard_normal((len(weights), sketch), np.float32)
        value = (impact * weights[term]).astype(np.float32)
        sketches = np.stack([np.add.reduceat(axes[term, i] * value, first[:-1]) for i in range(sketch)], axis=1)
        self.sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        order = np.argsort(term, kind="stable")
        self.posting = np.repeat(np.arange(len(doc_ids)), np.diff(first))[order]
        self.list_first = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.greatest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.greatest, term, impact)
        self.lists = {}

    def entries(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of the documents at ``places``, one document after the other, and where each begins."""
        sizes = self.first[places + 1] - self.first[places]
        begin = np.cumsum(sizes) - sizes
        return np.repeat(self.first[places] - begin, sizes) + np.arange(sizes.sum()), begin

    def blocks(self, number: int):
        """The posting list of a term: its documents by block, where blocks begin, and their summaries."""
        if number not in self.lists:
            places = self.posting[self.list_first[number]:self.list_first[number + 1]]
            centres = self.sketches[places[::self.block]]
            nearest = np.argmax(self.sketches[places] @ centres.T, axis=1)
            order = np.argsort(nearest, kind="stable")
            places, nearest = places[order], nearest[order]
            new = np.flatnonzero(np.diff(nearest, prepend=-1))
            own = np.cumsum(np.diff(nearest, prepend=-1) != 0) - 1
            entry, begin = self.entries(places)
            cell = np.repeat(own, np.diff(begin, append=len(entry))) * len(self.greatest) + self.term[entry]
            order = np.argsort(cell, kind="stable")
            cell = cell[order]
            start = np.flatnonzero(np.diff(cell, prepend=-1))
            most = np.maximum.reduceat(self.impact[entry][order], start)
            of_block, term = np.divmod(cell[start], len(self.greatest))
            self.lists[number] = (places, np.append(new, len(places)), term, most,
                                  np.searchsorted(of_block, np.arange(len(new))))
        return self.lists[number]

    def search(self, values: np.ndarray, numbers: np.ndarray, best: tuple, k: int) -> tuple:
        """``best`` (scores, doc_ids) amended by this slice, for a query worth ``values[t]`` at its terms ``numbers``."""
        scores, ids = best
        reach = values[numbers] * self.greatest[numbers]
        order = np.argsort(-values[numbers], kind="stable")
        # What a document can score that has none of the terms before.
        rest = np.cumsum(reach[order][::-1])[::-1]
        seen = np.zeros(len(self.doc_ids), bool)
        for i, number in enumerate(numbers[order].tolist()):
            least = scores[-1] if len(scores) == k else 1
            if rest[i] < least:
                break
            if not reach[order[i]]:
                continue
            places, begin, term, most, summary = self.blocks(number)
            bounds = np.add.reduceat(values[term] * most, summary)
            hopeful = np.flatnonzero(bounds >= least)
            hopeful = hopeful[np.argsort(-bounds[hopeful], kind="stable")]
            for at in range(0, len(hopeful), 8):
                least = scores[-1] if len(scores) == k else 1
                open_blocks = [b for b in hopeful[at:at + 8].tolist() if bounds[b] >= least]
                if not open_blocks:
                    break
                found = np.concatenate([places[begin[b]:begin[b + 1]] for b in open_blocks])
                found = found[~seen[found]]
                if not len(found):
                    continue
                seen[found] = True
                entry, first = self.entries(found)
                reached = np.add.reduceat(values[self.term[entry]] * self.impact[entry], first)
                hit = reached >= least
                scores = np.concatenate((scores, reached[hit]))
                ids = np.concatenate((ids, self.doc_ids[found[hit]]))
                top = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[top], ids[top]
        return scores, ids


def _queries(queries: DataFrame) -> DataFrame:
    """item_id and text; an item's different texts count as one, repeated rows once."""
    return queries.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))


def _search_block(documents: DataFrame, items: list[tuple[int | None, bytes]], k: int, slice_rows: int) -> DataFrame:
    """The best documents of every slice for each of ``items``: item (place in the list), doc_id, score."""
    words = [Counter(terms(text)) for _, text in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*words)))}
    counts = written(term_counts(documents, vocabulary), "term-counts")
    size = counts.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    spread = np.zeros(len(vocabulary), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        spread[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * held + 1)))
                        for held in spread.tolist()], np.int64)
    asked = [(np.array([vocabulary[t] for t in own], np.int64), np.array(list(own.values()), np.int64))
             for own in words]
    shared = documents.sparkSession.sparkContext.broadcast((weights, asked, size["docs"], size["terms"]))

    def search(batches):
        weights, asked, docs, all_terms = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        values = np.zeros(len(weights), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                rows = batch.slice(start, slice_rows)
                lists = rows.column(2)
                first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                count = rows.column(3).flatten().to_numpy()
                # The length penalty, in whole numbers of any size.
                penalty = np.array([75 + 25 * n * docs // all_terms for n in rows.column(1).to_pylist()], np.int64)
                impact = 1_000_000_000 * count // (1000 * count + 12 * np.repeat(penalty, np.diff(first)))
                index = BlockIndex(rows.column(0).to_numpy(), first.astype(np.int64),
                                   lists.flatten().to_numpy().astype(np.int64), impact, weights)
                for i, (numbers, repeats) in enumerate(asked):
                    values[numbers] = weights[numbers] * repeats
                    best[i] = index.search(values, numbers, best[i], k)
                    values[numbers] = 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best]), pa.int64()),
             pa.array(np.concatenate([np.empty(0, np.int64), *(ids for _, ids in best)]), pa.int64()),
             pa.array(np.concatenate([np.empty(0, np.int64), *(s for s, _ in best)]), pa.int64())],
            ["item", "doc_id", "score"])

    return counts.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 20, block_bytes: int = 1 << 24,
                  slice_rows: int = 8192) -> DataFrame:
    """item_id, rank, doc_id and score of each query's ``k`` best documents with a score above 0.

    ``queries`` has item_id and text.  Equal scores go by ascending doc_id.
    Documents without an id cannot be named in a result and are left out from
    the start; rows that repeat an id stand for one document each.  A null or
    empty text has no terms: as a document it is not counted, as a query it
    finds nothing.  About ``block_bytes`` of query text are handled at once.
    """
    spark = documents.sparkSession
    items = written(_queries(queries), "search-queries")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    best = None
    for block in range(blocks):
        own = [(row["item_id"], row["text"].encode()) for row in items.where(
            F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(own)], "item long, item_id long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        found = (_search_block(documents, own, k, slice_rows).withColumn("rank", F.row_number().over(order))
                 .where(F.col("rank") <= k).join(names, "item").select("item_id", "rank", "doc_id", "score"))
        best = found if best is None else best.unionByName(found)
    return best
