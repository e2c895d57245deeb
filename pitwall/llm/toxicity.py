"""Toxicity scores from the nearest labelled examples.

Labelled documents become TF-IDF vectors over all their terms: words, and the
beginnings of words, which catch inflected forms.  Document frequencies are counted over all
documents, and a term weighs more the better it tells the two labels apart.
A document's nearest examples by cosine are found exactly, with an inverted
index whose postings are cut into blocks of examples: the largest weight of a
term in a block bounds what any example there can reach, and blocks that cannot
beat the current k-th example are skipped.  The neighbours vote with their
similarity as weight, which gives a score between 0 and 1, and they are the
evidence for it.

The examples are a bounded sample of the labelled rows (``per_label`` of each
label, chosen by a hash of the id) and votes are weighted to undo its balance.
Everything else covers all documents and whole texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import add_from_column, crc_remainder

_MARKS = ".,;:!?\"'()[]{}<>*#_-«»“”‘’…"
_BEGINNING = 5


def terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of the texts (null: empty), repeats included, and before them the text that each belongs to."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    words = pc.utf8_trim(pc.utf8_lower(pc.list_flatten(split)), characters=_MARKS)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    size = pc.utf8_length(words)
    whole, long = pc.greater(size, 0), pc.greater_equal(size, _BEGINNING)
    beginnings = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words.filter(long), 0, _BEGINNING), "*", "")
    place = np.concatenate([text[own.to_numpy(zero_copy_only=False)] for own in (whole, long)])
    return place, pa.concat_arrays([words.filter(whole), beginnings])


def term_counts(texts: pa.Array, known: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, the places in ``known`` of its terms, and how often each occurs; other terms are left out."""
    text, found = terms(texts)
    numbers = pc.fill_null(pc.index_in(found, value_set=known), -1).to_numpy().astype(np.int64)
    size = len(known) + 1
    pairs, counts = np.unique((text * size + numbers)[numbers >= 0], return_counts=True)
    ends = np.searchsorted(pairs, np.arange(1, len(texts)) * size)
    return list(zip(np.split(pairs % size, ends), np.split(counts, ends)))[:len(texts)]


class NearestExamples:
    """Exact top-k search among examples by cosine, and the vote of those found."""

    BLOCK = 64
    COMMON = 0.05

    def __init__(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]], importance: np.ndarray,
                 weights: tuple[float, float] = (1.0, 1.0), neighbours: int = 15) -> None:
        """``examples``: (doc_id, label 0 or 1, term numbers, their counts).

        ``importance`` is what one occurrence of each term weighs, and
        ``weights`` how many labelled rows an example of each label stands for.
        """
        self.importance, self.weights, self.k = importance, weights, neighbours
        toxic, clean = (sum(weights[own] for _, own, *_ in examples if own == label) for label in (1, 0))
        self.prior = (toxic + 0.1) / (toxic + clean + 1)
        vectors = [(numbers, self.vector(numbers, counts), doc_id, label) for doc_id, label, numbers, counts in examples]
        # Examples that share their strongest term lie in the same blocks, which keeps bounds tight.
        vectors.sort(key=lambda v: (v[0][np.argmax(v[1])] if len(v[0]) else -1, v[2]))
        self.doc_ids = np.array([v[2] for v in vectors], dtype=np.int64)
        self.labels = np.array([v[3] for v in vectors], dtype=np.int64)
        self._index(vectors)

    def vector(self, numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The terms' weights, scaled to unit length."""
        weights = (1 + np.log(counts)) * self.importance[numbers]
        return weights / (np.sqrt((weights ** 2).sum()) or 1.0)

    def _index(self, vectors) -> None:
        blocks = max(1, -(-len(vectors) // self.BLOCK))
        self.block_start = np.arange(blocks) * self.BLOCK
        term = np.concatenate([np.empty(0, np.int64), *(v[0] for v in vectors)])
        weight = np.concatenate([np.empty(0), *(v[1] for v in vectors)])
        example = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
        # Terms that many examples hold have a full row of weights in place of postings.
        common = np.bincount(term, minlength=len(self.importance)) > self.COMMON * len(vectors)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((common.sum(), len(vectors)))
        full = common[term]
        self.rows[self.row[term[full]], example[full]] = weight[full]
        term, weight, example = term[~full], weight[~full], example[~full]
        cell = term * blocks + example // self.BLOCK
        order = np.argsort(cell, kind="stable")
        self.example, self.weight = example[order], weight[order]
        # A cell holds the postings of one term in one block.
        cells, first = np.unique(cell[order], return_index=True)
        self.cell_start = np.append(first, len(cell))
        self.cell_block = cells % blocks
        self.cell_most = np.maximum.reduceat(self.weight, first) if len(first) else np.empty(0)
        self.term_start = np.searchsorted(cells, np.arange(len(self.importance) + 1) * blocks)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text's term numbers and weights, the positions and similarities of the nearest examples.

        They come nearest first, ties to the smaller doc_id.
        """
        common = np.zeros((len(texts), len(self.rows)))
        for own, (numbers, weights) in zip(common, texts):
            rows = self.row[numbers]
            own[rows[rows >= 0]] = weights[rows >= 0]
        for reached, (numbers, weights) in zip(common @ self.rows, texts):
            yield self._search(reached, numbers, weights) if len(reached) else (np.empty(0, np.int64), np.empty(0))

    def _search(self, reached: np.ndarray, numbers: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given what the common terms add up to for each."""
        cells, which = _ranges(self.term_start, numbers)
        own, block = weights[which], self.cell_block[cells]
        bounds = np.maximum.reduceat(reached, self.block_start) + np.bincount(
            block, own * self.cell_most[cells], len(self.block_start))
        # The most hopeful blocks raise the similarity that the others have to reach.
        hopeful = np.zeros(len(bounds), dtype=bool)
        hopeful[np.argsort(-bounds, kind="stable")[:2]] = True
        for chosen in (hopeful, ~hopeful):
            picked = np.flatnonzero((chosen & (bounds >= self._least(reached)))[block])
            postings, which = _ranges(self.cell_start, cells[picked])
            reached += np.bincount(self.example[postings], own[picked][which] * self.weight[postings], len(reached))
        hit = np.flatnonzero((reached > 0) & (reached >= self._least(reached)))
        best = hit[np.lexsort((self.doc_ids[hit], -reached[hit].round(12)))[:self.k]]
        return best, reached[best]

    def _least(self, reached: np.ndarray) -> float:
        """What an example must reach to be among the k nearest, less a margin for rounding."""
        return np.partition(reached, -self.k)[-self.k] - 1e-9 if len(reached) > self.k else 0.0

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[int]]]:
        """For each text's term numbers and counts: the neighbours' share of votes for toxic, and their ids."""
        for places, near in self.nearest([(numbers, self.vector(numbers, counts)) for numbers, counts in texts]):
            votes = near * np.take(self.weights, self.labels[places])
            # The share of toxic rows among all labelled ones stands in for one weak vote.
            toxic = (votes * self.labels[places]).sum() + 0.1 * self.prior
            yield float(toxic / (votes.sum() + 0.1)), self.doc_ids[places].tolist()


def _ranges(starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from ``starts[c]`` up to ``starts[c + 1]`` for each chosen c, and which c each belongs to."""
    first = starts[chosen]
    sizes = starts[chosen + 1] - first
    which = np.repeat(np.arange(len(chosen)), sizes)
    return np.arange(len(which)) + (first - np.cumsum(sizes) + sizes)[which], which


def relevance(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, doubt: float = 100.0) -> np.ndarray:
    """From 0 to 1, how surely terms tell the labels apart, by log-likelihood ratio.

    ``toxic`` and ``clean`` count the examples of each label that hold a term.
    A ratio of ``doubt`` gives one half.
    """
    rate = (toxic + clean) / max(1, n_toxic + n_clean)
    gain = np.zeros(len(toxic))
    for n, expected in ((toxic, n_toxic * rate), (clean, n_clean * rate),
                        (n_toxic - toxic, n_toxic * (1 - rate)), (n_clean - clean, n_clean * (1 - rate))):
        some = (n > 0) & (expected > 0)
        gain[some] += 2 * n[some] * np.log(n[some] / expected[some])
    gain = np.maximum(gain, 0.0)
    return gain / (gain + doubt)


def document_frequencies(documents: DataFrame, terms: pa.Array) -> tuple[np.ndarray, int]:
    """How many of all documents hold each of ``terms``, and the number of documents.

    Each task adds up its own documents, so no term of a text is shuffled.
    """
    known = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        held = np.zeros(len(known.value) + 1, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                for found, _ in term_counts(batch.column(0).slice(start, 500), known.value):
                    held[found] += 1
            held[-1] += batch.num_rows
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    sums = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(terms) + 1, dtype=np.int64)
    held[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return held[:-1], int(held[-1])


def _own_terms():
    """For each text, its terms and how often each occurs."""
    def count(texts):
        own = pc.unique(terms(texts)[1])
        found = term_counts(texts, own)
        ends = np.cumsum([0, *(len(numbers) for numbers, _ in found)]).astype(np.int32)
        numbers, counts = (np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*found)) if found else ([], [])
        return [pa.ListArray.from_arrays(ends, own.take(pa.array(numbers, pa.int64()))),
                pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))]
    return count


def fit(documents: DataFrame, labels: DataFrame, per_label: int = 2000,
        **options) -> tuple[pa.Array, NearestExamples]:
    """All terms of the examples, and examples from at most ``per_label`` rows of each label outside the held-out rows."""
    usable = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out())
    totals = {row["toxic"]: row["n"] for row in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64(F.lit(11), "doc_id")
    ids = [row for label in (0, 1) for row in usable.where(F.col("toxic") == label)
           .select("doc_id", "toxic", order.alias("place")).orderBy("place", "doc_id").limit(per_label).collect()]
    chosen = documents.sparkSession.createDataFrame(
        [(row["doc_id"], row["toxic"]) for row in ids], "example_id long, label int").distinct()
    rows = (documents.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("example_id")).select("doc_id", "label", "text"))
    found = (add_from_column(rows, "text", "terms array<string>, counts array<bigint>", _own_terms)
             .select(F.col("doc_id").cast("long"), "label", "terms", "counts").toArrow().combine_chunks())
    coded = pc.dictionary_encode(pc.list_flatten(found["terms"]).combine_chunks())
    term, counts = coded.indices.to_numpy().astype(np.int64), pc.list_flatten(found["counts"]).to_numpy()
    label, sizes = found["label"].to_numpy(), pc.list_value_length(found["terms"]).to_numpy()
    toxic, clean = (np.bincount(term[np.repeat(label == own, sizes)], minlength=len(coded.dictionary)) for own in (1, 0))
    held, total = document_frequencies(documents, coded.dictionary)
    importance = (np.log((1 + total) / (1 + held)) + 1) * relevance(
        toxic, clean, int((label == 1).sum()), int((label == 0).sum()))
    ends = np.cumsum(sizes)[:-1]
    examples = list(zip(found["doc_id"].to_pylist(), label.tolist(), np.split(term, ends), np.split(counts, ends)))
    taken = Counter(row["toxic"] for row in ids)
    weights = tuple(totals.get(own, 0) / max(1, taken[own]) for own in (0, 1))
    return coded.dictionary, NearestExamples(examples if len(label) else [], importance, weights, **options)


def held_out():
    """Whether a row's label is kept back to measure accuracy."""
    return crc_remainder("doc_id", 4) == 2


def with_scores(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``documents`` with ``toxicity``: the score and the ids of the nearest examples as evidence."""
    model = documents.sparkSession.sparkContext.broadcast(fit(documents, labels, **options))

    def task():
        known, examples = model.value

        def score(texts):
            found = list(examples.scores(term_counts(texts, known)))
            return [pa.StructArray.from_arrays(
                [pa.array([s for s, _ in found], pa.float64()),
                 pa.array([near for _, near in found], pa.list_(pa.int64()))], ["score", "evidence"])]
        return score

    return add_from_column(documents, "text", "toxicity struct<score: double, evidence: array<bigint>>", task)


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, **options) -> DataFrame:
    """doc_id, held_out, score, predicted and evidence of every document.

    A null text counts as empty.  Texts that share no term with an example,
    empty ones among them, get the rate of toxic ones among all labelled rows.
    Without any labelled row every score is 0.1.
    """
    scored = with_scores(documents.select(F.col("doc_id").cast("long"), "text"), labels, **options)
    return scored.select("doc_id", held_out().alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= threshold).cast("int").alias("predicted"),
                         "toxicity.evidence")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, **options) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more; each row is judged on its own text."""
    kept = with_scores(documents, labels, **options).where(F.col("toxicity.score") < threshold)
    return kept.select(*documents.columns)
