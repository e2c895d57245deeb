"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored by word classes: the network predicts the next
word's class from all words before it, and a word's share of its class comes
from counts over the whole training corpus.  Frequent words are classes of
their own; others share a class with words of the same ending, which in
running text says much about language and part of speech.

The network (a single layer of gated recurrent units, in numpy) is trained by
truncated backpropagation, its state carried from window to window.  Tasks
train copies of it side by side, each on its own share of the documents, and
the copies' weights are averaged after every round.  Weights and counts alike
cover every training document.  Scoring carries the state through a document
of any length.  Counts of frequent words travel in a
broadcast table of bounded size; the rest are joined by word.
"""

from __future__ import annotations

from collections import Counter
from copy import deepcopy
from functools import lru_cache
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import crc_remainder, map_slices, written

END = "\n"  # no word holds white space
#: Words whose class a task keeps at hand.
CACHED_WORDS = 200_000


def words(text: str | None) -> list[str]:
    """Lower-cased (A-Z only) words between ASCII white space, then one end."""
    raw = (text or "").encode("utf-8", "replace").lower().split()
    return [*b" ".join(raw).decode("utf-8").split(" "), END] if raw else [END]


class Classes:
    """Word classes: the most frequent words alone, others by their last two characters."""

    def __init__(self, counts: list[tuple[str, int]], single: int = 64, endings: int = 62) -> None:
        """``counts``: frequent words, most frequent first."""
        self.of_word = {word: i for i, (word, _) in enumerate([(END, 0), *(x for x in counts if x[0] != END)][:single])}
        mass = Counter()
        for word, n in counts:
            if word not in self.of_word:
                mass[word.rstrip(".,;:!?")[-2:]] += n
        self.of_ending = {ending: i for i, (ending, _) in enumerate(mass.most_common(endings), len(self.of_word))}
        self.size = len(self.of_word) + len(self.of_ending) + 1

    def __call__(self, word: str) -> int:
        found = self.of_word.get(word)
        return found if found is not None else self.of_ending.get(word.rstrip(".,;:!?")[-2:], self.size - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _row_sums(x: np.ndarray) -> np.ndarray:
    return x @ np.ones(x.shape[1], x.dtype)  # several times as fast as sum(axis=1) on short rows


class Network:
    """Gated recurrent units that predict a class from the classes before it."""

    def __init__(self, classes: int, units: int = 24, seed: int = 2) -> None:
        random = np.random.default_rng(seed)
        self.units = units
        shapes = {"inputs": (classes, 3 * units), "gates": (units, 2 * units), "fresh": (units, units),
                  "output": (units, classes), "bias": (classes,)}
        self.weights = {name: (random.normal(size=shape) * 0.15).astype(np.float32) for name, shape in shapes.items()}
        self.steps = 0
        self.moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}

    def step(self, state: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after the classes ``seen``, and what led to it."""
        w, n = self.weights, self.units
        given = w["inputs"][seen]
        gates = _sigmoid(given[:, :2 * n] + state @ w["gates"])
        keep, reset = gates[:, :n], gates[:, n:]
        fresh = np.tanh(given[:, 2 * n:] + (reset * state) @ w["fresh"])
        return fresh + keep * (state - fresh), keep, reset, fresh

    def levels(self, state: np.ndarray) -> np.ndarray:
        """What the softmax takes for each class, in the range of ``exp``."""
        output, bias = self.weights["output"], self.weights["bias"]
        level = state @ output
        level += bias
        # States lie between -1 and 1, so the weights tell how far levels can go.
        if (np.abs(output).sum(axis=0) + np.abs(bias)).max() > 80:
            level -= level.max(axis=1, keepdims=True)
        return level

    def log_shares(self, state: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Natural log-probability of each wanted class."""
        level = self.levels(state)
        found = level[np.arange(len(wanted)), wanted]
        return found - np.log(_row_sums(np.exp(level, out=level)))

    def train(self, stream: np.ndarray, rows: int = 64, window: int = 16, rate: float = 0.01) -> None:
        """Truncated backpropagation over ``rows`` parts of a stream of classes, side by side."""
        rows = max(1, min(rows, len(stream) // (window + 1)))
        length = -(-len(stream) // rows)
        if length < 2:
            return
        # The last part starts early enough to be as long as the others, so that no word is left out.
        starts = np.minimum(np.arange(rows) * length, len(stream) - length)
        parts = stream[starts[:, None] + np.arange(length)]
        state = np.zeros((rows, self.units), np.float32)
        for start in range(0, length - 1, window):
            state = self._window(state, parts[:, start:start + window + 1], rate)

    def _window(self, state, part, rate):
        w, n, trail, slopes = self.weights, self.units, [], {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = part.shape[1] - 1
        for t in range(steps):
            new, *inner = self.step(state, part[:, t])
            trail.append((state, new, *inner))
            state = new
        # The softmax and the sums over weights take all steps of the window at once.
        states, wanted = np.concatenate([new for _, new, *_ in trail]), part[:, 1:].T.ravel()
        share = self.levels(states)
        np.exp(share, out=share)
        share *= 1 / (_row_sums(share) * len(share))[:, None]
        share[np.arange(len(share)), wanted] -= 1 / len(share)
        slopes["output"] += states.T @ share
        slopes["bias"] += share.sum(axis=0)
        errors = (share @ w["output"].T).reshape(steps, *state.shape)
        back, given = np.zeros_like(state), np.empty((steps, len(state), 3 * n), state.dtype)
        for t in range(steps - 1, -1, -1):
            old, new, keep, reset, fresh = trail[t]
            back = back + errors[t]
            to_fresh = back * (1 - keep) * (1 - fresh ** 2)
            through = to_fresh @ w["fresh"].T
            gates = given[t, :, :2 * n]
            gates[:, :n] = back * (old - fresh) * keep * (1 - keep)
            gates[:, n:] = through * old * reset * (1 - reset)
            given[t, :, 2 * n:] = to_fresh
            back = back * keep + through * reset + gates @ w["gates"].T
        olds, resets = (np.concatenate([x[i] for x in trail]) for i in (0, 3))
        given = given.reshape(-1, 3 * n)
        slopes["gates"] += olds.T @ given[:, :2 * n]
        slopes["fresh"] += (resets * olds).T @ given[:, 2 * n:]
        seen = part[:, :-1].T.ravel()
        order = np.argsort(seen, kind="stable")
        found, first = np.unique(seen[order], return_index=True)
        slopes["inputs"][found] += np.add.reduceat(given[order], first, axis=0)
        self.steps += 1
        for name, slope in slopes.items():
            mean, square = self.moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            size = rate / (1 + self.steps / 2000)
            w[name] -= size * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-7)
        return state

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole sequence of classes, all from an empty state."""
        lengths = np.array([len(d) for d in documents])
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        flat, ordered = np.concatenate(documents), lengths[order]
        totals, state = np.zeros(len(documents)), np.zeros((len(documents), self.units), np.float32)
        running = np.searchsorted(-ordered, -np.arange(ordered[0]), side="left")
        states, wanted, held = [], [], 0
        for t, going in enumerate(running.tolist()):
            state, seen = state[:going], flat[starts[:going] + t]
            states.append(state)
            wanted.append(seen)
            held += going
            if held >= 4096 or t == len(running) - 1:
                # The softmax takes many steps at once; late ones have few documents left.
                places = np.concatenate([np.arange(len(part)) for part in states])
                shares = self.log_shares(np.concatenate(states), np.concatenate(wanted))
                totals += np.bincount(places, shares, len(totals))
                states, wanted, held = [], [], 0
            state = self.step(state, seen)[0]
        scores = np.empty(len(documents))
        scores[order] = totals
        return scores


def held_out():
    """Whether a document is kept back from training."""
    return crc_remainder("doc_id", 7) == 2


def word_counts(documents: DataFrame, most: int = 400_000) -> DataFrame:
    """(word, c) over all texts; tasks pass on sums, ``most`` words at a time."""
    def counted(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words(text.as_py()))
                if len(seen) > most:
                    yield as_batch(seen)
                    seen = Counter()
        yield as_batch(seen)

    def as_batch(seen):
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                          ["word", "c"])
    return documents.select("text").mapInArrow(counted, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def class_totals(counts: DataFrame, classes: Classes) -> np.ndarray:
    """For each class, the words counted in it plus its distinct words plus one for unknown words."""
    def summed(batch):
        found = np.array([classes(word) for word in batch.column(0).to_pylist()], dtype=np.int64)
        sums = np.bincount(found, weights=batch.column(1).to_numpy() + 1, minlength=classes.size)
        return pa.RecordBatch.from_arrays([pa.array(range(classes.size), pa.int32()),
                                           pa.array(sums.astype(np.int64))], ["class", "n"])
    totals = np.ones(classes.size)
    for row in (counts.select("word", "c").mapInArrow(map_slices(summed, 50_000), "class int, n long")
                .groupBy("class").agg(F.sum("n").alias("n")).collect()):
        totals[row["class"]] += row["n"]
    return totals


def frequent_words(counts: DataFrame, tokens: int, most: int) -> list[tuple[str, int]]:
    """(word, c), most frequent first, of the words that make up at least one in ``most`` of all ``tokens``.

    There cannot be more than ``most`` such words, so a filter finds them without any task passing on candidates.
    """
    found = counts.where(F.col("c") * F.lit(most) >= F.lit(tokens)).select("word", "c").collect()
    return sorted(map(tuple, found), key=lambda x: (-x[1], x[0]))


def train_on_all(network: Network, training: DataFrame, classes: Classes, tokens: int, rounds: int = 2,
                 stretch: int = 1_000_000) -> int:
    """Train ``network`` on every document's text; returns how many words were learnt from.

    Each round takes its own share of the documents, so that all are read once.
    Tasks train copies on ``stretch`` words at a time, and copies count by their
    words when their weights are averaged.  Of a small corpus, every stretch is
    repeated.
    """
    total, repeats = 0, min(8, max(1, 2 * stretch // max(1, tokens)))
    for turn in range(rounds):
        # A copy needs enough words to learn from; the number of tasks grows with the corpus.
        texts = (training.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
                 .coalesce(max(1, tokens // rounds // stretch)))
        shared = training.sparkSession.sparkContext.broadcast((network, classes))

        def learn(batches):
            own, classes = deepcopy(shared.value)
            class_of = lru_cache(CACHED_WORDS)(classes)
            stream, learnt = [0], 0

            def learn_stretch():
                for _ in range(repeats):
                    own.train(np.array(stream), rows=min(256, max(16, len(stream) // 4000)), rate=0.01 / (1 + turn))
                return len(stream) - 1

            for batch in batches:
                for text in batch.column(0):
                    stream.extend(map(class_of, words(text.as_py())))
                    if len(stream) > stretch:
                        learnt, stream = learnt + learn_stretch(), [0]
            learnt += learn_stretch()
            if learnt:
                flat = np.concatenate([[1.0], *(own.weights[name].ravel() for name in sorted(own.weights))])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * learnt)],
                                                 ["place", "total"])

        sums = texts.mapInArrow(learn, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
        found = sums.orderBy("place").toArrow()["total"].to_numpy()
        if not len(found):
            continue
        read, at = found[0], 1
        total += round(read)
        for name in sorted(network.weights):
            old = network.weights[name]
            network.weights[name] = (found[at:at + old.size] / read).reshape(old.shape).astype(np.float32)
            at += old.size
    return total


def score_documents(documents: DataFrame, table_size: int = 400_000) -> DataFrame:
    """Scores of every document's whole text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``base_score`` is the log10 probability by word frequency alone, with one
    place for words that training never met; ``score`` is the model's.  A null
    text counts as empty, whose only token is the end.
    """
    training = documents.where(~held_out())
    counts = written(word_counts(training), "word-counts")
    size = counts.agg(F.count("*").alias("v"), F.coalesce(F.sum("c"), F.lit(0)).alias("n")).first()
    frequent = frequent_words(counts, size["n"], table_size)
    classes = Classes(frequent)
    shares = np.log10(class_totals(counts, classes))
    network = Network(classes.size)
    train_on_all(network, training, classes, size["n"])
    network.moments = {}
    # One look-up gives a frequent word's place in two lists; other words find their last items.
    places = {word: i for i, (word, _) in enumerate(frequent)}
    frequent_classes = np.array([*(classes(word) for word, _ in frequent), 0], np.uint8)
    frequent_logs = np.array([*(log10(c + 1) for _, c in frequent), 0.0])
    shared = documents.sparkSession.sparkContext.broadcast(
        (network, classes, shares, places, frequent_classes, frequent_logs))
    base = log10(size["n"] + size["v"] + 1)

    def scored(batches):
        network, classes, shares, places, frequent_classes, frequent_logs = shared.value
        class_of = lru_cache(CACHED_WORDS)(classes)

        def score(batch):
            sequences, columns = [], [[] for _ in range(5)]
            for text in batch.column(1):
                tokens = words(text.as_py())
                found = np.fromiter(map(places.get, tokens, repeat(-1)), np.int32, len(tokens))
                sequence, others = frequent_classes[found], np.flatnonzero(found < 0)
                rare = [tokens[i] for i in others.tolist()]
                sequence[others] = list(map(class_of, rare))
                sequences.append(sequence)
                times = Counter(rare)
                for column, value in zip(columns, (len(tokens), len(tokens) - len(rare), frequent_logs[found].sum(),
                                                   list(times), list(times.values()))):
                    column.append(value)
            if not sequences:
                return pa.RecordBatch.from_pylist([], schema=result)
            paths = network.score(sequences) / np.log(10) - [shares[s].sum() for s in sequences]
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(
                pa.array(c, f.type) for c, f in zip([*columns, paths], list(result)[2:]))], schema=result)

        result = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                            ("n_frequent", pa.int64()), ("frequent", pa.float64()), ("rare", pa.list_(pa.string())),
                            ("times", pa.list_(pa.int64())), ("path", pa.float64())])
        return map_slices(score, 10_000)(batches)

    first = written(documents.select(F.col("doc_id").cast("long"), "text", held_out()).mapInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent double, "
                "rare array<string>, times array<long>, path double")
        .withColumn("row", F.monotonically_increasing_id()), "document-scores")
    rare = first.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select(
        "row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    looked_up = rare.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("rare_logs"))
    logs = F.col("frequent") + F.coalesce("rare_logs", F.lit(0.0))
    return first.drop("rare", "times").join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(size["n"]).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(base)).alias("base_score"), (logs + F.col("path")).alias("score"))
