import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from pitwall.llm import recurrent_lm as lm


def test_slopes_match_differences():
    """One window's update moves every weight against its numerically estimated slope."""
    part = np.random.default_rng(0).integers(0, 5, (3, 5))
    network = lm.Network(5, units=4)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}

    def loss(net):
        state, total = np.zeros((3, 4)), 0.0
        for t in range(4):
            state = net.step(state, part[:, t])[0]
            total -= net.log_shares(state, part[:, t + 1]).mean() / 4
        return total

    slopes = {}
    for name, weight in network.weights.items():
        slopes[name] = np.zeros_like(weight)
        for place in np.ndindex(weight.shape):
            weight[place] += 1e-5
            up = loss(network)
            weight[place] -= 2e-5
            slopes[name][place] = (up - loss(network)) / 2e-5
            weight[place] += 1e-5
    network.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    network._window(np.zeros((3, 4)), part, rate=0.0)
    for name, slope in slopes.items():
        assert network.moments[name][0] * 10 == pytest.approx(slope, abs=1e-6)


def made_up(n):
    """Made-up texts in two made-up languages."""
    rng = random.Random(4)
    tongues = [[a + b + e for a in "bdgk" for b in "aeio" for e in ends] for ends in (("en", "ung"), ("on", "ia"))]
    for i in range(n):
        yield i, " ".join(rng.choices(tongues[i % 2], weights=range(1, 33), k=rng.randint(1, 120))).title()


def test_scores(spark):
    rows = [*made_up(900), (2000, None), (2001, " \t"), (2002, "unheard words" * 3), (None, "Gaon gaon")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    out = lambda i: zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2
    seen = Counter(w for i, t in rows if not out(i) for w in [*(t or "").lower().split(), lm.END])
    total, distinct = sum(seen.values()), len(seen)
    for table_size in (100_000, 5):
        found = {r["doc_id"]: r for r in lm.score_documents(documents, table_size=table_size).collect()}
        assert len(found) == len(rows)
        for i, text in rows:
            tokens, r = [*(text or "").lower().split(), lm.END], found[i]
            want = sum(log10((seen[w] + 1) / (total + distinct + 1)) for w in tokens)
            assert r["base_score"] == pytest.approx(want)
            assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
                out(i), len(tokens), sum(seen[w] > 0 for w in tokens), total)
            assert r["score"] < 0
        if table_size > 5:
            tested = [r for r in found.values() if r["held_out"]]
            assert sum(r["score"] for r in tested) > 0.93 * sum(r["base_score"] for r in tested)
    assert lm.score_documents(documents.where("false")).count() == 0


def test_frequent_words_are_bounded(spark):
    counts = spark.createDataFrame([("a", 50), ("b", 30), ("d", 10), ("c", 10)], "word string, c long")
    assert lm.frequent_words(counts, 100, 4) == [("a", 50), ("b", 30)]
    assert lm.frequent_words(counts, 100, 10) == [("a", 50), ("b", 30), ("c", 10), ("d", 10)]
    assert lm.frequent_words(counts.where("false"), 0, 10) == []


def test_network_learns_from_every_document(spark):
    """However many documents there are, each one's words reach the weights, across all tasks."""
    rows = [*made_up(2500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    tokens = sum(len(lm.words(text)) for _, text in rows)
    classes = lm.Classes(Counter(w for _, text in rows for w in lm.words(text)).most_common())
    network = lm.Network(classes.size)
    before = {k: v.copy() for k, v in network.weights.items()}
    assert lm.train_on_all(network, documents, classes, tokens, stretch=20_000) == tokens
    assert all((network.weights[k] != v).any() for k, v in before.items())
    sequence = [np.array([classes(w) for w in lm.words(text)]) for _, text in rows[:200]]
    untrained = lm.Network(classes.size)
    assert network.score(sequence).sum() > 0.9 * untrained.score(sequence).sum()


def test_shares_of_large_weights():
    """Shares add up to one however far the weights carry the levels."""
    network = lm.Network(5, units=4)
    for factor in (1, 1000):
        network.weights["output"] = network.weights["output"] * np.float32(factor)
        states = np.random.default_rng(1).uniform(-1, 1, (3, 4)).astype(np.float32)
        shares = sum(np.exp(network.log_shares(states, np.full(3, c))) for c in range(5))
        assert shares == pytest.approx(np.ones(3), abs=1e-4)
