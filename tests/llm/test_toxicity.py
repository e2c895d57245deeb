import random

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lon", "mar", "tik", "ves")]


def corpus(n, seed=3):
    """Made-up texts; toxic ones hold forms of two made-up insults."""
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(20, 80))
        toxic = int(i % 5 == 0)
        if toxic:
            words[5:5] = [rng.choice(("zurgl", "qworp")) + rng.choice(("", "en", "ish", "a,")) for _ in range(4)]
        yield i, " ".join(words), toxic


def test_search_is_exact():
    rng = np.random.default_rng(5)
    size, importance = 300, rng.random(300) ** 4
    sparse = [np.sort(rng.choice(size, rng.integers(0, 60), replace=False)) for _ in range(400)]
    examples = [(1000 - i, i % 2, numbers, rng.integers(1, 9, len(numbers))) for i, numbers in enumerate(sparse)]
    examples += [(doc_id + 2000, *rest) for doc_id, *rest in examples[:50]]
    model = toxicity.NearestExamples(examples, importance, neighbours=7)
    dense = {doc_id: np.zeros(size) for doc_id, *_ in examples}
    for doc_id, _, numbers, counts in examples:
        dense[doc_id][numbers] = model.vector(numbers, counts)
    for doc_id, _, numbers, counts in examples[:80]:
        near = ((-round(float(row @ dense[doc_id]), 12), other) for other, row in dense.items())
        want = sorted(pair for pair in near if pair[0] < 0)[:7]
        [(places, scores)] = model.nearest([(numbers, model.vector(numbers, counts))])
        assert scores.tolist() == pytest.approx([-s for s, _ in want])
        assert model.doc_ids[places].tolist() == [i for _, i in want]


def test_document_frequencies_cover_all_documents(spark):
    documents = spark.createDataFrame([("Aa aa bb",), ("bb, longer",), (None,), ("longest",)], "text string")
    held, total = toxicity.document_frequencies(documents, pa.array(["aa", "bb", "longe*", "none"]))
    assert held.tolist() == [1, 2, 2, 0] and total == 4


def test_held_out_accuracy_and_odd_rows(spark):
    rows = list(corpus(1200))
    documents = spark.createDataFrame(
        [(i, text, 1, None) for i, text, _ in rows] + [(5000, None, 1, None), (5001, "", 1, None), (None, "x", 1, "")],
        "doc_id long, text string, score int, toxicity string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (7, None), (9999, 1)],
                                   "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(documents, labels).collect()}
    assert len(found) == len(rows) + 3 and all(0 <= r["score"] <= 1 for r in found.values())
    assert found[5000]["predicted"] == found[5001]["predicted"] == 0
    tested = [(t, found[i]["predicted"]) for i, _, t in rows if found[i]["held_out"]]
    assert len(tested) > 200 and sum(a == b for a, b in tested) / len(tested) > 0.98
    kept = toxicity.drop_toxic(documents, labels)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if not r["predicted"]}
    assert toxicity.score_toxicity(documents, labels.where("false")).where("predicted = 0").count() == len(found)
    assert toxicity.score_toxicity(documents.where("false"), labels).count() == 0
