import pytest

from pitwall.llm import mixing

SCHEMA = "doc_id long, text string, source string, rate int"


def filled(sizes, weights, budget=1.5, cap=2.0):
    """Hand out the excess of capped sources by weight, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, sum(sizes.values()) * budget, set(order)
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > cap * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [{"a": 1000, "b": 10, "c": 500, None: 70, "é": 300, "": 0},
                                   {"a": 5}, {"x": 0}, {None: 3, "b": 900}])
def test_targets_match_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r for r in mixing.source_targets(rows).collect()}
    for source, target in filled(sizes, mixing.WEIGHTS).items():
        assert got[source]["target"] == pytest.approx(target)
        assert got[source]["rate"] <= 2


def test_mix_takes_near_target_and_reruns_agree(spark):
    rows = [(i, "one two\tthree" * (1 + i % 5), "s%d" % (i % 3 and i % 7), 1) for i in range(3000)]
    rows += [(None, None, None, None), (None, "lone", None, 2), (5, "", "s1", 3), (7, "a b", "s1", 1)]
    documents = spark.createDataFrame(rows, SCHEMA)
    report = mixing.mixing_report(documents).collect()
    assert len(report) == len(rows)
    taken, target = {}, {}
    sources = {r[0]: r[2] for r in rows}
    for r in report:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[sources[r["doc_id"]]] = taken.get(sources[r["doc_id"]], 0) + r["taken"]
        target[sources[r["doc_id"]]] = r["target"]
    for source in {s for s in target if s}:
        assert taken[source] == pytest.approx(target[source], rel=0.15)
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(r["taken"] for r in report)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(documents).collect()))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.mixing_report(empty).count() == 0
