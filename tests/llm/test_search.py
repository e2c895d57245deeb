import numpy as np
import pytest

from pitwall.llm import nearest_codes, nearest_vectors

ASKS = "vec_id % 20 = 0"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 64)) * 0.12
    found = centres[rng.integers(0, 8, 1500)] + rng.normal(size=(1500, 64)) * 0.12
    found[100:160] = found[100]  # many equal vectors
    return found.astype(np.float32)


def table(spark, vectors):
    odd = [(None, [1.0] * 64, 1), (3000, None, 1), (3020, [0.0] * 64, 1), (3040, [float("nan")] * 64, 1),
           (3060, [1.0, None], 1), (3080, [1.0, 2.0], 1)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd,
                                 "vec_id long, embedding array<float>, rank int")


def by_query(rows, value):
    found = {}
    for r in rows:
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r[value]))
    return {q: sorted(v) for q, v in found.items()}


def test_nearest_vectors(spark, vectors):
    rows = table(spark, vectors)
    found = by_query(nearest_vectors.nearest_vectors(rows, ASKS, row_block=400, query_block=30).collect(), "score")
    assert found.keys() == set(range(0, 1500, 20))
    exact, hits = vectors.astype(np.float64), 0
    for query, got in found.items():
        scores = exact @ exact[query]
        want = sorted((-round(s, 9), i) for i, s in enumerate(scores) if i != query)[:20]
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert [s for _, _, s in got] == pytest.approx([scores[i] for _, i, _ in got])
        assert [(-round(s, 9), i) for _, i, s in got] == sorted((-round(s, 9), i) for _, i, s in got)
        hits += len({i for _, i in want} & {i for _, i, _ in got})
    assert hits / (20 * len(found)) > 0.9
    few = nearest_vectors.nearest_vectors(rows.where("vec_id < 5"), ASKS).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3, 4]
    assert nearest_vectors.nearest_vectors(rows.where("false"), ASKS).count() == 0


def test_nearest_codes_are_exact(spark, vectors):
    codes = nearest_codes.sign_codes(table(spark, vectors).where("vec_id < 2000"))
    values = {r["vec_id"]: r["code"] % 2 ** 64 for r in codes.collect()}
    assert values[7] == int("".join("1" if x > 0 else "0" for x in vectors[7]), 2)
    found = by_query(nearest_codes.nearest_codes(codes, ASKS, k=10, row_block=400, query_block=30).collect(), "distance")
    for query in range(0, 1500, 20):
        want = sorted(((values[query] ^ c).bit_count(), i) for i, c in values.items() if i != query)[:10]
        assert [(d, i) for _, i, d in found[query]] == want
    assert nearest_codes.nearest_codes(codes.where("false"), ASKS).count() == 0


def test_repeated_rows_take_one_place(spark, vectors):
    """Copies of a row, and other vectors under its id, leave the other places to other neighbours."""
    once = table(spark, vectors[:300]).where("vec_id < 300")
    close = (vectors[0] * 1.01).tolist()
    others = spark.createDataFrame([(1, [x * (1 + i / 100) for x in close], 0) for i in range(30)], once.schema)
    more = once.union(others)
    for _ in range(5):
        more = more.union(once.where("vec_id < 100"))
    best = once.where("vec_id != 1").union(others)
    codes = {}
    for r in nearest_codes.sign_codes(best).collect():
        codes.setdefault(r["vec_id"], set()).add(r["code"] % 2 ** 64)
    found = by_query(nearest_codes.nearest_codes(nearest_codes.sign_codes(best.union(more.where("vec_id != 1"))),
                                                 ASKS, k=10).collect(), "distance")
    for query, got in found.items():
        own, = codes[query]
        want = sorted((min((own ^ c).bit_count() for c in cs), i) for i, cs in codes.items() if i != query)[:10]
        assert [(d, i) for _, i, d in got] == want
    near = by_query(nearest_vectors.nearest_vectors(more, ASKS, k=10).collect(), "score")
    assert all(len({i for _, i, _ in got}) == 10 for got in near.values()) and near[0][0][1] == 1
