import math
import random
import re
from collections import Counter

import duckdb

from pitwall.llm.ranked_search import RANKED_SEARCH_SQL, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda c: c.group().lower(), text or "")))


def plain_search(documents, items, k):
    """Every document scored for every item."""
    counts = [(doc_id, counted(text)) for doc_id, text in documents]
    counts = [(doc_id, own, sum(own.values())) for doc_id, own in counts if own]
    spread, total = Counter(t for _, own, _ in counts for t in own), sum(n for *_, n in counts)
    for item_id, text in items:
        found = []
        for doc_id, own, n in counts:
            penalty = 75 + 25 * n * len(counts) // total
            score = sum(times * math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * spread[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 12 * penalty)) for t, times in counted(text).items()
                        if t in own)
            if score > 0:
                found.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1))


def test_equals_scoring_every_document(spark):
    rng = random.Random(2)
    words = [a + b for a in ("ba", "Bé", "ÄO", "x9") for b in ("lo", "ri", "-", "ta", "ß", "\x85n", "nu")]
    documents = []
    for i in range(900):
        own = rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=rng.choice((1, 5, 30, 400)))
        documents.append((i, rng.choice((" ", ", ", "\n")).join(own)))
    documents += [(1000 + i, documents[7][1]) for i in range(300)]
    odd = [(5000, None), (5001, ""), (5002, "?! "), (5003, "word " * 50_000), (5004, "word")]
    items = [(i, " ".join(rng.choices(words, k=rng.choice((1, 3, 12))))) for i in range(40)]
    items += [(50, documents[7][1]), (51, "unheard of"), (52, ""), (53, None), (54, "word word unheard")]
    table = spark.createDataFrame([(*row, 1) for row in documents + odd], "doc_id long, text string, score int")
    asked = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    want = list(plain_search(documents + odd, items, 20))
    # Small slices and query blocks take part in the test.
    for options in ({}, {"slice_rows": 64, "block_bytes": 700}):
        found = ranked_search(table.repartition(3), asked, **options)
        assert sorted(tuple(row) for row in found.collect()) == sorted(want)
    assert ranked_search(table.where("false"), asked).count() == 0
    assert ranked_search(table, asked.where("false")).count() == 0


def test_equals_sql(spark, small_root):
    documents, items = (spark.read.parquet(f"{small_root}/{name}.parquet") for name in ("documents", "benchmark"))
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.execute(f"create view {name} as from '{small_root}/{name}.parquet'")
        want = db.execute(RANKED_SEARCH_SQL).fetchall()
    assert sorted(tuple(row) for row in ranked_search(documents, items).collect()) == sorted(want)
