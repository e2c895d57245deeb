import hashlib
import random

from pitwall.llm.runs import find_runs, periodic_runs, run_report, without_repeats


def plain_runs(words, least):
    """Every maximal stretch with its smallest period, from comparing all pairs of places."""
    found, n = [], len(words)
    for period in range(1, n):
        i = period
        while i < n:
            start = i - period
            while i < n and words[i] == words[i - period]:
                i += 1
            length = i - start
            if length >= max(least, 3 * period) and not any(
                    words[start + q:start + length] == words[start:start + length - q] for q in range(1, period)):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_equals_plain_search():
    rng = random.Random(5)
    for trial in range(600):
        least = rng.choice((3, 6, 24))
        words = [rng.choice((b"a", b"b", b"c", b"d")[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 4)):
            block = [rng.choice((b"a", b"b", b"e")) for _ in range(rng.randint(1, 12))]
            words += (block * 12)[:rng.randint(1, 60)] + [rng.choice((b"a", b"x"))]
        assert find_runs(words, least) == plain_runs(words, least), (least, words)


def test_only_the_first_period_stays():
    words = b"x a b a b a b a y".split()
    runs = find_runs(words, 6)
    assert runs == [(1, 7, 2)]
    assert without_repeats(words, runs) == b"x a b y".split()


def test_report_and_odd_rows(spark):
    tune = " ".join(["la", "li", "lu"] * 9)
    long = "\n".join(["one  more\tline"] * 60_000)
    rows = [(1, f"{tune} end"), (2, None), (3, ""), (4, "è b " * 30), (4, "è b " * 30), (None, "a"),
            (5, long), (6, "q " * 30 + tune)]
    documents = spark.createDataFrame([(*row, 7, "clash") for row in rows],
                                      "doc_id long, text string, runs int, collapsed string")
    found = {row["doc_id"]: row for row in run_report(documents).collect()}
    assert run_report(documents).count() == len(rows)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[1]) == (1, 1, 0, 27, 3, 9000, digest("0,27,3\n"), digest("la li lu end"))
    for doc_id in (2, 3):
        assert tuple(found[doc_id]) == (doc_id, 0, None, None, None, None, digest(""), digest(""))
    assert tuple(found[4])[1:6] == (1, 0, 30, 1, 30000) and found[4]["collapsed_sha256"] == digest("è b")
    assert found[5]["length"] == 180_000 and found[5]["collapsed_sha256"] == digest("one more line")
    assert found[6]["n_runs"] == 2 and found[6]["length"] == 30
    assert found[None]["collapsed_sha256"] == digest("a")
    assert periodic_runs(documents.where("false")).count() == 0
