import random

import numpy as np
import pytest
import xxhash

from pitwall.llm import simhash
from pitwall.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(codes, max_bits):
    root = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if bin(codes[i] ^ codes[j]).count("1") <= max_bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b c d", "A b c\td  É e",
                                  "x y " * 700, " ".join(map(str, range(1000)))])
def test_fingerprint(text):
    assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_spark_hash_agrees(spark):
    assert (spark.sql("select xxhash64('a b c d')").first()[0] % 2 ** 64
            == simhash.fingerprint(b"a b c d"))


def near_codes(rng, count=400):
    """Random codes, chains that drift by a few bits, and a tight cluster."""
    codes = [rng.getrandbits(64) for _ in range(count)]
    for _ in range(count):
        code = rng.choice(codes)
        for bit in rng.sample(range(64), rng.choice((1, 3, 4, 5, 6))):
            code ^= 1 << bit
        codes.append(code)
    return sorted({*codes, *(codes[0] ^ i for i in range(64)), 0, 2 ** 64 - 1})


def test_links_connect_what_brute_force_connects(spark):
    codes = near_codes(random.Random(5))
    signed = np.array(codes, dtype=np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(c,) for c in signed], "code long")
    want = plain_roots(codes, 4)
    for bucket_rows in (20_000, 7):
        links = simhash.near_links(table, 4, bucket_rows)
        roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
        got = [roots.get(c, c) for c in signed]
        assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_documents(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(4, base, 1), (2, base, 1), (9, base + " end", 2), (7, "other text altogether here now", 1),
            (3, None, 1), (5, " ", 1), (None, base, 1), (7, "other text altogether here now", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicates(documents).collect()
    assert len(got) == len(rows)
    components = {r["doc_id"]: r["component_id"] for r in got}
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in got}
    assert all(len(r["fingerprint"]) == 16 for r in got)
    assert prints == {r[0]: plain_fingerprint(r[1]) for r in rows}
    near = bin(prints[2] ^ prints[9]).count("1") <= 4
    assert components == {4: 2, 2: 2, 9: 2 if near else 9, 7: 7, 3: 3, 5: 3, None: 2}
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(components.values()))
    empty = documents.where("false")
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0
