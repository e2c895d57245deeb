"""Near-duplicate detection by SimHash and a hierarchical index in Gray order.

A document's 64-bit fingerprint is the majority vote, bit by bit, of the hashes
of its word shingles.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form components.

Equal fingerprints are grouped first, so exact copies cost one row however many
there are.  The index over distinct fingerprints is spread over tasks by bit
segments: of ``max_bits + 1`` segments, two near fingerprints agree on at least
one, so each segment gets a copy of the index in which that segment leads.
Inside a bucket, fingerprints are sorted by Gray rank, which puts codes that
share bits side by side.  Runs of neighbours form nodes holding the bits on
which all members agree; nodes form larger nodes.  A search compares nodes from
the top and drops a pair of groups as soon as the bits both agree on differ too
often; a pair of groups that cannot differ too often is linked at once.  The
result is exact: every pair within the distance is connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import map_slices, written
from pitwall.llm.components import connected_components

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEED = 42
#: For each byte value, its bits (highest first) spread over the bytes of one 64-bit word.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0].copy()


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text over XXH64 of its word shingles; 0 without any word.

    Letters A-Z are lower-cased.  Repeated shingles count each time; a text
    with fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest, joined = xxhash.xxh64_intdigest, b" ".join(words)
    if len(words) <= shingle_words:
        return digest(joined, _SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-shingle_words] + 1)).tolist()
    hashes = np.array([digest(joined[s:e], _SEED)
                       for s, e in zip(starts, ends[shingle_words - 1:].tolist())], dtype=">u8")
    lanes = _LANES[hashes.view(np.uint8).reshape(-1, 8)]
    # A byte lane holds counts up to 255, so sums are taken over runs of 255 shingles.
    runs = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    votes = runs.view(np.uint8).reshape(len(runs), 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def with_fingerprint(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document; a null text counts as empty."""
    def hashed(batch):
        prints = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
        values = np.array(prints, dtype=np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return columns.mapInArrow(map_slices(hashed, 500), "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over codes sorted by group and Gray rank; each node keeps the bits its members share."""

    FANOUT = 8

    def __init__(self, groups: np.ndarray, codes: np.ndarray) -> None:
        order = np.lexsort((gray_rank(codes), groups))
        self.order, groups, codes = order, groups[order], codes[order]
        shared = np.full(len(codes), _ALL)
        # A level: first child of each node (and the end), the shared bits' mask and their values.
        self.levels = [(np.arange(len(codes) + 1), shared, codes)]
        while True:
            fresh = np.concatenate(([True], groups[1:] != groups[:-1]))
            first = np.flatnonzero(fresh)
            if len(first) == len(groups):
                break
            place = np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))
            start = np.flatnonzero(place % self.FANOUT == 0)
            _, mask, value = self.levels[-1]
            both, some = np.bitwise_and.reduceat(value, start), np.bitwise_or.reduceat(value, start)
            mask = np.bitwise_and.reduceat(mask, start) & ~(both ^ some)
            self.levels.append((np.append(start, len(groups)), mask, both & mask))
            groups = groups[start]

    def links(self, max_bits: int, room: int = 1 << 20) -> list[tuple[np.ndarray, np.ndarray]]:
        """Pairs of row positions that connect all rows of a group within ``max_bits`` of each other."""
        top = np.arange(len(self.levels[-1][1]))
        todo, found = [(len(self.levels) - 1, top, top)], []
        while todo:
            level, left, right = todo.pop()
            _, mask, value = self.levels[level]
            common = mask[left] & mask[right]
            apart = np.bitwise_count((value[left] ^ value[right]) & common)
            near = apart <= max_bits
            if level == 0:
                near &= left != right
                if near.any():
                    found.append(_spanning(left[near], right[near]))
                continue
            # Bits on which the two groups are not both settled could all differ.
            certain = near & (apart + np.bitwise_count(~common) <= max_bits)
            if certain.any():
                found.append(self._join_all(level, left[certain], right[certain]))
            near &= ~certain
            left, right = left[near], right[near]
            step = max(1, room // self.FANOUT ** 2)
            todo += [(level - 1, *self._children(level, left[i:i + step], right[i:i + step]))
                     for i in range(0, len(left), step)]
        return [(self.order[a], self.order[b]) for a, b in found]

    def _children(self, level, left, right):
        first = self.levels[level][0]
        wide = first[right + 1] - first[right]
        count = (first[left + 1] - first[left]) * wide
        pair = np.repeat(np.arange(len(left)), count)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        a, b = first[left[pair]] + place // wide[pair], first[right[pair]] + place % wide[pair]
        return a[a <= b], b[a <= b]

    def _join_all(self, level, left, right):
        low, high = left, left + 1
        other_low, other_high = right, right + 1
        for depth in range(level, 0, -1):
            first = self.levels[depth][0]
            low, high, other_low, other_high = (first[x] for x in (low, high, other_low, other_high))
        pairs = [(np.full(d - c + b - a, a), np.concatenate((np.arange(a, b), np.arange(c, d))))
                 for a, b, c, d in zip(low, high, other_low, other_high)]
        return _spanning(np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs]))


def _spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections as the given pairs, by at most one pair for each row."""
    rows, flat = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = flat[:len(left)], flat[len(left):]
    root = np.arange(len(rows))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(rows))
    return rows[root[moved]], rows[moved]


def near_links(codes: DataFrame, max_bits: int = 4, bucket_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values within ``max_bits`` bits of each other.

    A bucket with more than ``bucket_rows`` codes is cut into parts, and each
    two parts meet in a task of their own, so no task holds more than two parts.
    """
    edges = np.linspace(0, 64, max_bits + 2).round().astype(int).tolist()
    buckets = [F.shiftrightunsigned("code", low).bitwiseAND(F.lit((1 << high - low) - 1)) + F.lit(i << 32)
               for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    placed = codes.select("code", F.explode(F.array(*buckets)).alias("bucket"))
    crowded = written(placed.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > bucket_rows)
                      .select("bucket", F.ceil(F.col("n") / bucket_rows).cast("int").alias("parts")),
                      "crowded-buckets")
    part = F.pmod(F.hash("code"), F.col("parts"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                           lambda other: F.struct(F.least(part, other), F.greatest(part, other)))
    dealt = (placed.join(crowded, "bucket", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("code", "bucket", F.explode(meetings).alias("meeting"))
             .select("code", F.xxhash64("bucket", "meeting").alias("bucket")))

    def linked(rows):
        codes = np.ascontiguousarray(rows[1])
        for a, b in GrayIndex(rows[0], codes.view(np.uint64)).links(max_bits):
            yield pa.RecordBatch.from_arrays([pa.array(codes[a]), pa.array(codes[b])], ["a", "b"])

    def search(batches, enough=50_000):
        rows = np.empty((2, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate((rows, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]), axis=1)
            # The last bucket may go on in the next batch.
            whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            if whole >= enough:
                yield from linked(rows[:, :whole])
                rows = rows[:, whole:]
        if rows.shape[1]:
            yield from linked(rows)

    return (dealt.select("bucket", "code").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(search, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and its component's smallest doc_id.

    Texts without words have fingerprint 0 and are linked like any other.  A
    row without a doc_id is linked too, but never names a component unless all
    its members lack one (component_id is then null).
    """
    prints = written(with_fingerprint(documents, shingle_words), "fingerprints")
    groups = written(prints.groupBy(F.col("fingerprint").alias("code"))
                     .agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    links = near_links(groups.select("code"), max_bits)
    roots = written(connected_components(links).withColumnRenamed("node", "code"), "fingerprint-roots")
    named = (groups.join(roots, "code").groupBy("root").agg(F.min("first_id").alias("component_id")))
    linked = roots.join(named, "root").select("code", "component_id")
    members = groups.join(linked, "code", "left").select(
        "code", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(members, prints["fingerprint"] == members["code"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one row of each component: that with the smallest doc_id.

    Rows without a doc_id are told apart by their text and come after all
    others.  Of rows that repeat a doc_id, one stays.
    """
    spare = F.lit(1 << 62).bitwiseOR(F.shiftrightunsigned(F.xxhash64("text"), 2))
    key = F.coalesce(F.col("doc_id").cast("long"), spare)
    firsts = (near_duplicates(documents.select(key.alias("doc_id"), "text"), **options)
              .where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct())
    row = documents.select(key.alias("row_id"), F.struct(*documents.columns).alias("row"))
    return (row.join(firsts, row["row_id"] == firsts["kept_id"], "left_semi")
            .dropDuplicates(["row_id"]).select("row.*"))
