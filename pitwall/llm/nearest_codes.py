"""Exact top-k search among binary codes by incremental multi-index hashing.

The search widens segment by segment: first rows that share a segment with the
query, then rows one bit away in a segment, and so on.  After each step, every
row up to a known distance has been seen; once the k-th best verified distance
is not above it, no unseen row can be better, and the search ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.segment_index import SegmentIndex, best_ids, search_blocks


def sign_codes(embeddings: DataFrame) -> DataFrame:
    """(vec_id, code): a 64-bit code of the signs of a vector's first 64 components.

    Rows without an id or a vector are left out; a null component counts as
    not positive.
    """
    bits = F.transform(F.slice("embedding", 1, 64), lambda x: F.coalesce(x > 0, F.lit(False)).cast("long"))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))
    return embeddings.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long"), code.alias("code"))


def closest(index: SegmentIndex, ids: np.ndarray, own: int, code: np.ndarray, k: int):
    """The ``k`` rows with the smallest (distance, id), other than ``own``, and their distances."""
    segments = len(code)
    seen = ids == own
    rows, apart = np.empty(0, np.int64), np.empty(0, np.int64)
    for step in range(9 * segments):
        distance, segment = divmod(step, segments)
        fresh = index.probe(segment, int(code[segment]), distance)
        fresh = fresh[~seen[fresh]]
        seen[fresh] = True
        if len(fresh):
            rows = np.concatenate((rows, fresh))
            apart = np.concatenate((apart, index.distances(fresh, code)))
            best = best_ids(ids[rows], np.lexsort((ids[rows], apart)), k)
            # Rows beyond the k-th stay out for good: later ones can only push them further down.
            rows, apart = rows[best], apart[best]
        # An unseen row differs by over `distance` bits in the segments done and at least that in the rest.
        if len(rows) == k and apart[-1] <= step:
            break
    return rows, apart


def nearest_codes(codes: DataFrame, is_query, k: int = 20, **blocks) -> DataFrame:
    """query_id, rank, vec_id and distance of the ``k`` rows with the nearest codes for every query row.

    Exact: ties go to the smaller id, a query never finds its own id, and with
    fewer other rows than ``k`` all are returned.
    """
    def search(asked, stored):
        found = {"query_id": [], "vec_id": [], "distance": []}
        if len(asked["vec_id"]) and len(stored["vec_id"]):
            split = lambda side: np.ascontiguousarray(side["code"]).view(np.uint8).reshape(-1, 8)
            index, ids = SegmentIndex(split(stored)), stored["vec_id"]
            for own, code in zip(asked["vec_id"].tolist(), split(asked)):
                rows, apart = closest(index, ids, own, code, k)
                found["query_id"].append(np.full(len(rows), own))
                found["vec_id"].append(ids[rows])
                found["distance"].append(apart)
        return {name: pa.array(np.concatenate(parts) if parts else [], pa.int64())
                for name, parts in found.items()}

    return search_blocks(codes, is_query, search, "query_id long, vec_id long, distance long", k,
                         "distance", True, **blocks).select("query_id", "rank", "vec_id", "distance")
