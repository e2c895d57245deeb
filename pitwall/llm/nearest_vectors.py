"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates say as much as
possible about them (the rotation alternates with the codes until both fit),
and several such rotations, from different starts, give one long code.  The
search finds every code within a Hamming radius of the query's and ranks those
rows by their exact inner products.  Rotations and radius are fitted on a
bounded sample; every row is indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.segment_index import SegmentIndex, best_ids, search_blocks


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) of rows with an id and a finite vector other than zero.

    Of vectors of different lengths, those of the most frequent length stay.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (size["size"] if size else 0))


class Coder:
    """Rotations and search radius fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray, k: int, rotations: int = 4, recall: float = 0.985) -> None:
        random = np.random.default_rng(5)
        size = sample.shape[1]
        self.rotations = []
        for _ in range(rotations):
            turn = np.linalg.qr(random.normal(size=(size, size)))[0]
            for _ in range(15):
                left, _, right = np.linalg.svd(np.sign(sample @ turn).T @ sample)
                turn = (left @ right).T
            self.rotations.append(turn)
        codes = self.codes(sample)
        distances = []
        for row in range(min(200, len(sample))):
            near = np.argsort(-(sample @ sample[row]))[:k + 1]
            distances.append(np.bitwise_count(codes[near] ^ codes[row]).sum(axis=1, dtype=np.int64))
        self.radius = int(np.quantile(np.concatenate(distances), recall)) if distances else 0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(np.concatenate([vectors @ turn > 0 for turn in self.rotations], axis=1), axis=1)


def within_radius(index: SegmentIndex, code: np.ndarray, radius: int) -> np.ndarray:
    """Every row whose code differs from ``code`` in at most ``radius`` bits."""
    segments = len(code)
    share, spare = divmod(radius, segments)
    hit = np.zeros(-(-len(index.codes) // 8), dtype=np.uint8)
    # Were the first spare + 1 segments over share bits apart and the others over share - 1,
    # the codes would differ in more than radius bits.
    for segment, value in enumerate(code.tolist()):
        most = min(8, share if segment <= spare else share - 1)
        if most >= 0:
            hit |= index.near(segment, value, most)
    rows = np.flatnonzero(np.unpackbits(hit, count=len(index.codes)))
    return rows[index.distances(rows, code) <= radius]


def nearest_vectors(embeddings: DataFrame, is_query, k: int = 20, sample_size: int = 10_000,
                    **blocks) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows found for every query row.

    Nearness is the inner product in double precision, ties go to the smaller
    id, and a query never finds its own id.  With fewer other rows than ``k``,
    all are returned.  Null, zero and non-finite vectors take no part.
    """
    rows = usable_vectors(embeddings)
    sample = rows.orderBy(F.xxhash64(F.lit(3), "vec_id"), "vec_id").limit(sample_size).collect()
    vectors = np.array([r["embedding"] for r in sample], dtype=np.float64)
    shared = rows.sparkSession.sparkContext.broadcast(Coder(vectors, k) if len(sample) else None)

    def search(asked, stored):
        coder, found = shared.value, {"query_id": [], "vec_id": [], "score": []}
        if len(asked["vec_id"]) and len(stored["vec_id"]):
            vectors, ids = stored["embedding"].astype(np.float64), stored["vec_id"]
            queries = asked["embedding"].astype(np.float64)
            index = SegmentIndex(coder.codes(vectors))
            most_copies = np.unique(ids, return_counts=True)[1].max()
            for own, query, code in zip(asked["vec_id"].tolist(), queries, coder.codes(queries)):
                radius, most = coder.radius, 8 * len(code)
                near = within_radius(index, code, radius)
                while len(near) <= most_copies * k and len(set(ids[near].tolist())) <= k and radius < most:
                    radius = min(most, radius + len(code) // 2)
                    near = within_radius(index, code, radius)
                near = near[ids[near] != own]
                scores = (vectors[near] * query).sum(axis=1)
                best = best_ids(ids[near], np.lexsort((ids[near], -scores)), k)
                found["query_id"].append(np.full(len(best), own))
                found["vec_id"].append(ids[near[best]])
                found["score"].append(scores[best])
        return {name: pa.array(np.concatenate(parts) if parts else [], kind) for (name, parts), kind in
                zip(found.items(), (pa.int64(), pa.int64(), pa.float64()))}

    return search_blocks(rows, is_query, search, "query_id long, vec_id long, score double", k,
                         "score", False, **blocks).select("query_id", "rank", "vec_id", "score")
