"""Searching binary codes through an index on each of their 8-bit segments.

Two codes that differ in few bits differ in even fewer in some segment, so the
codes near a query are found by looking up, segment by segment, the buckets
near the query's own value.  Codes and queries are dealt into blocks, and each
pair of blocks is searched in a task of its own: a task's memory is bounded by
the block sizes, and no task sees all rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VALUES = np.arange(256, dtype=np.uint8)
#: For each distance, the byte values with that many bits set.
_AT_DISTANCE = [_VALUES[np.bitwise_count(_VALUES) == d] for d in range(9)]


class SegmentIndex:
    """Rows by the value of each byte of their code."""

    def __init__(self, codes: np.ndarray) -> None:
        """``codes``: (rows, segments) bytes."""
        self.codes = codes
        self.bitmaps: dict[tuple[int, int, int], np.ndarray] = {}
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.first = np.stack([np.searchsorted(codes[rows, i], np.arange(257))
                               for i, rows in enumerate(self.order)])

    def probe(self, segment: int, value: int, distance: int) -> np.ndarray:
        """Rows whose segment differs from ``value`` in exactly ``distance`` bits."""
        order, first = self.order[segment], self.first[segment]
        return np.concatenate([order[first[v]:first[v + 1]] for v in (_AT_DISTANCE[distance] ^ value).tolist()])

    def near(self, segment: int, value: int, most: int) -> np.ndarray:
        """Bitmap of the rows whose segment differs from ``value`` in at most ``most`` bits; kept for other queries."""
        key = segment, value, most
        if (known := self.bitmaps.get(key)) is None:
            hit = np.zeros(len(self.codes), dtype=bool)
            for distance in range(most + 1):
                hit[self.probe(segment, value, distance)] = True
            known = self.bitmaps[key] = np.packbits(hit)
        return known

    def distances(self, rows: np.ndarray, code: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64)


def best_ids(ids: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` places in ``order`` with different ids; of an id's places, the first one counts."""
    best = order[:k]
    if len(set(ids[best].tolist())) < len(best):
        best = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return best


def search_blocks(rows: DataFrame, is_query, search: Callable[[dict, dict], dict], schema: str, k: int,
                  measure: str, least_first: bool, row_block: int = 8192, query_block: int = 4096) -> DataFrame:
    """The ``k`` best rows of every query, ranked from 1.

    ``search`` gets the columns of a block of queries and of a block of rows
    as arrays, and returns columns query_id, vec_id and ``measure``, with each
    vec_id at most once for a row that asks.  Copies of a row count as one; an
    id with several vectors is as near as the nearest of them.
    """
    total = rows.count()
    row_parts = max(1, -(-total // row_block))
    query_parts = max(1, -(-rows.where(is_query).count() // query_block))
    deal = F.xxhash64("vec_id")
    pair = lambda row_part, query_part: (row_part * query_parts + query_part).alias("pair")
    columns = [F.col(c) for c in rows.columns]
    stored = rows.distinct().select(F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("q"), *columns).select(
        pair(F.pmod(deal, F.lit(row_parts)), F.col("q")), F.lit(False).alias("asks"), *columns)
    asked = rows.where(is_query).distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(row_parts - 1))).alias("r"), *columns).select(
        pair(F.col("r"), F.pmod(deal, F.lit(query_parts))), F.lit(True).alias("asks"), *columns)

    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        sides = []
        for side in (asks, ~asks):
            part = table.filter(pa.array(side)).combine_chunks()
            sides.append({name: np.stack(part[name].to_numpy()) if pa.types.is_list(part[name].type) and len(part)
                          else part[name].to_numpy() for name in part.column_names})
        return pa.table(search(*sides))

    found = stored.unionByName(asked).groupBy("pair").applyInArrow(run, schema)
    from pyspark.sql import Window
    best, first = (F.min, F.asc) if least_first else (F.max, F.desc)
    order = Window.partitionBy("query_id").orderBy(first(measure), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(best(measure).alias(measure)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))
