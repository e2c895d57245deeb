"""Exponential smoothing as a windowed job: s_k = a*x_k + (1-a)*s_(k-1), s_0 = 0.

The recurrence has no built-in window function.  Unrolled it is
s_k = a * sum_j (1-a)^(k-j) x_j, a sum whose weights overflow a double for
long series if written with absolute exponents.  A series is therefore cut
into chunks of rows:

* inside a chunk the weighted sum is a running sum with chunk-relative
  exponents, which stay well inside a double's range;
* each chunk is summed up by its row count and end value.  Folding these few
  summaries in order gives what every chunk inherits from all rows before it,
  and that carry, decayed by the row's place in its chunk, is added to each row.

This is the recurrence over the whole series, whatever its length.  Rows are
partitioned by series and block, so a long series spreads over many tasks;
only its summaries (one per chunk) come together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import materialize

# Largest ratio between two weights inside one chunk.
_WEIGHT_SPAN = 1e50


def chunk_length(alpha: float) -> int:
    """Rows per chunk, so that the weights inside it span at most ``_WEIGHT_SPAN``."""
    if not 0.0 < alpha < 1.0:
        raise ValueError("alpha must be between 0 and 1")
    return max(1, int(math.log(_WEIGHT_SPAN) / -math.log(1.0 - alpha)))


def time_block(ts: str, seconds: float = 300) -> Column:
    """Number of the time block that a timestamp column falls in."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds * 1_000_000))).cast("long")


def carried_values(chunks: DataFrame, key: Sequence[str], order: Sequence[str], ln_decay: float) -> DataFrame:
    """``key``, ``order`` and ``_carry``: the sum, before scaling by alpha, that each chunk of a series inherits.

    ``chunks`` has the row count ``n`` and the sum ``end`` of every chunk alone, at its last row.
    """
    series = chunks.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(*order, "n", "end"))).alias("chunks"))
    # carries[i] is the sum where chunk i starts.
    carries = F.aggregate(
        "chunks", F.array(F.lit(0.0)),
        lambda seen, chunk: F.concat(seen, F.array(
            chunk["end"] + F.element_at(seen, -1) * F.exp(chunk["n"] * ln_decay))))
    return (series.withColumn("carries", carries)
            .select(*key, F.posexplode("chunks").alias("i", "chunk"), "carries")
            .select(*key, *[F.col("chunk")[c].alias(c) for c in order], F.get("carries", F.col("i")).alias("_carry")))


def exponential_smooth(df: DataFrame, key: Sequence[str], order: str, value: str = "pct",
                       alpha: float = 0.15, out: str = "smoothed",
                       block: Column | None = None) -> DataFrame:
    """Add ``out``: the exponentially smoothed ``value`` per ``key`` in ``order``.

    Seeded with 0, so the first output is ``alpha * value``.  NULL values
    enter as 0.  ``key`` columns hold no NULL, and ``order`` no ties within a
    series.  ``block`` must not fall as ``order`` rises; it splits a series
    over tasks and has no effect on the result.
    """
    x = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    if alpha == 1.0:
        return df.withColumn(out, x)
    c = chunk_length(alpha)
    ln_decay = math.log(1.0 - alpha)
    part = [*key, "_blk"]
    place = F.row_number().over(Window.partitionBy(*part).orderBy(order)) - 1
    running = Window.partitionBy(*part, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Written once: the rows feed both the summaries and the result.
    rows = materialize(
        df.withColumn("_blk", F.lit(0).cast("long") if block is None else block)
        .withColumn("_m", place)
        .withColumn("_chunk", F.floor(F.col("_m") / c))
        .withColumn("_m", F.col("_m") - F.col("_chunk") * c)
        .withColumn("_local", F.exp(F.col("_m") * ln_decay)
                    * F.sum(x * F.exp(-F.col("_m") * ln_decay)).over(running)), "smoothing")

    chunks = rows.groupBy(*part, "_chunk").agg(F.count(F.lit(1)).alias("n"),
                                               F.max_by("_local", "_m").alias("end"))
    carried = carried_values(chunks, key, ["_blk", "_chunk"], ln_decay)
    return (rows.join(carried, [*part, "_chunk"])
            .withColumn(out, F.lit(alpha) * (F.col("_local")
                                             + F.col("_carry") * F.exp((F.col("_m") + 1) * ln_decay)))
            .select(*[c for c in df.columns if c != out], out))
