"""Records of large CSV files, found in parallel where fields may hold line breaks.

Spark reads the files as lines, in blocks that are dealt to many tasks.  A
line begins a record if an even number of double quotes stands before it in its
file.  A block does not know the quotes before it, so its lines are numbered
for both cases at once; the blocks' totals, one row each, then settle which case
holds and where the block's records are in the file.  Records that span lines are
put together by a shuffle of those lines alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.config import materialize

_LINES = ("path string, block long, line long, text string, inside boolean, odd boolean, "
          "record_if_out long, record_if_in long")


class _Block:
    """Running counts of one block: lines, whether a quote is open, and records begun in either case."""

    def __init__(self) -> None:
        self.lines, self.open, self.begun = 0, 0, [0, 0]

    def number(self, texts: pa.Array) -> list[np.ndarray]:
        """line, inside, odd, record_if_out and record_if_in of further lines.

        ``inside`` holds for a block that begins outside quotes.  Empty lines
        between records begin none.
        """
        odd = pc.count_substring(texts, '"').to_numpy() & 1
        after = (self.open + np.cumsum(odd)) & 1
        before = after ^ odd
        filled = ~pc.is_in(texts, value_set=pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
        begun = [start + np.cumsum(filled & (before == case)) for case, start in enumerate(self.begun)]
        lines = self.lines + np.arange(len(odd))
        self.lines, self.open, self.begun = self.lines + len(odd), after[-1], [own[-1] for own in begun]
        return [lines, before.astype(bool), odd.astype(bool), *begun]


def _numbered(batches):
    at, block = None, None
    for batch in batches:
        paths, starts = batch.column(0), batch.column(1)
        if not batch.num_rows:
            continue
        new = np.flatnonzero(pc.or_(pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(starts[1:], starts[:-1]))
                             .to_numpy(zero_copy_only=False)) + 1
        for first, end in zip([0, *new.tolist()], [*new.tolist(), batch.num_rows]):
            own = batch.slice(first, end - first)
            if at != (key := (own.column(0)[0].as_py(), own.column(1)[0].as_py())):
                at, block = key, _Block()
            line, inside, odd, if_out, if_in = block.number(own.column(2))
            yield pa.RecordBatch.from_arrays(
                [own.column(0), own.column(1), pa.array(line), own.column(2), pa.array(inside), pa.array(odd),
                 pa.array(if_out, pa.int64()), pa.array(if_in, pa.int64())],
                ["path", "block", "line", "text", "inside", "odd", "record_if_out", "record_if_in"])


def csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """path, record (from 1 in its file, the header among them) and text of every record of ``paths``.

    Lines end with ``\\n``, or with ``\\r\\n`` between records; a line break inside
    a quoted field stays as it is.  Empty lines between records are no records.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
    lines = materialize(lines.mapInArrow(_numbered, _LINES), "csv-lines")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(
        F.count_if("odd").alias("quotes"), F.max("record_if_out").alias("if_out"), F.max("record_if_in").alias("if_in"))
    blocks = blocks.withColumn("begins_in", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    begun = F.when(F.col("begins_in"), F.col("if_in")).otherwise(F.col("if_out"))
    blocks = materialize(blocks.select("path", "block", "begins_in", F.coalesce(F.sum(begun).over(earlier), F.lit(0))
                                       .alias("records_before")), "csv-blocks")
    record = F.when(F.col("begins_in"), F.col("record_if_in")).otherwise(F.col("record_if_out"))
    placed = lines.join(blocks, ["path", "block"]).select(
        "path", (F.col("records_before") + record).alias("record"), "block", "line", "text", "odd",
        (F.col("inside") != F.col("begins_in")).alias("inside"))
    whole = placed.where("not inside and not odd and text not in ('', '\r')").select("path", "record", "text")
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "text")))["text"]
    joined = placed.where("inside or odd").groupBy("path", "record").agg(F.array_join(parts, "\n").alias("text"))
    return whole.unionByName(joined).withColumn("text", F.regexp_replace("text", "\r\\z", ""))
