"""Mixing sources to target weights by repeating or thinning whole documents.

Every source gets a target number of words: its share, by weight, of a total
budget, but never more than ``max_rate`` times what it has.  What a capped
source leaves over goes to the others by weight.  A source's repetition rate is
its target over its size; each of its documents is emitted ``floor(rate)``
times, plus once more with a probability equal to the fraction.  That draw is a
hash of the document's id and a seed, so reruns and retried tasks agree.

Only built-in column functions are used.  Sizes are summed map-side before the
shuffle, so a source holding a third of all rows costs one partial sum a task,
and the per-source table (one row a source) is written first: its size is then
known when the join back is planned, and the documents are not shuffled unless
there are too many sources to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import WORD, written

WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of words in a text; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   budget: float = 1.5, max_rate: float = 2.0) -> DataFrame:
    """Targets per source from one row per source (``source``, ``source_size``).

    Sources take the weights in turn in code-point order, a null source last.
    Filling all sources evenly by weight until each cap is reached is the same
    as handing out the excess again and again: the water level is found from
    the sources sorted by the level at which each one fills up.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    level = ((F.col("total") * budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.select("source", F.col("source_size").cast("long").alias("source_size"))
            .withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(max_rate)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", level)
            .withColumn("water", F.min(F.when(F.col("level") <= F.col("full_at"),
                                              F.struct("full_at", "level"))).over(everything)["level"])
            .withColumn("target", F.when(F.col("water").isNull() | (F.col("full_at") <= F.col("water")),
                                         F.col("cap")).otherwise(F.col("water") * F.col("weight")))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0).alias("rate")))


def copies(rate: Column, identity: list[Column], seed: int = 17) -> Column:
    """How often a document is emitted: ``floor(rate)`` and a hash-seeded draw for the rest."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11).cast("double")
            / F.lit(float(1 << 53)))
    whole = F.floor(rate)
    return (whole + F.when(draw < rate - whole, 1).otherwise(0)).cast("long")


def document_copies(documents: DataFrame, sized: DataFrame, **options) -> DataFrame:
    """``documents`` with ``mix``: a struct of source_size, target and copies.

    ``sized`` has a row per document with ``source`` and ``size``.  A document
    without an id draws by its source alone or by ``size`` where there is one.
    """
    seed = options.pop("seed", 17)
    targets = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                     **options), "source-targets")
    targets = targets.select(F.struct("*").alias("mix_target"))
    identity = [F.col("doc_id")]
    spare = "text" if "text" in documents.columns else "size"
    identity.append(F.when(F.col("doc_id").isNull(), F.col(spare)))
    joined = documents.join(targets, documents["source"].eqNullSafe(F.col("mix_target.source")))
    return joined.select(*documents.columns, F.struct(
        F.col("mix_target.source_size").alias("source_size"), F.col("mix_target.target").alias("target"),
        copies(F.col("mix_target.rate"), identity, seed).alias("copies")).alias("mix"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: ``documents`` (doc_id, text, source, more), each row 0, 1 or more times.

    Rows of a null source form a source of their own; documents of a source
    without any words are left out; an empty table gives an empty result.
    Options are those of ``source_targets``, and ``seed``.
    """
    sized = documents.select("source", word_count(F.col("text")).alias("size"))
    counted = document_copies(documents, sized, **options)
    repeated = counted.where("mix.copies > 0").withColumn(
        "mix", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix.copies"))))
    return repeated.select(*documents.columns)


def mixing_report(documents: DataFrame, **options) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken (words)."""
    sized = written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                    "document-sizes")
    return document_copies(sized, sized, **options).select(
        "doc_id", "size", "mix.source_size", "mix.target",
        (F.col("size") * F.col("mix.copies")).alias("taken"))
