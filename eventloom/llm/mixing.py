"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the whole corpus by its weight, never more than a
set multiple of what it has. All documents of a source expect the same number
of copies; summed along the source's documents, sorted by size, and shifted by
one random offset, that expectation crosses integer boundaries, and a document
is taken once for each boundary it crosses. Sorting by size spreads the
crossings over short and long documents, so the words taken come close to
the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Random offsets drawn for a source; the one that comes closest to the target is added.
DRAWS = 16
ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in this many bits


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from one (source, source_size) row per source.

    Sources by code point, null last, take the weights in turn and share the
    total. A target stops at ``most`` times its source's size, and what it
    leaves is shared again by weight among the others. Each step of the loop
    is one aggregate; it ends when no further source reaches its limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    shares = materialize(sizes.select("source", "source_size", weight.alias("weight")), "source_shares")
    limit = F.col("source_size") * F.lit(float(most))
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level, limited = 0.0, -1
    while True:
        over = limit <= F.col("weight") * F.lit(level)
        now = shares.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        if now[0] == limited or not now[2]:
            break
        limited, level = now[0], (total - (now[1] or 0.0)) / now[2]
    return shares.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(rows: DataFrame, source: str = "source", size: str = "size", order: Sequence[str] = ("doc_id",),
                weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """(row, size, source_size, target, copies): ``row`` holds all columns of ``rows``.

    ``size`` names a column of word counts, ``order`` the columns that settle
    the order of equal sizes, so that reruns agree. Rows equal in all of them
    are interchangeable. A document of no words can be taken but adds none.
    The rows are written once, range-partitioned by source and size: a large
    source spreads over many partitions, and a row's place in its source
    follows from the counts per partition.
    """
    keys = rows.select(F.col(source).alias("source"), F.col(size).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), *order).alias("shuffled"), F.struct("*").alias("row"))
    by = [F.col("source").asc_nulls_last(), F.col("size").asc(), F.col("shuffled").asc()]
    at = F.monotonically_increasing_id()
    sorted_rows = materialize(
        keys.repartitionByRange(*by).sortWithinPartitions(*by)
        .select("source", "size", "row", F.shiftright(at, ROW_BITS).alias("part"),
                at.bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("place")), "mixing_order")
    parts = materialize(sorted_rows.groupBy("source", "part").agg(
        F.count("*").alias("n"), F.min("place").alias("first"), F.sum("size").alias("words")), "mixing_parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n") - F.col("first")
    starts = parts.select("source", "part", before.alias("before")).alias("s").join(
        targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "t.source_size", "t.target")
    starts = materialize(starts, "mixing_starts")
    placed = sorted_rows.alias("r").join(starts.alias("s"), F.expr("r.part = s.part AND r.source <=> s.source"))

    def copies(offset: Column) -> Column:
        expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        rank = F.col("before") + F.col("place")
        return F.least(F.floor((rank + 1) * expected + offset) - F.floor(rank * expected + offset), F.lit(most))

    drawn = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "r.source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
             for k in range(DRAWS)]
    missed = [F.struct(F.abs(F.sum(F.col("size") * copies(o)) - F.first("target")).alias("by"), F.first(o).alias("offset"))
              for o in drawn]
    offsets = placed.groupBy("r.source").agg(F.array_min(F.array(*missed))["offset"].alias("offset"))
    starts = materialize(starts.alias("s").join(offsets.alias("o"), F.expr("s.source <=> o.source")).select(
        "s.*", "o.offset"), "mixing_offsets")
    return sorted_rows.alias("r").join(starts.alias("s"), F.expr("r.part = s.part AND r.source <=> s.source")).select(
        "row", "size", "source_size", "target", copies(F.col("offset")).cast("long").alias("copies"))
