"""Contiguous shards of near-equal bytes from global prefix sums.

Documents are laid out in a fixed shuffled order, by a hash of id and text. The
hash range is cut into equal slices that partition the work evenly, whatever
ids or texts repeat. The slices' byte totals, summed up, tell each slice where
it starts; a running sum inside the slice gives every document its place on the
global byte line, and equal cuts of that line are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import materialize

OVERHEAD = 16


def shard_by_bytes(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                   carry: list[str] | None = None) -> DataFrame:
    """(row, size, text_crc32, shard, slot) for every row of ``docs``.

    ``row`` holds the columns named in ``carry`` (all if None). The size is the
    text's UTF-8 bytes plus a fixed overhead per record; a null text has no
    bytes and the checksum of the empty text. Shards differ by at most about
    one document's size and are empty only when there are fewer documents
    than shards. ``slot`` counts the documents of a shard from 0. Rows equal in
    id and text may swap places, which changes nothing else.
    """
    slices = max(64, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*(carry or docs.columns)).alias("row"), F.xxhash64(doc_id, text).alias("spot"),
                       (F.octet_length(body) + OVERHEAD).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"))
    # The top 31 bits of the hash, scaled to the number of slices: rises with "spot".
    high = F.shiftright("spot", 33) + F.lit(1 << 30)
    rows = rows.withColumn("slice", F.shiftright(high * F.lit(slices), 31).cast("int"))

    sums = rows.groupBy("slice").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("slice", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                         F.sum("bytes").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("slice").orderBy("spot", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = materialize(
        rows.join(F.broadcast(starts), "slice")  # one row per slice
        .select("row", "size", "text_crc32",
                F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"),
                (F.col("rows_before") + F.count("*").over(inside) - 1).alias("place")), "sharded")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        "row", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
