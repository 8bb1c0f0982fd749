"""Deal rows out to shards of equal size by a histogram sort.

Rows are ordered by a 63-bit key whose upper half comes from their group and whose lower
half comes from their id, so that a group stays together and yet any number of shards can
share one that is too large.  The shards' boundaries are found by counting: a histogram
gives the exact size below a set of probed keys, and the ranges in which a boundary must
lie are probed again, more finely, until each boundary is close enough to its target.
Only these counts reach the driver.  Then the rows are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import cut_lineage
from tidepool.sources.tables import read_table

N_SHARDS = 40
KEY_BITS = 63
#: Bits of the key that the first histogram and each later one resolve.
FIRST_BITS, MORE_BITS = 12, 8
#: A boundary is done when the size below it is this near its target, as a share of a shard.
TOLERANCE = 0.0005
#: A shard of more rows than this is numbered in several tasks, at most MOST_PARTS.
PART_ROWS, MOST_PARTS = 1_000_000, 16


def order_key(group: F.Column | str, row_id: F.Column | str) -> F.Column:
    """The key: 31 bits of the group's hash above 32 bits of the id's."""
    return (F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 33), 32)
            .bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(0xFFFFFFFF))))


def boundaries(keyed: DataFrame, n_parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """The ``n_parts - 1`` ascending keys at which parts of equal total ``_size`` begin."""
    shift = KEY_BITS - FIRST_BITS
    below = {0: 0}  # by open range (its key shifted by `width`): the size of all rows before it
    width, total, found = KEY_BITS, 0, {}
    while True:
        inside = keyed if width == KEY_BITS else keyed.where(F.shiftright("_key", width).isin(list(below)))
        bins: dict[int, list[tuple[int, int, int]]] = {}
        for b, size, rows in (inside.groupBy(F.shiftright("_key", shift).alias("b"))
                              .agg(F.sum("_size"), F.count("*")).collect()):
            bins.setdefault(b >> (width - shift), []).append((b, size, rows))
        if width == KEY_BITS:
            total = sum(size for _, size, _ in bins.get(0, []))
            open_targets = {i: 0 for i in range(1, n_parts)}  # by boundary: its open range
            if not total:
                return [0] * (n_parts - 1)
        edges = {}
        for prefix, rows in bins.items():
            at, ends = below[prefix], []
            for b, size, n in sorted(rows):
                ends.append((at + size, b, at, n))
                at += size
            edges[prefix] = ends
        below, still = {}, {}
        for i, prefix in open_targets.items():
            target = total * i / n_parts
            ends = edges[prefix]
            after, b, before, n = ends[min(bisect_left(ends, (target,)), len(ends) - 1)]
            near = min(target - before, after - target)
            if near <= tolerance * total / n_parts or n == 1 or not shift:
                found[i] = (b if target - before <= after - target else b + 1) << shift
            else:
                still[i], below[b] = b, before
        if not still:
            return [found[i] for i in range(1, n_parts)]
        open_targets, width, shift = still, shift, max(shift - MORE_BITS, 0)


def shard_by_size(rows: DataFrame, size: str, group: str, row_id: str, n_shards: int = N_SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards`` - 1, near equal in total ``size``) and ``slot`` (gapless from 0).

    Rows of one ``group`` follow each other; a boundary cuts a group where the sizes ask
    for it.  Null sizes count as 0.  With fewer rows than shards some shards stay empty,
    and an empty table gives an empty one.  Rows that repeat an id are neighbours.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = cut_lineage(rows.select(*columns, order_key(group, row_id).alias("_key"),
                                    F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size")))
    per_shard = min(MOST_PARTS, 1 + keyed.count() // (n_shards * PART_ROWS))
    starts = boundaries(keyed.select("_key", "_size"), n_shards * per_shard)

    # The rows of a key range of the first histogram lie between few boundaries.
    shift = KEY_BITS - FIRST_BITS
    by_range = []
    for r in range(1 << FIRST_BITS):
        first, last = bisect_left(starts, (r << shift) + 1), bisect_left(starts, (r + 1) << shift)
        by_range.append((r, first, starts[first:last]))
    ranges = rows.sparkSession.createDataFrame(by_range, "_range int, _first int, _starts array<long>")
    part = F.col("_first") + F.size(F.filter("_starts", lambda s: s <= F.col("_key")))
    parted = keyed.withColumn("_range", F.shiftright("_key", shift).cast("int")) \
        .join(F.broadcast(ranges), "_range").withColumn("_part", part)

    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("_part").agg(F.count("*").alias("n")) \
        .withColumn("shard", F.floor(F.col("_part") / per_shard).cast("int")) \
        .select("_part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_key", row_id)
    return parted.withColumn("_row", F.row_number().over(within)).join(F.broadcast(offsets), "_part") \
        .select(*columns, "shard", (F.col("_offset") + F.col("_row") - 1).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal the documents out to 40 shards of near equal bytes; copies of a text stay together where they can."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    return shard_by_size(documents, "size", "_text", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
