"""Even shards that keep linked documents together.

Documents with equal texts are linked.  Labels are shard numbers: in each
round a document moves towards the shard where most of its linked documents
are, as far as that shard's quota has room; documents without links make room
by moving from overfull shards to others.  At last every group is gathered in
the shard where most of it is, with or without room.  Then the shards' borders
are shifted along the order (shard, group) until the shards' row counts differ
by one at most, which cuts at most one group at each border.

Rows are counted and numbered in buckets whose number does not depend on the
data, and a group too large for a bucket is spread over many, so no task
holds all rows of a shard or a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import read_table, store

SHARDS = 24
ROUNDS = 3
#: Numbering buckets per shard, and the part of all rows from which a group has buckets of its own.
BUCKETS = 1024
LARGE_GROUP = 1 / (SHARDS * BUCKETS)


def draw(*columns) -> Column:
    """A number in [0, 1) that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def propagate(rows: DataFrame, shards: int, rounds: int) -> DataFrame:
    """`rows` (row, group, ...) with `shard`: linked rows moved together under equal quotas, then each group to one shard."""
    total = rows.count()
    quota = total / shards
    linked = store(rows.groupBy("group").count().where("count > 1").select("group", (F.col("count") > quota).alias("split")), "linked_groups")
    now = store(rows.join(linked, "group", "left").withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")), "shards")
    for step in range(rounds + 1 if total else 0):
        linked_rows = now.where(F.col("split").isNotNull())
        votes = linked_rows.groupBy("group", "shard").count()
        goal = votes.groupBy("group").agg(F.max_by("shard", F.struct("count", draw("group", "shard"))).alias("goal"))
        load = {r.shard: r["count"] for r in now.groupBy("shard").count().collect()}
        free = {r.shard: r["count"] for r in now.where("split is null").groupBy("shard").count().collect()}
        asked = {r.goal: r["count"] for r in linked_rows.join(goal, "group").where("shard != goal").groupBy("goal").count().collect()}
        # Documents without links can leave, so a shard has room for its quota less what must stay.
        room = {s: max(quota - load.get(s, 0) + free.get(s, 0), 0.0) for s in range(shards)}
        accept = per_shard({s: min(1.0, room[s] / asked[s]) if s in asked else 0.0 for s in range(shards)}, F.col("goal"))
        # A whole group is accepted or not, unless no shard could hold it.
        luck = F.when(F.col("split"), draw("row", F.lit(step))).otherwise(draw("group", F.lit(step)))
        moves = F.lit(True) if step == rounds else luck < accept
        moved = now.join(goal, "group", "left").withColumn("shard", F.when(F.col("goal").isNotNull() & moves, F.col("goal")).otherwise(F.col("shard"))).drop("goal")
        now = store(level(store(moved, "shards"), shards, quota, step), "shards")
    return now.drop("split")


def per_shard(values: dict[int, float], shard: Column) -> Column:
    return F.element_at(F.array(*(F.lit(values[s]) for s in sorted(values))), shard + 1)


def level(rows: DataFrame, shards: int, quota: float, step: int) -> DataFrame:
    """Move rows without links from overfull shards to those with room, each by its share of the room."""
    load = {r.shard: (r["count"], r.free) for r in rows.groupBy("shard").agg(F.count("*").alias("count"), F.count_if(F.col("split").isNull()).alias("free")).collect()}
    count = lambda s: load.get(s, (0, 0))
    leave = {s: min(1.0, max(count(s)[0] - quota, 0.0) / count(s)[1]) if count(s)[1] else 0.0 for s in range(shards)}
    room = [max(quota - count(s)[0], 0.0) for s in range(shards)]
    if not sum(room):
        return rows
    edges = [sum(room[: s + 1]) / sum(room) for s in range(shards - 1)]
    to = sum(((draw("row", F.lit(step), F.lit("to")) >= e).cast("int") for e in edges), F.lit(0))
    goes = F.col("split").isNull() & (draw("row", F.lit(step), F.lit("goes")) < per_shard(leave, F.col("shard")))
    return rows.withColumn("shard", F.when(goes, to).otherwise(F.col("shard")))


def even_cut(rows: DataFrame, shards: int) -> DataFrame:
    """Number all rows in the order (shard, group) and cut the order into equal shards, with slots from 0."""
    total = rows.count()
    most = max(total * LARGE_GROUP, 100.0)
    large = rows.groupBy("group").count().where(F.col("count") > most).select("group", F.lit(True).alias("large"), F.ceil(F.col("count") / most).alias("parts"))
    spread = F.pmod(F.xxhash64("group"), F.lit(BUCKETS))
    # Large groups are few (their share bounds their number); each has its own buckets, next to each other.
    placed = rows.join(F.broadcast(large), "group", "left").select(
        *rows.columns,
        F.struct("shard", F.coalesce("large", F.lit(False)).alias("large"), F.when(F.col("large"), F.col("group")).otherwise(spread).alias("at"), F.when(F.col("large"), F.pmod(F.xxhash64("row"), F.col("parts"))).otherwise(0).alias("part")).alias("bucket"),
    )
    placed = store(placed, "shard_order")
    before = F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = store(placed.groupBy("bucket").count().select("bucket", F.coalesce(before, F.lit(0)).alias("before")), "shard_offsets")
    order = F.row_number().over(Window.partitionBy("bucket").orderBy("group", "row")) - 1
    number = placed.withColumn("__order", order).join(offsets, "bucket").withColumn("__number", F.col("__order") + F.col("before"))
    shard = F.floor(F.col("__number") * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(max(total, 1)) / shards)
    return number.withColumn("shard", shard).withColumn("slot", (F.col("__number") - first).cast("bigint")).drop("bucket", "before", "__order", "__number")


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """(id, size, text_crc32, shard, slot) per row; row counts of shards differ by one at most.

    `size` is the text's UTF-8 bytes plus 8 for the id.  Null texts have no
    bytes and are linked with the empty ones.  Repeated rows are placed each.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(data) + 8).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"),
        F.xxhash64(data, F.crc32(data), F.octet_length(data)).alias("group"), F.monotonically_increasing_id().alias("row"),
    )
    placed = propagate(store(rows, "shard_rows"), shards, rounds)
    return even_cut(placed, shards).select("id", "size", "text_crc32", "shard", "slot")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    placed = assign_shards(read_table(spark, base_dir, "documents"))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
