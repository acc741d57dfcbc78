"""Balanced sharding on a consistent-hash ring with virtual nodes and bounded loads.

See Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads" (2018). Overflow is
rebalanced using row counts, in tables whose size depends on the ring and not on the data. The rows
are shuffled once, to be ranked within their ring position. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from podium.errors import PodiumError
from podium.session import materialize

# Limits every single-partition or broadcast table in this module to about 100 MB.
MAX_RING_SIZE = 2**21
_MIN_ROWS_PER_SALT = 256


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    row_id: str = "doc_id",
    key: str | None = None,
    virtual_nodes: int = 512,
    positions: int = 2**16,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` column and a contiguous, zero-based `slot` within each shard.

    Keys and each shard's `virtual_nodes` are hashed onto a ring of size `positions`. A row goes to
    the first node clockwise with spare capacity, and shard row counts differ by at most one.
    Changing the number of shards reassigns only a small fraction of the rows.

    The shard key is `row_id` unless `key` is given. Rows with equal keys are adjacent on the ring,
    so they are split only at node range boundaries; a key larger than a shard is redistributed.
    Null keys are hashed normally. Rows that tie on key and id get consecutive ranks, in any order.
    """
    if not (num_shards >= 1 and virtual_nodes >= 1 and 1 <= positions <= MAX_RING_SIZE):
        raise PodiumError(
            f"a ring needs shards, virtual nodes and 1 to {MAX_RING_SIZE} positions"
        )
    if num_shards * virtual_nodes > MAX_RING_SIZE:
        raise PodiumError(
            f"use fewer virtual nodes: a ring holds at most {MAX_RING_SIZE}"
        )
    key_hash = xxhash64(key or row_id, lit(seed))
    hashed = df.select(
        struct("*").alias("row"),
        key_hash.alias("point"),
        pmod(key_hash, lit(positions)).alias("position"),
        col(row_id).alias("id"),
    )
    num_rows = df.count()
    salted = _salt_hot_keys(hashed, max(_MIN_ROWS_PER_SALT, 4 * num_rows // positions))
    salted = _redistribute_oversized_keys(salted, num_rows // num_shards, positions)
    buckets = salted.groupBy("position", "lane").count().repartition(1)
    buckets = materialize(
        buckets.withColumn("first_rank", _before("count", [], ["position", "lane"]))
    )

    nodes = _build_virtual_nodes(buckets, num_shards, virtual_nodes, positions, seed)
    ranges = _compute_rank_ranges(
        _rebalance_overflow(_assign_initial_load(nodes, buckets, num_shards, num_rows))
    )

    bucket_window = Window.partitionBy("position", "lane").orderBy("point", "id")
    ranked = salted.join(broadcast(buckets), ["position", "lane"]).select(
        "row", (col("first_rank") + row_number().over(bucket_window) - 1).alias("rank")
    )
    sharded = _join_rank_ranges(
        ranked, ranges, num_rows, stride=num_rows // (num_shards * virtual_nodes) + 1
    )
    input_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return sharded.select(
        *[col("row")[name].alias(name) for name in input_cols], "shard", "slot"
    )


def _salt_hot_keys(hashed: DataFrame, rows_per_salt: int) -> DataFrame:
    """Salt the positions of hot keys by id. At most a quarter of all positions can be hot."""
    hot = hashed.groupBy("position").count().filter(col("count") > rows_per_salt)
    salt_counts = materialize(
        hot.withColumn("lanes", ceil(col("count") / rows_per_salt))
    )
    salt = pmod(xxhash64("id"), coalesce("lanes", lit(1)))
    return hashed.join(broadcast(salt_counts), "position", "left").withColumn(
        "lane", salt
    )


def _redistribute_oversized_keys(
    salted: DataFrame, shard_rows: int, positions: int
) -> DataFrame:
    """Rehash keys larger than a shard by salt, as they would fill one shard per rebalance pass."""
    rehashed = pmod(xxhash64("position", "lane"), lit(positions))
    position = when(col("count") > shard_rows, rehashed).otherwise(col("position"))
    return salted.withColumn("position", position).drop("count")


def _build_virtual_nodes(
    buckets: DataFrame, num_shards: int, replicas: int, positions: int, seed: int
) -> DataFrame:
    """Build the virtual nodes. A node's position does not depend on the number of shards."""
    node_ids = buckets.sparkSession.range(num_shards * replicas, numPartitions=1)
    node_hash = xxhash64(lit("node"), "id", lit(seed))
    return node_ids.select(
        floor(col("id") / replicas).cast("int").alias("shard"),
        pmod(node_hash, lit(positions)).alias("position"),
        node_hash.alias("point"),
    )


def _assign_initial_load(
    nodes: DataFrame, buckets: DataFrame, num_shards: int, num_rows: int
) -> DataFrame:
    """Number the nodes clockwise and assign each the row count of the arc that ends at it."""
    entries = nodes.unionByName(
        buckets.select("position", "count"), allowMissingColumns=True
    )
    ring = entries.coalesce(1).withColumn(
        "arrived", _before("count", [], ["position", "point"])
    )
    ring_window = Window.orderBy("position", "point")
    wraparound_start = F.max("arrived").over(Window.partitionBy()) - num_rows
    arc_start = coalesce(lag("arrived").over(ring_window), wraparound_start)
    capacity = num_rows // num_shards + (col("shard") < num_rows % num_shards).cast(
        "bigint"
    )
    return ring.filter(col("shard").isNotNull()).select(
        row_number().over(ring_window).alias("node"),
        "shard",
        capacity.alias("capacity"),
        "arrived",
        (col("arrived") - arc_start).alias("held"),
    )


def _rebalance_overflow(ring: DataFrame) -> DataFrame:
    """Move overflow to the next node whose shard has spare capacity, until all rows fit.

    Every pass but the last fills at least one more shard, and usually half of those not yet full.
    """
    has_capacity = F.sum("held").over(Window.partitionBy("shard")) < col("capacity")
    remaining_capacity = col("capacity") - _before("held", ["shard"], ["node"])
    overflow = col("held") - greatest(lit(0), least("held", remaining_capacity))
    # A segment (`leg`) is a run of nodes of full shards, plus the next node with spare capacity.
    segment = _before("open", [], ["node"]) % F.sum("open").over(Window.partitionBy())
    received = col("open") * F.sum("overflow").over(Window.partitionBy("leg"))
    while True:
        loads = ring.coalesce(1).withColumns(
            {"open": has_capacity.cast("int"), "overflow": overflow}
        )
        ring = materialize(loads)
        if ring.filter(col("overflow") > 0).isEmpty():
            return ring
        ring = ring.coalesce(1).withColumn("leg", segment)
        ring = ring.withColumn("held", col("held") - col("overflow") + received).drop(
            "leg"
        )


def _compute_rank_ranges(ring: DataFrame) -> DataFrame:
    """Compute each node's rank range in ring order and its first slot within its shard.

    The first ranges start below zero: they cover the rows that wrapped around the end of the ring.
    """
    offsets = ring.coalesce(1).withColumn("start", _before("held", [], ["node"]))
    wrapped = F.max(col("start") + col("held") - col("arrived")).over(
        Window.partitionBy()
    )
    first_slot = _before("held", ["shard"], ["node"])
    ranges = offsets.withColumns(
        {"start": col("start") - wrapped, "first_slot": first_slot}
    )
    return ranges.filter(col("held") > 0).select("shard", "start", "held", "first_slot")


def _join_rank_ranges(
    ranked: DataFrame, ranges: DataFrame, num_rows: int, stride: int
) -> DataFrame:
    """Match each rank to its range using an equi-join on bins of `stride` ranks."""
    starts = explode(array(col("start"), col("start") + num_rows))
    unrolled = ranges.withColumn("start", starts).withColumn(
        "end", col("start") + col("held")
    )
    in_bounds = unrolled.filter((col("end") > 0) & (col("start") < num_rows))
    bins = sequence(floor(col("start") / stride), floor((col("end") - 1) / stride))
    lookup = in_bounds.withColumn("stretch", explode(bins))
    return (
        ranked.withColumn("stretch", floor(col("rank") / stride))
        .join(broadcast(lookup), "stretch")
        .filter((col("rank") >= col("start")) & (col("rank") < col("end")))
        .withColumn("slot", col("first_slot") + col("rank") - col("start"))
    )


def _before(value_col: str, partition_by: list[str], order_by: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_col).over(window))
