"""Join helpers that scale when the smaller side is too large to broadcast."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from tripflow.concurrency import repartition_across_cores
from tripflow.schemas import HOUR
from tripflow.storage.scratch import checkpoint

_BYTES_PER_FIELD = 16
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_KEYS = MAX_BROADCAST_BYTES // _BYTES_PER_FIELD
_TILES_PER_CORE = 8
_ZONES_PER_BLOCK = 4096


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its estimated size is at most ``max_bytes``.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    checkpointed = checkpoint(df)
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        checkpointed.columns
    )
    estimated_bytes = checkpointed.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return (
        broadcast(checkpointed)
        if estimated_bytes <= max_bytes
        else checkpointed.hint("merge")
    )


def zone_hour_grid(
    hours: DataFrame, zones: DataFrame, leaving_out: DataFrame | None = None
) -> DataFrame:
    """Cross join ``hours`` with each distinct ``location_id`` in ``zones``, excluding zone-hours in ``leaving_out``.

    The grid is hash-partitioned into tiles based on cluster parallelism and zone count, and each side is
    replicated only to the tiles that need it. No task has to hold a full input, and the result is never shuffled.
    """
    zones = checkpoint(zones.select("location_id").distinct())
    num_tiles = _TILES_PER_CORE * hours.sparkSession.sparkContext.defaultParallelism
    num_zone_blocks = math.ceil(zones.count() / _ZONES_PER_BLOCK) or 1
    num_hour_blocks = math.ceil(num_tiles / num_zone_blocks)
    zone_block = pmod(F.hash("location_id"), num_zone_blocks).alias("zone_block")

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    zone_lists = zones.groupBy(zone_block).agg(
        collect_list("location_id").alias("zones")
    )
    zone_tiles = zone_lists.withColumn("hour_block", explode_block_ids(num_hour_blocks))
    hour_tiles = hours.withColumn("hour_block", pmod(F.hash(*HOUR), num_hour_blocks))
    hour_tiles = hour_tiles.withColumn("zone_block", explode_block_ids(num_zone_blocks))
    zone_ids = col("zones")
    if leaving_out is not None:
        excluded = leaving_out.groupBy(*HOUR, zone_block).agg(
            collect_list("location_id").alias("taken")
        )
        hour_tiles = hour_tiles.join(excluded, [*HOUR, "zone_block"], "left")
        zone_ids = coalesce(array_except("zones", "taken"), "zones")
    keys = ["hour_block", "zone_block"]
    joined = repartition_across_cores(hour_tiles, *keys).join(
        repartition_across_cores(zone_tiles, *keys), keys
    )
    return joined.select(*hours.columns, explode(zone_ids).alias("location_id"))
