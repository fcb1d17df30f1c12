"""PageRank over taxi zones, with edges weighted by observed trip counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tripflow.operators.flows import pickups_and_dropoffs, route_counts
from tripflow.storage.scratch import checkpoint

# Random jumps go through this virtual node, so each iteration needs one join and one aggregation but no global sum.
# Valid zones have positive ids, so 0 cannot collide.
_TELEPORT_NODE = 0
# A self-loop on the teleport node damps oscillation without changing the zones' relative scores.
_SELF_LOOP_PROBABILITY = 0.25
_CONVERGENCE_CHECK_INTERVAL = 8


def zone_flow_rank(
    trips: DataFrame, follow_prob: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each zone's pickups, dropoffs and PageRank ``score``.

    With probability ``follow_prob`` (the damping factor) the random walk follows an outgoing trip; otherwise,
    and always from zones with no pickups, it teleports to a random zone. Trips are read once, and power
    iteration runs on route counts until the largest relative change in one step is at most ``tolerance``.
    """
    if not 0 <= follow_prob < 1:
        raise ValueError(
            f"The walk only settles if follow is at least 0 and below 1, not {follow_prob}"
        )
    routes = checkpoint(route_counts(trips))
    zones = checkpoint(pickups_and_dropoffs(routes))
    transitions = checkpoint(_build_transitions(routes, zones, follow_prob))

    ranks = zones.select("location_id", (col("dropoffs") + 1.0).alias("visits"))
    max_change = float("inf")
    while max_change > tolerance:
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            ranks = _power_iteration_step(ranks, transitions)
        ranks = checkpoint(ranks)
        max_change = ranks.agg(
            zeroifnull(F.max(F.abs(1 - col("before") / col("visits"))))
        ).first()[0]

    zone_ranks = zones.join(ranks, "location_id")
    score = col("visits") / zone_ranks.agg(F.sum("visits")).scalar()
    return zone_ranks.select("location_id", "pickups", "dropoffs", score.alias("score"))


def _build_transitions(
    routes: DataFrame, zones: DataFrame, follow_prob: float
) -> DataFrame:
    """Build the transition matrix as ``location_id``, ``target`` and ``chance`` rows. Every node has a self-loop."""
    zone = col("location_id")
    teleport = lit(_TELEPORT_NODE).cast("long")
    trip_edges = routes.join(zones, col("pulocationid") == zone).select(
        zone,
        col("dolocationid").alias("target"),
        (follow_prob * col("trips") / col("pickups")).alias("chance"),
    )
    to_teleport = zones.select(
        zone, teleport, when(col("pickups") > 0, 1.0 - follow_prob).otherwise(1.0)
    )
    from_teleport = zones.select(
        teleport, zone, lit((1 - _SELF_LOOP_PROBABILITY) / max(zones.count(), 1))
    )
    zone_loops = zones.select(zone, zone, lit(0.0))
    teleport_loop = zones.sparkSession.range(1, numPartitions=1).select(
        teleport, teleport, lit(_SELF_LOOP_PROBABILITY)
    )
    return (
        trip_edges.union(to_teleport)
        .union(from_teleport)
        .union(zone_loops)
        .union(teleport_loop)
        .hint("rebalance")
    )


def _power_iteration_step(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one power iteration step, using each node's self-loop to retain its previous value in ``before``."""
    return (
        ranks.join(transitions, "location_id")
        .groupBy("target")
        .agg(
            F.sum(col("visits") * col("chance")).alias("visits"),
            F.max(when(col("location_id") == col("target"), col("visits"))).alias(
                "before"
            ),
        )
        .withColumnRenamed("target", "location_id")
    )
