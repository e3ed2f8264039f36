"""Propagate risk scores from blacklisted scanners to other scanners through shared ports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorward.operators.events import with_blacklisted
from doorward.plans.links.kinship import get_scanned_ports
from doorward.session import default_settings, pin

# Let AQE coalesce the cached plan's shuffle partitions. Otherwise Spark launches a task for each in every step.
_CACHED_PLAN_AQE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def propagate_risk(
    events: DataFrame,
    blacklist: DataFrame,
    round_trips: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Run personalized PageRank on the bipartite scanner-port graph, seeded with blacklisted scanners.

    Each of the ``round_trips`` iterations has two steps: IPs to ports, then ports to IPs. There are
    at most 65,535 ports, so their scores are broadcast and the edges stay partitioned by IP for the
    whole run. The same limit bounds the number of edges per IP.
    """
    ip_window = Window.partitionBy("ip")
    edges = with_blacklisted(get_scanned_ports(events), blacklist).withColumn(
        "ports", F.count("*").over(ip_window)
    )
    with default_settings(events.sparkSession, _CACHED_PLAN_AQE_SETTINGS):
        edges.persist()
    try:
        seed_count = edges.filter("blacklisted").agg(F.count_distinct("ip")).first()[0]
        initial_risk = F.col("blacklisted").cast("double") / max(seed_count, 1)
        scored_edges = edges.withColumn("risk", initial_risk)
        for _ in range(round_trips):
            # A port splits its score evenly among its IPs, so each gets the mean incoming contribution.
            port_contributions = scored_edges.groupBy("port").agg(
                (damping * F.avg(F.col("risk") / F.col("ports"))).alias("returned")
            )
            risk = (1 - damping) * initial_risk + damping * F.sum("returned").over(
                ip_window
            )
            scored_edges = edges.join(
                F.broadcast(port_contributions), "port"
            ).withColumn("risk", risk)
        return pin(
            scored_edges.groupBy("ip", "blacklisted").agg(F.max("risk").alias("risk"))
        ).select("ip", "risk", "blacklisted")
    finally:
        edges.unpersist()
