"""Streaming detection of port sweeps and successful logins on recently scanned ports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorward.functions.network import is_valid_port
from doorward.functions.times import MICROS_PER_SECOND, MINUTE, epoch_day
from doorward.operators.events import (
    filter_action,
    filter_has_ip_and_time,
    filter_not_null,
    is_action,
)
from doorward.operators.lookup import lookup
from doorward.operators.ordered import with_preceding_aggregates
from doorward.operators.rules import SWEEP_THRESHOLD, Windowing, windowed_count
from doorward.schemas import LOGIN_OK, PORT_SCAN, WINDOW_SCHEMA, Schema
from doorward.session import pin
from doorward.sources.partitioned import KeyedTable
from doorward.sources.tables import ParquetTable
from doorward.streaming.memory import EventStateStore
from doorward.streaming.runtime import Launcher, cached, write_id
from doorward.streaming.sinks import emit_changelog

LOOKBACK_SECONDS = 10 * MINUTE

PORT_SWEEP_SCHEMA: Schema = {
    **WINDOW_SCHEMA,
    "ip": "string",
    "count": "bigint",
    "ports": "bigint",
}

_MESSAGE_KEY_SCHEMA: Schema = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "ip": "string",
    "port": "int",
}
OBSERVATION_SCHEMA: Schema = {
    **_MESSAGE_KEY_SCHEMA,
    "action": "string",
    "event_time": "timestamp",
}
MATCH_SCHEMA: Schema = {
    **_MESSAGE_KEY_SCHEMA,
    "login_at": "timestamp",
    "scans": "bigint",
    "last_scan_at": "timestamp",
}

_JOIN_KEY = ["ip", "port"]
_QUERY_NAME = "scan_then_login"


def start_port_sweeps(
    events: DataFrame,
    table: ParquetTable,
    launcher: Launcher,
    windowing: Windowing = Windowing(),
    threshold: int = SWEEP_THRESHOLD,
) -> StreamingQuery:
    """Alert as soon as an IP has accessed more than ``threshold`` distinct ports within a window.

    Streaming does not support exact distinct counts, so each open window keeps a set of at most 65,535 ports.
    """
    valid_events = filter_has_ip_and_time(events).filter(is_valid_port())
    port_counts = windowed_count(
        valid_events, ["ip"], windowing, ports=F.size(F.collect_set("port"))
    )
    return emit_changelog(
        port_counts.filter(F.col("ports") > threshold), table, launcher, "port_sweeps"
    )


def match_logins_to_scans(
    logins: DataFrame, scans: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Return logins preceded by scans with the same IP and port, with the scan count and latest scan time.

    The count is the running total of scans at login time minus the total at the start of the lookback window.
    This avoids a many-to-many join: 1,000 logins after 1,000 scans produce 2,000 rows, not a million pairs.
    """
    event_micros = F.unix_micros("event_time")
    scan_counts = scans.groupBy(*_JOIN_KEY, event_micros.alias("at")).agg(
        F.count("*").alias("count"), F.max("event_time").alias("scan_at")
    )
    lookback_bounds = (
        logins.select(*_JOIN_KEY, "event_time")
        .distinct()
        .withColumn(
            "at",
            F.explode(
                F.array(
                    event_micros - lookback_seconds * MICROS_PER_SECOND, event_micros
                )
            ),
        )
    )
    timeline = lookback_bounds.unionByName(scan_counts, allowMissingColumns=True)
    running_totals = with_preceding_aggregates(
        timeline,
        _JOIN_KEY,
        "at",
        sums={"total": "count"},
        maxima={"latest": "scan_at"},
        chunk_width=10 * MICROS_PER_SECOND,
    )
    prior_scan_stats = (
        filter_not_null(running_totals, "event_time")
        .groupBy(*_JOIN_KEY, "event_time")
        .agg(
            (F.max("total") - F.min("total")).alias("scans"),
            F.max("latest").alias("last_scan_at"),
        )
        .filter(F.col("scans") > 0)
    )
    matches = lookup(logins, prior_scan_stats, [*_JOIN_KEY, "event_time"])
    return matches.withColumnRenamed("event_time", "login_at").select(*MATCH_SCHEMA)


def _merge_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_MESSAGE_KEY_SCHEMA, "login_at").agg(
        F.max("scans").alias("scans"), F.max("last_scan_at").alias("last_scan_at")
    )


class ScanLoginCorrelator:
    """Incrementally updates ``matches``. A scan that arrives after its login is still matched."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        lookback_seconds: int = LOOKBACK_SECONDS,
    ):
        self.lookback_seconds = lookback_seconds
        self.sightings = EventStateStore(
            spark, f"{base_dir}/scans_and_logins", OBSERVATION_SCHEMA, lookback_seconds
        )
        self.matches = KeyedTable(
            spark,
            f"{base_dir}/matches",
            MATCH_SCHEMA,
            _merge_matches,
            {"login_day": epoch_day("login_at")},
        )

    def start(self, events: DataFrame, launcher: Launcher) -> StreamingQuery:
        scans_and_logins = filter_not_null(
            filter_action(events, PORT_SCAN, LOGIN_OK), *_JOIN_KEY, "event_time"
        )
        return launcher.sink_batches(
            scans_and_logins.select(*OBSERVATION_SCHEMA),
            _QUERY_NAME,
            self._take,
            self.sightings,
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        """Append the micro-batch to the state store, then recompute matches for new and affected logins."""
        batch_write_id = write_id(_QUERY_NAME, batch_id)
        with cached(batch):
            self.sightings.append(batch, batch_write_id)
            logins, scans = self.affected_by(batch)
            self.matches.upsert(
                match_logins_to_scans(logins, scans, self.lookback_seconds),
                batch_write_id,
            )

    def affected_by(self, observations: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored logins whose matches ``observations`` can change, and their candidate scans.

        Each time slot spans one lookback interval, so a scan affects logins in its own slot and the next.
        """
        slot = self.sightings.slot

        def explode_slot_keys(
            df: DataFrame, first_slot: Column, last_slot: Column
        ) -> DataFrame:
            return df.select(
                *_JOIN_KEY, F.explode(F.sequence(first_slot, last_slot)).alias("slot")
            )

        last_affected_slot = slot + is_action(PORT_SCAN).cast("int")
        candidates = pin(
            self.sightings.recall(
                explode_slot_keys(observations, slot - 1, last_affected_slot)
            )
        )
        scans = filter_action(candidates, PORT_SCAN)
        affected_keys = explode_slot_keys(scans, slot, slot + 1).intersect(
            explode_slot_keys(observations, slot, last_affected_slot)
        )
        logins = filter_action(candidates, LOGIN_OK).withColumn("slot", slot)
        return lookup(logins, affected_keys, affected_keys.columns, "left_semi"), scans
