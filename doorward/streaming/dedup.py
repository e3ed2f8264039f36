"""Streaming event deduplication, with no limit on how far apart duplicates may arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doorward.operators.events import filter_not_null
from doorward.schemas import EVENT_SCHEMA, Schema
from doorward.streaming.memory import EventStateStore
from doorward.streaming.runtime import Launcher, cached, write_id

# Messages have no event ID, so they are treated as duplicates when these fields match.
DEDUP_KEY_SCHEMA: Schema = {
    name: EVENT_SCHEMA[name] for name in ("ip", "action", "port", "event_time")
}

_QUERY_NAME = "clean_events"


class Deduplicator:
    """Maintains ``clean``, a table of distinct events that also serves as the deduplication state."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.clean = EventStateStore(
            spark, f"{output_dir}/{_QUERY_NAME}", DEDUP_KEY_SCHEMA
        )

    def start(self, events: DataFrame, launcher: Launcher) -> StreamingQuery:
        timestamped_events = filter_not_null(events, "event_time").select(
            *DEDUP_KEY_SCHEMA
        )
        return launcher.sink_batches(
            timestamped_events, _QUERY_NAME, self._append_unseen, self.clean
        )

    def _append_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        # Unlike a streaming dropDuplicates, this deduplicates within each partition before the shuffle.
        with cached(batch_df.distinct()) as distinct_events:
            self.clean.append(
                self.unseen(distinct_events), write_id(_QUERY_NAME, batch_id)
            )

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the events not yet stored. The anti-join uses only stored events with a matching key hash."""
        if self.clean.table.is_new():
            return events
        key_hash = F.xxhash64(*DEDUP_KEY_SCHEMA)
        stored_events = self.clean.recall(
            events.select(self.clean.slot.alias("slot"), key_hash.alias("digest")),
            digest=key_hash,
        )
        return events.join(
            stored_events,
            [events[name].eqNullSafe(stored_events[name]) for name in DEDUP_KEY_SCHEMA],
            "left_anti",
        )
