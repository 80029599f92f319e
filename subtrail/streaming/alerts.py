"""Streaming alerts for subscriber inactivity.

State is stored as activity sessions (``spells``) per subscriber rather than individual records.
Gaps between sessions are closed alerts; a late record in a gap either splits it or merges the
adjacent sessions. Sessions are separated by more than the inactivity threshold, so even the most
active subscribers have few of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    expr,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from subtrail.functions.times import WEEK_MS, utc_timestamp_to_ms
from subtrail.operators.joins import SizedLookup
from subtrail.operators.records import to_events
from subtrail.operators.spells import merge_spans, to_spans
from subtrail.sources.store import Store
from subtrail.sources.tables import StagedChange, UpsertTable
from subtrail.streaming.runner import start_micro_batch_query

_WATERMARK_KEY = "latest_arrival_ms"
_NO_WATERMARK = -(2**63)

# A subscriber becomes inactive when the watermark passes ``due_ms``, which is then set to null.
_SUBSCRIBERS = UpsertTable(
    "alerts",
    "subscriber string, spells array<struct<start_ms: bigint, end_ms: bigint, events: bigint>>,"
    " alerts array<struct<last_ms: bigint, resumed_ms: bigint>>, due_ms bigint",
    key=("subscriber",),
)


def start_silence_alerts(
    lines: DataFrame, out: str, every: str | None = None, silence_ms: int = WEEK_MS
) -> StreamingQuery:
    """Open an alert when inactivity exceeds ``silence_ms``, and close it when records resume.

    The watermark is the latest arrival time seen, so bad event timestamps cannot advance it. Each
    micro-batch upserts the subscribers it contains, plus any others that have just timed out.
    """

    def stage_batch(store: Store, batch_df: DataFrame) -> StagedChange:
        previous_watermark = store.notes.get(_WATERMARK_KEY, _NO_WATERMARK)
        watermark = _advance_watermark(previous_watermark, batch_df)
        is_newly_expired = (col("due_ms") >= previous_watermark) & (
            col("due_ms") < watermark
        )
        expired = (
            _SUBSCRIBERS.stored(store).filter(is_newly_expired).select("subscriber")
        )
        new_spans = to_spans(to_events(batch_df), ["subscriber"], silence_ms)
        affected = SizedLookup.store(
            new_spans.unionByName(expired, allowMissingColumns=True), "touched"
        )

        existing = _SUBSCRIBERS.look_up(store, affected).join(
            affected.table, "subscriber", "left_semi"
        )
        spans = existing.select("subscriber", inline("spells")).union(
            affected.table.dropna()
        )
        sorted_spans = sort_array(collect_list(struct("start_ms", "end_ms", "events")))
        due_ms = element_at("spells", -1)["end_ms"] + silence_ms
        updated = (
            merge_spans(spans, ["subscriber"], silence_ms)
            .groupBy("subscriber")
            .agg(sorted_spans.alias("spells"))
            .withColumn("alerts", _build_alerts(due_ms < watermark))
            .withColumn("due_ms", when(due_ms >= watermark, due_ms))
        )
        return _SUBSCRIBERS.stage(store, updated) | StagedChange(
            notes={_WATERMARK_KEY: watermark}
        )

    return start_micro_batch_query(
        lines, Store(lines.sparkSession, out), stage_batch, every
    )


def read_silence_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored alerts. ``resumed_ms`` is null while a subscriber is still inactive."""
    return _SUBSCRIBERS.read(Store(spark, path)).select("subscriber", inline("alerts"))


def _advance_watermark(watermark: int, batch_df: DataFrame) -> int:
    """Return the latest arrival time seen so far, rounded up to the millisecond."""
    latest = utc_timestamp_to_ms(
        F.max("arrived_at") + expr("INTERVAL '0.000999' SECOND")
    )
    return batch_df.agg(greatest(latest, lit(watermark))).first()[0]


def _build_alerts(is_inactive: Column) -> Column:
    """Build one alert per session gap, plus an open alert if the subscriber is inactive."""
    candidate_alerts = transform(
        "spells",
        lambda span, index: struct(
            span["end_ms"].alias("last_ms"),
            get("spells", index + 1)["start_ms"].alias("resumed_ms"),
        ),
    )
    return F.filter(
        candidate_alerts, lambda alert: alert["resumed_ms"].isNotNull() | is_inactive
    )
