"""Stream log lines into the history table and a serving table of the latest records.

Each cell stores its ``batch_id`` as a tie-breaker between equal versions, so the result does not
depend on the order in which batches arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from subtrail.functions.times import UTC
from subtrail.jobs.loads import stage_lines
from subtrail.operators.joins import SizedLookup
from subtrail.operators.records import to_cells, to_events
from subtrail.operators.versions import (
    COLUMN_KEY,
    MAX_VERSIONS,
    dedupe_versions,
    get_latest_versions,
    merge_loads,
    repartition_history,
)
from subtrail.sources.history import (
    CELLS,
    LAST_LOAD_ID,
    REJECTED,
    REJECTED_SCHEMA,
    History,
    load_of,
)
from subtrail.sources.store import Store
from subtrail.sources.tables import StagedChange, UpsertTable, add_parts
from subtrail.streaming.runner import start_micro_batch_query

_STREAM_LOAD_ID = "stream_load_id"

_LATEST_VERSIONS = UpsertTable(
    "newest",
    "row_key string, versions array<struct<ts_ms: bigint, batch_id: bigint, value: string>>",
    key=("row_key",),
)


def start_history_load(
    lines: DataFrame, table: str, every: str | None = None, tz: str = UTC
) -> StreamingQuery:
    """Atomically append each micro-batch, including its rejected lines, to a history table.

    The micro-batches share one load ID, higher than all existing ones. If another job has loaded
    data into the table since the stream last ran, the stream starts a new load with the next ID.
    """

    def stage_batch(history: History, batch_df: DataFrame) -> StagedChange:
        owns_latest_load = history.notes.get(_STREAM_LOAD_ID) == history.last_load_id
        load_id = history.last_load_id + (0 if owns_latest_load else 1)
        staged = stage_lines(history, batch_df.withColumn("load_id", lit(load_id)), tz)

        def compact_cells(parts: list[str]) -> list[str]:
            cells = repartition_history(dedupe_versions(history.cells(parts=parts)))
            return list(history.stage_cells(cells).values())

        def compact_rejected(parts: list[str]) -> list[str]:
            return list(
                history.stage_rejected(
                    history.read_parts(parts, REJECTED_SCHEMA)
                ).values()
            )

        change = StagedChange(notes={LAST_LOAD_ID: load_id, _STREAM_LOAD_ID: load_id})
        for name, compact in ((CELLS, compact_cells), (REJECTED, compact_rejected)):
            new_parts = staged.get(load_id, {}).get(name, [])
            change |= add_parts(
                history, name, new_parts, compact, lambda part: load_of(part) == load_id
            )
        return change

    return start_micro_batch_query(
        lines, History(lines.sparkSession, table), stage_batch, every
    )


def start_newest_versions(
    lines: DataFrame, out: str, every: str | None = None, n: int = MAX_VERSIONS
) -> StreamingQuery:
    """Maintain a serving table with one row per subscriber, holding up to ``n`` latest records.

    Each micro-batch is first reduced to ``n`` versions per subscriber, and only the affected
    subscribers' rows are upserted.
    """

    def stage_batch(store: Store, batch_df: DataFrame) -> StagedChange:
        latest = get_latest_versions(merge_loads(to_cells(to_events(batch_df))), n)
        entries = collect_list(struct("ts_ms", "batch_id", "value")).alias("arrived")
        incoming = latest.groupBy(*COLUMN_KEY).agg(entries).select("row_key", "arrived")
        incoming = SizedLookup.store(incoming, "arrived-versions")
        existing = _LATEST_VERSIONS.look_up(store, incoming)
        candidates = concat("arrived", coalesce("versions", array()))
        sorted_versions = sort_array(candidates, asc=False)
        merged = incoming.table.join(existing, "row_key", "left").withColumn(
            "versions", sorted_versions
        )
        deduped_versions = F.filter(
            "versions",
            lambda entry, index: ~entry["ts_ms"].eqNullSafe(
                get("versions", index - 1)["ts_ms"]
            ),
        )
        updated = merged.select(
            "row_key", F.slice(deduped_versions, 1, n).alias("versions")
        )
        return _LATEST_VERSIONS.stage(store, updated)

    return start_micro_batch_query(
        lines, Store(lines.sparkSession, out), stage_batch, every
    )


def read_newest_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read the serving table as one row per record, where ``version_no`` 1 is the latest."""
    subscribers = _LATEST_VERSIONS.read(Store(spark, path))
    entries = subscribers.select(
        "row_key", posexplode("versions").alias("index", "entry")
    )
    version_no = (col("index") + 1).alias("version_no")
    return entries.select("row_key", version_no, "entry.ts_ms", "entry.value")
