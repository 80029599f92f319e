"""Load log lines into the history.

Each load is staged and then published in one atomic commit, so readers never see a partial load.
Invalid lines do not fail the load; they are published with it as rejected lines.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    explode,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from subtrail.functions.times import UTC
from subtrail.operators.batches import iter_batch_groups
from subtrail.operators.records import parse_lines, to_cells
from subtrail.operators.versions import get_lineage_columns, repartition_history
from subtrail.sources.history import (
    LAST_LOAD_ID,
    LOAD_OF_BATCH,
    REJECTED,
    REJECTED_SCHEMA,
    History,
)
from subtrail.sources.text import read_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedLoad:
    """A written but uncommitted load, with its parts keyed by history table."""

    load_id: int
    parts: dict[str, list[str]]
    batch_id: int | None = None


def load_history(
    spark: SparkSession, inputs: str | Sequence[str], table: str, tz: str = UTC
) -> int:
    """Ingest log files into a history as a single load and return the load ID.

    ``tz`` is the time zone of the log's timestamps. The first load creates the history.
    """
    history = History(spark, table)
    load_id = history.last_load_id + 1
    lines = read_lines(spark, inputs, with_path=True).withColumn(
        "load_id", lit(load_id)
    )
    load = StagedLoad(load_id, stage_lines(history, lines, tz).get(load_id, {}))
    publish_load(history, load)
    rejected = history.read_parts(load.parts.get(REJECTED, []), REJECTED_SCHEMA)
    for reason, count in rejected.groupBy("reason").count().collect():
        log.warning(
            "load %d of %s rejected %d lines: %s", load_id, table, count, reason
        )
    return load_id


def load_batches(lines: DataFrame, table: str, tz: str = UTC) -> list[int]:
    """Ingest each batch as a separate load, in ascending ``batch_id`` order; return the load IDs.

    Batches that are already loaded are skipped, so an interrupted job can be rerun on the
    full input.
    """
    history = History(lines.sparkSession, table)
    published_ids = []
    for load in stage_batches(history, lines, tz):
        publish_load(history, load)
        published_ids.append(load.load_id)
    return published_ids


def stage_batches(
    history: History, lines: DataFrame, tz: str = UTC
) -> Iterator[StagedLoad]:
    """Stage one load per new batch, using a single Spark write for each group of batches."""
    pending_lines = lines.filter(~col("batch_id").isin(list(history.load_of_batch)))
    last_id = history.last_load_id
    for batch_ids in iter_batch_groups(pending_lines):
        position = array_position(lit(batch_ids).cast("array<long>"), col("batch_id"))
        group_lines = pending_lines.filter(
            col("batch_id").between(batch_ids[0], batch_ids[-1])
        )
        staged = stage_lines(
            history, group_lines.withColumn("load_id", position + last_id), tz
        )
        for load_id, batch_id in enumerate(batch_ids, start=last_id + 1):
            yield StagedLoad(load_id, staged.get(load_id, {}), batch_id)
        last_id += len(batch_ids)


def stage_lines(
    history: History, lines: DataFrame, tz: str = UTC
) -> dict[int, dict[str, list[str]]]:
    """Stage lines with a ``load_id`` column in one pass; return the parts by load ID and table."""
    rows = _to_load_rows(lines.withColumn("load_id", col("load_id").cast("long")), tz)
    parts_by_table = history.stage_load(rows)
    parts_by_load: dict[int, dict[str, list[str]]] = {}
    for table, parts in parts_by_table.items():
        for load_id, part in parts.items():
            parts_by_load.setdefault(load_id, {})[table] = [part]
    return parts_by_load


def publish_load(history: History, load: StagedLoad) -> None:
    """Publish a staged load and record its batch ID, if any, in the same commit."""
    if load.load_id <= history.last_load_id:
        raise ValueError(
            f"load {load.load_id} is not later than load {history.last_load_id}"
        )
    metadata = {LAST_LOAD_ID: load.load_id}
    if load.batch_id is not None:
        metadata[LOAD_OF_BATCH] = history.load_of_batch | {load.batch_id: load.load_id}
    history.commit(append=load.parts, notes=metadata)


def _to_load_rows(lines: DataFrame, tz: str) -> DataFrame:
    """Return cells partitioned by key, each with its source ``lines`` count, plus rejected lines.

    Duplicate versions, and duplicate rejected lines within each task, are aggregated before the
    sort to avoid partition skew.
    """
    lineage_cols = get_lineage_columns(lines)
    rejected_cols = ["line", "reason", *({"file_path"} & set(lines.columns))]
    is_valid = isnull("reason")
    partition_id = spark_partition_id().alias("task")
    keyed_lines = parse_lines(lines, tz).select(
        "ts_ms",
        when(is_valid, col("tel")).alias("subscriber"),
        *lineage_cols,
        when(~is_valid, struct(*rejected_cols, partition_id)).alias("rejected"),
        when(is_valid, col("line")).alias("line"),
    )
    events = keyed_lines.groupBy(keyed_lines.columns[:-1]).agg(
        F.max("line").alias("line"), F.count("*").alias("lines")
    )
    cells = to_cells(events, keep=["lines", "rejected"])
    rows = repartition_history(cells, within=["load_id", "rejected"])
    repeat_count = when(isnull("rejected"), 1).otherwise(col("lines").cast("int"))
    exploded = rows.withColumn("copy", explode(array_repeat(lit(True), repeat_count)))
    return exploded.select("*", "rejected.*").drop("rejected", "task", "copy")
