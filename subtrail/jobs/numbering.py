"""Pseudonymise a log for analysts by replacing subscriber keys with stable surrogate keys.

The *registry* that maps keys to subscriber numbers is stored separately, so the output can be
shared without it. A batch's new subscribers are registered before its output is published, and
registered keys are never renumbered, so the job can be interrupted and rerun at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    struct,
    substr,
    substring_index,
)

from subtrail.functions.fields import TAB
from subtrail.operators.batches import iter_batch_groups
from subtrail.operators.joins import SizedLookup, lookup_join
from subtrail.operators.numbering import with_global_row_number
from subtrail.operators.records import to_events
from subtrail.sources import files
from subtrail.sources.scratch import scratch_scope
from subtrail.sources.store import Store
from subtrail.sources.tables import AppendOnlyTable
from subtrail.sources.text import write_lines

_REGISTER = AppendOnlyTable(
    "register", "subscriber string, subscriber_no bigint", key=("subscriber",)
)
_LAST_NUMBER = "last_number"


def number_subscribers(lines: DataFrame, register: str, out: str) -> None:
    """Number new subscribers in order of first appearance and write the pseudonymised lines.

    Each batch's valid lines are written as text files to ``out/batch=<batch_id>``, in a format
    the report and load jobs accept. Batches whose output directory exists are skipped.
    """
    spark = lines.sparkSession
    store = Store(spark, register)
    published_ids = [
        int(name.removeprefix("batch=")) for name in files.children(spark, out)
    ]
    pending_lines = lines.filter(~col("batch_id").isin(published_ids))
    for batches in iter_batch_groups(pending_lines):
        events = to_events(
            pending_lines.filter(col("batch_id").between(batches[0], batches[-1]))
        )
        with scratch_scope():
            _publish_batches(
                with_subscriber_numbers(events, _register_subscribers(store, events)),
                batches,
                out,
            )


def read_registry(spark: SparkSession, register: str) -> DataFrame:
    """Read the full mapping from ``subscriber`` to ``subscriber_no``."""
    return _REGISTER.read(Store(spark, register))


def with_subscriber_numbers(
    events: DataFrame, lookup: DataFrame | SizedLookup
) -> DataFrame:
    """Add ``subscriber_no`` and a ``numbered_line`` with that number as its second field."""
    suffix = substr("line", length(substring_index("line", TAB, 2)) + 1)
    numbered_line = concat(
        substring_index("line", TAB, 1), lit(TAB), "subscriber_no", suffix
    )
    joined = lookup_join(events, lookup, ["subscriber"], spread=col("line_id"))
    return joined.withColumn("numbered_line", numbered_line)


def _register_subscribers(store: Store, events: DataFrame) -> SizedLookup:
    """Register new subscribers and return a number lookup for all subscribers in ``events``."""
    first_line = F.min(struct("batch_id", "line_id")).alias("first_line")
    first_seen = SizedLookup.store(
        events.groupBy("subscriber").agg(first_line), "subscribers"
    )
    unregistered = first_seen.table.join(
        _REGISTER.look_up(store, first_seen), "subscriber", "left_anti"
    )
    last_number = store.notes.get(_LAST_NUMBER, 0)
    new_entries = with_global_row_number(unregistered, "place", ["first_line"]).select(
        "subscriber", (col("place") + last_number).alias("subscriber_no")
    )
    change = _REGISTER.stage(store, new_entries)
    store.commit(
        replace=change.tables,
        notes=change.notes | {_LAST_NUMBER: last_number + new_entries.count()},
    )
    return SizedLookup.store(_REGISTER.look_up(store, first_seen), "numbers")


def _publish_batches(events: DataFrame, batches: list[int], out: str) -> None:
    spark = events.sparkSession
    staging_dir = files.new_owned_path(out, "_draft")
    try:
        write_lines(
            events.selectExpr("batch_id batch", "numbered_line line"),
            staging_dir,
            ["batch"],
        )
        for partition_dir in (f"batch={batch_id}" for batch_id in batches):
            files.make_folder(spark, f"{staging_dir}/{partition_dir}")
            files.move(
                spark, f"{staging_dir}/{partition_dir}", f"{out}/{partition_dir}"
            )
    finally:
        files.remove_own(spark, staging_dir)
