"""Helpers for building test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from subtrail.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, schema):
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a dataset table name."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def make_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "line string")


def make_events_df(spark, events):
    return make_df(spark, events, "subscriber string, ts_ms bigint")


def write_dataset(folder, **tables):
    """Write a dataset to ``folder`` as Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table_rows(dataset, table_name):
    return pq.read_table(f"{dataset}/{table_name}.parquet").to_pylist()


def write_file(path: Path, content: bytes | list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    is_bytes = isinstance(content, bytes)
    path.write_bytes(
        content if is_bytes else "".join(f"{line}\n" for line in content).encode()
    )
    return str(path)


def compress_blocks(codec, *blocks):
    """Compress blocks into a length-prefixed format. Each block is a list of byte chunks."""

    def add_length_prefix(data):
        return len(data).to_bytes(4) + data

    return b"".join(
        sum(map(len, chunks)).to_bytes(4)
        + b"".join(
            add_length_prefix(pa.compress(chunk, codec, asbytes=True))
            for chunk in chunks
        )
        for chunks in blocks
    )


def read_part_lines(folder):
    """Read the lines of all part files in ``folder``, in file name order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [line.decode() for part in parts for line in part.read_bytes().splitlines()]


def collect_rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [_to_hashable(row) for row in table.to_pylist()]


def assert_rows(result, expected_rows):
    """Assert that a result contains exactly the expected rows, in any order."""
    actual = Counter(collect_rows(result))
    expected = Counter(expected_rows)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"\nsurplus: {unexpected}\nmissing: {missing}"


def run_sql(dataset, sql):
    with duckdb.connect() as connection:
        for table_path in Path(dataset).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, dataset, sql):
    expected = run_sql(dataset, sql)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def work_done(spark):
    """Collect the block's metrics: ``tasks``, rows ``read``/``shuffled`` and ``shuffled_bytes``."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id():
        spark.range(1, numPartitions=1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head() + 1

    first_stage_id = get_next_stage_id()
    metrics = Counter()
    yield metrics
    for stage_id in range(first_stage_id, get_next_stage_id() - 1):
        try:
            stage = context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # Spark retains 1,000 stages, evicting skipped ones (which did no work) before the
            # oldest. No metrics are lost as long as the stage before the block is still retained.
            assert "No stage with id" in str(error)
            context.statusStore().lastStageAttempt(first_stage_id - 1)
            continue
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(
            tasks=stage.numCompleteTasks(), shuffled_bytes=stage.shuffleWriteBytes()
        )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed at a specific point."""


def stop(*args, **kwargs):
    raise SimulatedCrash("stopped on purpose")


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return value
