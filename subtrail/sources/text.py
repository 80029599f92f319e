"""Read and write text log files.

Lines end at LF, CR or CRLF. A leading byte order mark (BOM) is dropped, and invalid UTF-8 is
replaced with U+FFFD. Files with a lowercase ``.gz``, ``.bz2``, ``.deflate``, ``.snappy`` or
``.lz4`` extension are decompressed; all others are read as plain text. Files and directories under
an input path are skipped if their names start with ``_`` or ``.``. A missing input or a compressed
file that cannot be fully decompressed raises an error.

Spark's built-in text reader handles regular and gzip files. The rest are *irregular* and read with
``read_file_lines``, because the built-in reader silently skips corrupt data in the other
compression formats and misdetects some plain text files as compressed.
"""

import logging
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, cached_property, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    instr,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    substring_index,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from subtrail.functions.fields import evaluate_once
from subtrail.operators.numbering import with_group_row_number
from subtrail.operators.ordering import range_sort
from subtrail.settings import get_shuffle_partitions
from subtrail.sources import files
from subtrail.sources.files import ANY_AGE, STRICT
from subtrail.sources.task_files import read_file_lines

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Extensions that Spark maps to a compression codec (case-insensitive).
_SPARK_EXTENSIONS = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")

_MAX_NAMED_FILES = 20

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_GLOB_SYMBOL = r"[*?\[\]{}\\]"
_UNESCAPED_GLOB_START = r"(?<!\\)[*?\[{]"
_COMMA_OUTSIDE_BRACES = r",(?![^{]*})"


def read_lines(
    spark: SparkSession,
    inputs: str | Sequence[str],
    *,
    recursive: bool = True,
    with_path: bool = False,
) -> DataFrame:
    """Read files, directories and glob patterns into a DataFrame with one row per ``line``.

    ``inputs`` is a list or a comma-separated string. Inputs are unioned, so a file matched by two
    of them is read twice.

    ``with_path`` adds a ``file_path`` column, with some per-row overhead. The path starts at the
    input's last literal segment: both ``logs/east`` and ``logs/east/*.gz`` give ``east/a.gz``.
    """
    groups = _group_inputs(spark, inputs, recursive)
    metadata_cols = ["file_path"] if with_path else []
    return reduce(DataFrame.union, (group.read(metadata_cols) for group in groups))


def read_numbered_lines(spark: SparkSession, inputs: str | Sequence[str]) -> DataFrame:
    """Read lines like ``read_lines``, adding ``file_path`` and a 1-based ``line_no`` per file.

    ``input_no`` distinguishes files from different inputs that have the same ``file_path``.
    """
    scans = (
        group.read(["file_path", "split_start"]).withColumn("input_no", lit(input_no))
        for input_no, group in enumerate(_group_inputs(spark, inputs))
    )
    lines = reduce(DataFrame.union, scans)
    file_key = ["input_no", "file_path"]
    numbered = with_group_row_number(
        lines, "line_no", within=file_key, piece=col("split_start")
    )
    return numbered.drop("split_start")


def stream_lines(
    spark: SparkSession, landing: str, max_files: int | None = None
) -> DataFrame:
    """Stream the files that arrive under ``landing``, with one row per ``line``.

    Each micro-batch reads at most ``max_files`` files. Files ending in ``._COPYING_`` are still
    being written and are skipped: Hadoop renames them on completion, so reading them early would
    count them twice. Such files are logged as warnings when the stream starts.

    If thousands of files arrive at a time, run the stream under ``file_stream_settings``.
    """
    (group,) = _group_inputs(spark, [landing])
    return group.stream(
        ANY_AGE | ({"maxFilesPerTrigger": max_files} if max_files else {})
    )


def read_partitioned_lines(
    spark: SparkSession, root: str, partition_schema: str
) -> DataFrame:
    """Read lines and partition columns from text files in Hive-style ``name=value`` directories.

    ``partition_schema`` is a DDL string such as ``"run_id bigint"``. Filters on these columns
    prune partitions.
    """
    if files.exists(spark, root) and not files.children(spark, root):
        return spark.createDataFrame([], f"{partition_schema}, line string")
    scan = (
        spark.read.options(**STRICT)
        .schema(f"value string, {partition_schema}")
        .text(root)
    )
    lines = scan.withColumn("line", make_valid_utf8("value"))
    if files.list_scanned_uris(scan).filter(_is_irregular("path")).isEmpty():
        return lines.drop("value")
    is_irregular = _is_irregular("_metadata.file_path")
    listing = spark.read.load(
        root, "binaryFile", f"{_LISTING_SCHEMA}, {partition_schema}", **STRICT
    )
    fallback_df = read_file_lines(
        listing.filter(is_irregular).select("path", *scan.columns[1:])
    )
    return lines.filter(~is_irregular).drop("value").union(fallback_df)


def write_lines(
    lines: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write the ``line`` column to new text files that round-trip through ``read_lines``.

    Nulls are written as empty lines. A line that starts with U+FEFF is preceded by an empty line,
    which jobs ignore, so that the character is not mistaken for a BOM at the start of a file.
    The output is partitioned into ``name=value`` directories by ``partition_cols``.
    """
    line = col("line")
    text = when(line.startswith(BYTE_ORDER_MARK), concat(lit("\n"), line)).otherwise(
        line
    )
    with files.new_output(lines.sparkSession, path) as staging_path:
        lines.select(*partition_cols, text).write.partitionBy(*partition_cols).text(
            staging_path
        )


def write_partitioned_lines(
    lines: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    order: Sequence[Column | str],
) -> None:
    """Range-sort and write the ``line`` column so it round-trips via ``read_partitioned_lines``.

    Readers strip a leading BOM, so an extra one is prepended if a file's first line starts with
    U+FEFF.
    """
    # Set the partition count explicitly. Otherwise Spark would assign many small directories to a
    # single task, which creates files slowly.
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    sorted_df = range_sort(
        lines, [*partition_cols, *order], num_partitions, split_ties=True
    )
    line = col("line")
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    if not lines.filter(has_bom).isEmpty():
        sorted_df = _with_first_row_flag(sorted_df, partition_cols)
        line = when(has_bom & col("opens_file"), concat(lit(BYTE_ORDER_MARK), line))
        line = line.otherwise(col("line"))
    sorted_df.select(*partition_cols, line.alias("line")).write.partitionBy(
        *partition_cols
    ).text(root)


def split_inputs(inputs: str) -> list[str]:
    """Split a comma-separated list of paths, ignoring commas inside glob braces (``{a,b}``)."""
    return [path for path in re.split(_COMMA_OUTSIDE_BRACES, inputs) if path]


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that a file name is matched literally."""
    return re.sub(_GLOB_SYMBOL, r"\\\g<0>", name)


class _InputGroup:
    """Input paths under the same ``parent`` that share a batch or streaming scan."""

    def __init__(
        self, spark: SparkSession, parent: str, paths: list[str], recursive: bool
    ) -> None:
        self._spark = spark
        self._paths = paths
        self._recursive = recursive
        self._parent = parent.rstrip("/") + "/"
        self._escaped_parent = files.uri_location(spark, parent).rstrip("/") + "/"
        self._relative = _substring_after(self._escaped_parent, "_metadata.file_path")

    def read(self, metadata_cols: list[str]) -> DataFrame:
        """Read ``metadata_cols`` (any of ``file_path``, ``split_start``) followed by ``line``."""
        scan = self._load(self._spark.read, "text", "value string")
        in_progress = self._unlisted_files(scan)
        listings = [] if in_progress.isEmpty() else [in_progress]
        # A path filter prunes files before they are opened, but is also evaluated for every row,
        # so add each filter only if there are files to exclude.
        uris = files.list_scanned_uris(scan)
        if not uris.filter(
            _has_hidden_segment(_substring_after(self._escaped_parent, "path"))
        ).isEmpty():
            scan = self._visible(scan)
        if not uris.filter(_is_irregular("path")).isEmpty():
            scan = scan.filter(~_is_irregular("_metadata.file_path"))
            listings.append(self._irregular_files(self._spark.read))
        fallback_dfs = (
            read_file_lines(df.select("path", *metadata_cols)) for df in listings
        )
        return reduce(DataFrame.union, fallback_dfs, self._lines(scan, metadata_cols))

    def stream(self, options: dict[str, str | int]) -> DataFrame:
        in_progress = self._unlisted_files(
            self._load(self._spark.read, "text", "value string")
        )
        for row in in_progress.take(_MAX_NAMED_FILES):
            log.warning("%s is left out until it has its final name", row.path)
        scan = self._load(
            self._spark.readStream.options(**options), "text", "value string"
        )
        regular = self._visible(scan).filter(~_is_irregular("_metadata.file_path"))
        # With maxFilesPerTrigger, both sources must count the same files toward the limit.
        glob_options = (
            {}
            if "maxFilesPerTrigger" in options
            else {"pathGlobFilter": _irregular_name_glob()}
        )
        irregular = self._irregular_files(
            self._spark.readStream.options(**options, **glob_options)
        )
        return self._lines(regular, []).union(read_file_lines(irregular.select("path")))

    def _load(
        self, reader: DataFrameReader | DataStreamReader, file_format: str, schema: str
    ) -> DataFrame:
        path = self._paths if len(self._paths) > 1 else self._paths[0]
        return reader.load(
            path, file_format, schema, **STRICT, recursiveFileLookup=self._recursive
        )

    def _unlisted_files(self, scan: DataFrame) -> DataFrame:
        metadata = {
            "file_path": _substring_after(self._parent, "path"),
            "split_start": lit(0),
        }
        in_progress = files.find_in_progress_files(
            scan, self._paths, self._recursive
        ).withColumns(metadata)
        return in_progress.filter(~_has_hidden_segment(col("file_path")))

    def _irregular_files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        listing = self._visible(self._load(reader, "binaryFile", _LISTING_SCHEMA))
        return listing.filter(_is_irregular("_metadata.file_path")).withColumns(
            self._origin
        )

    def _lines(self, scan: DataFrame, metadata_cols: list[str]) -> DataFrame:
        line = evaluate_once(make_valid_utf8("value")).alias("line")
        return scan.select(
            *(self._origin[name].alias(name) for name in metadata_cols), line
        )

    @cached_property
    def _origin(self) -> dict[str, Column]:
        # A plus sign is literal in a URI, but url_decode would decode it as a space.
        decoded = url_decode(replace(self._relative, lit("+"), lit("%2B")))
        file_path = when(self._relative.contains("%"), decoded).otherwise(
            self._relative
        )
        return {
            "file_path": file_path,
            "split_start": col("_metadata.file_block_start"),
        }

    def _visible(self, scan: DataFrame) -> DataFrame:
        # Spark skips most hidden paths itself, except names that contain "=" or are matched by
        # the directory part of a glob.
        may_be_hidden = _has_hidden_segment(col("_metadata.file_path"))
        return scan.filter(
            when(may_be_hidden, ~_has_hidden_segment(self._relative)).otherwise(True)
        )


def _group_inputs(
    spark: SparkSession, inputs: str | Sequence[str], recursive: bool = True
) -> list[_InputGroup]:
    """Group inputs into shared scans, so that long lists of paths stay cheap to read.

    A scan reads each file once, so only distinct sibling paths, which cannot overlap, are grouped.
    """
    paths = split_inputs(inputs) if isinstance(inputs, str) else inputs
    if not paths:
        raise ValueError("at least one input path is needed")
    groups, path_counts = defaultdict(list), Counter()
    for path in (files.qualify_path(spark, path) for path in paths):
        prefix, *pattern = re.split(_UNESCAPED_GLOB_START, path, maxsplit=1)
        base_path = prefix[: prefix.rindex("/") + 1] if pattern else prefix
        parent = files.get_parent_path(spark, re.sub(r"\\(.)", r"\1", base_path))
        path_counts[path] += 1
        groups[parent, path_counts[path], path if pattern else None].append(path)
    return [
        _InputGroup(spark, key[0], members, recursive)
        for key, members in groups.items()
    ]


def _has_hidden_segment(path: Column) -> Column:
    return path.contains("/_") | path.contains("/.")


def _substring_after(prefix: str, path_col: str) -> Column:
    return substr(path_col, instr(path_col, prefix) + len(prefix))


@cache
def _is_irregular(uri: str) -> Column:
    name = substring_index(uri, "/", -1)
    extension = substring_index(name, ".", -1)
    has_unsafe_codec = (
        name.contains(".")
        & (extension != "gz")
        & lower(extension).isin(*_SPARK_EXTENSIONS)
    )
    # Hadoop's local file system cannot open a file that has a colon in its name.
    return has_unsafe_codec | (name.contains(":") & col(uri).startswith("file:"))


def _irregular_name_glob() -> str:
    """Build a glob pattern that matches every irregular file name."""
    extensions = (extension for extension in _SPARK_EXTENSIONS if extension != "gz")
    case_insensitive = (
        "".join(f"[{char}{char.upper()}]" for char in ext) for ext in extensions
    )
    return (
        "{*:*,"
        + ",".join(f"*.{ext}" for ext in ["G[zZ]", "gZ", *case_insensitive])
        + "}"
    )


def _with_first_row_flag(
    sorted_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Flag each task's first row per output partition. A window function would undo the sort."""

    def flag_first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = pa.array([""])
        for batch in batches:
            previous_keys = pa.concat_arrays([last_key, batch["folder"][:-1]])
            last_key = batch["folder"][-1:]
            yield batch.append_column(
                "opens_file", pc.not_equal(batch["folder"], previous_keys)
            )

    row_id = monotonically_increasing_id()
    partition_key = to_json(struct(*partition_cols))
    df = sorted_df.select(
        *partition_cols, "line", row_id.alias("place"), partition_key.alias("folder")
    )
    flagged_df = df.mapInArrow(
        flag_first_rows, df.withColumn("opens_file", lit(True)).schema
    )
    return flagged_df.sortWithinPartitions(*partition_cols, "place")
