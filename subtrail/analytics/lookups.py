"""Batch lookups, where each request has a row key and a range ``from_ms <= ts_ms < until_ms``.

Joining requests to versions on the key would pair each request for a hot key with all of that
key's versions. Instead, request bounds and versions are sorted into one timeline, and a running
count, bucketed by hour, assigns each a position (``place``). A request then resolves to a range of
positions, so the cost scales with the input and output sizes rather than their product.

The history is scanned once, filtered to the requested keys and time ranges. Positions are computed
from keys and timestamps only, and values are joined to the results last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    stack,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from subtrail.functions.times import floor_div, hour_number
from subtrail.operators.joins import (
    MAX_PUSHED_KEYS,
    SizedLookup,
    lookup_join,
    scan_salt_source,
    prefilter_by_keys,
)
from subtrail.operators.ordering import with_running_total
from subtrail.operators.records import LOG_FAMILY, LOG_QUALIFIER
from subtrail.operators.versions import (
    COLUMN_KEY,
    MAX_VERSIONS,
    VERSION_KEY,
    filter_log_cells,
    merge_loads,
)
from subtrail.sources.scratch import materialize

# Supported request types. Other types are ignored.
READ = "read"
ERASE = "erase"

_EARLIEST_MS = -(2**63)
_LATEST_MS = 2**63 - 1

# Number of consecutive versions per page when joining requests to versions.
_PAGE_SIZE = 32
_CHAPTER_PAGES = 1024


def filter_by_request_type(requests: DataFrame, request_type: str) -> DataFrame:
    """Return the requests whose type exactly matches ``request_type``."""
    return requests.filter(col("request_type") == request_type)


def range_lookup(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest ``max_versions`` visible versions per column in each request's range.

    A null bound is treated as unbounded, and a null ``max_versions`` defaults to ``MAX_VERSIONS``.
    """
    limit = coalesce("max_versions", lit(MAX_VERSIONS)).alias("wanted")
    queries = _with_inclusive_span(requests).select(
        "request_id", "row_key", "span.*", limit
    )
    queries = queries.filter(col("wanted") > 0)
    versions = _store_versions(_filter_requested_cells(cells, queries))

    salt_source = col("request_id")
    columns = versions.narrowed(versions.table.select(*COLUMN_KEY).distinct())
    queries = lookup_join(queries.distinct(), columns, ["row_key"], spread=salt_source)
    endpoints = stack(lit(2), lit(False), "first_ms", lit(True), "last_ms")
    bounds = queries.select(
        "request_id", *COLUMN_KEY, "wanted", endpoints.alias("is_end", "ts_ms")
    )
    bounds = materialize(bounds, "request-bounds")
    bound_index, version_index = _build_timeline(versions.table, bounds)

    first_in_range = col("place") + when(col("is_version"), 0).otherwise(1)
    first_in_limit = col("place") - col("wanted") + 1
    position_ranges = (
        lookup_join(bounds, bound_index, VERSION_KEY, spread=salt_source)
        .groupBy("request_id", *COLUMN_KEY)
        .agg(
            F.max(when(col("is_end"), first_in_limit).otherwise(first_in_range)).alias(
                "oldest"
            ),
            F.max("place").alias("newest"),
        )
        .filter(col("oldest") <= col("newest"))
    )
    paged = version_index.narrowed(
        version_index.table.withColumn("page", _page_number("place"))
    )
    version_no = (col("newest") - col("place") + 1).cast("int").alias("version_no")
    matches = (
        lookup_join(
            _explode_pages(position_ranges),
            paged,
            [*COLUMN_KEY, "page"],
            spread=salt_source,
        )
        .filter(col("place").between(col("oldest"), col("newest")))
        .select("request_id", *VERSION_KEY, version_no)
    )
    results = lookup_join(matches, versions, VERSION_KEY, spread=salt_source)
    return results.select(
        "request_id", "family", "qualifier", "version_no", "ts_ms", "value"
    )


def as_of_lookup(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest log record and the number of versions before each request's ``until_ms``."""
    bounds = requests.select(
        "request_id",
        "row_key",
        lit(LOG_FAMILY).alias("family"),
        lit(LOG_QUALIFIER).alias("qualifier"),
        _inclusive_end_ms().alias("ts_ms"),
    )
    spans = bounds.dropna().withColumns(
        {"first_ms": lit(_EARLIEST_MS), "last_ms": col("ts_ms")}
    )
    versions = _store_versions(_filter_requested_cells(filter_log_cells(cells), spans))
    bound_index, version_index = _build_timeline(versions.table, spans)

    salt_source = col("request_id")
    positions = lookup_join(
        bounds.distinct(), bound_index, VERSION_KEY, "left", spread=salt_source
    ).drop("ts_ms")
    matches = lookup_join(
        positions, version_index, [*COLUMN_KEY, "place"], "left", spread=salt_source
    )
    results = lookup_join(matches, versions, VERSION_KEY, "left", spread=salt_source)
    versions_before = zeroifnull("place").alias("versions_before")
    return results.select("request_id", "ts_ms", "value", versions_before)


def covered_times(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct ``row_key`` and ``ts_ms`` of cells within any request's time range.

    Uses a sweep line: a timestamp is covered if more ranges have started than ended by that time.
    """
    spans = _with_inclusive_span(requests)
    deltas = stack(lit(2), "span.first_ms", lit(1), "until_ms", lit(-1))
    bounds = spans.select(
        "row_key", deltas.alias("ts_ms", "change"), lit(False).alias("stored")
    )
    timestamps = _filter_requested_cells(
        cells.select("row_key", "ts_ms"), spans.select("row_key", "span.*")
    ).select("row_key", "ts_ms", lit(0).alias("change"), lit(True).alias("stored"))
    points = (
        timestamps.unionByName(bounds.dropna())
        .groupBy("row_key", "ts_ms")
        .agg(F.sum("change").alias("change"), bool_or("stored").alias("stored"))
    )
    coverage = with_running_total(
        points,
        "open_spans",
        col("change"),
        within=["row_key"],
        block=hour_number(col("ts_ms")),
        order=col("ts_ms"),
    )
    return coverage.filter(col("stored") & (col("open_spans") > 0)).select(
        "row_key", "ts_ms"
    )


def _filter_requested_cells(cells: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep cells between the minimum ``first_ms`` and maximum ``last_ms`` for their row key."""
    bound_aggs = F.min("first_ms").alias("_from"), F.max("last_ms").alias("_to")
    time_bounds = SizedLookup.store(
        spans.groupBy("row_key").agg(*bound_aggs), "requested-spans"
    )
    # Skip the prefilter for mid-sized lookups: the broadcast join drops other keys just as early.
    if time_bounds.count <= MAX_PUSHED_KEYS or not time_bounds.fits_broadcast():
        cells = prefilter_by_keys(cells, time_bounds, ["row_key"])
    joined = lookup_join(
        cells, time_bounds, ["row_key"], spread=scan_salt_source("ts_ms")
    )
    return joined.filter(col("ts_ms").between(col("_from"), col("_to"))).select(
        cells.columns
    )


def _store_versions(cells: DataFrame) -> SizedLookup:
    return SizedLookup.store(
        merge_loads(cells).select(*VERSION_KEY, "value"), "requested-versions"
    )


def _inclusive_end_ms() -> Column:
    """Convert the exclusive ``until_ms`` to an inclusive upper bound, or null on underflow."""
    until = col("until_ms")
    return when(until.isNull(), _LATEST_MS).otherwise(try_subtract(until, lit(1)))


def _with_inclusive_span(requests: DataFrame) -> DataFrame:
    """Add inclusive time bounds as ``span``, dropping requests with a null key or empty range."""
    start_ms = coalesce("from_ms", lit(_EARLIEST_MS))
    span = struct(start_ms.alias("first_ms"), _inclusive_end_ms().alias("last_ms"))
    valid = requests.filter(
        col("row_key").isNotNull() & (start_ms <= _inclusive_end_ms())
    )
    return valid.withColumn("span", span)


def _build_timeline(
    versions: DataFrame, bounds: DataFrame
) -> tuple[SizedLookup, SizedLookup]:
    """Return position lookups for the distinct request bounds and for the versions.

    In both, ``place`` counts the column's versions up to and including that timestamp. The bounds
    lookup also has ``is_version``, which is true when a bound coincides with a version.
    """

    def with_version_flag(points: DataFrame, is_version: bool) -> DataFrame:
        return points.select(*VERSION_KEY, lit(is_version).alias("is_version"))

    points = (
        with_version_flag(versions, True)
        .union(with_version_flag(bounds, False))
        .groupBy(*VERSION_KEY)
        .agg(
            F.max("is_version").alias("is_version"),
            (~F.min("is_version")).alias("is_bound"),
        )
    )
    positions = with_running_total(
        points,
        "place",
        col("is_version").cast("long"),
        within=COLUMN_KEY,
        block=hour_number(col("ts_ms")),
        order=col("ts_ms"),
    )
    timeline = SizedLookup.store(positions, "timeline")
    bound_index = timeline.table.filter("is_bound").select(
        *VERSION_KEY, "place", "is_version"
    )
    version_index = timeline.table.filter("is_version").select(*VERSION_KEY, "place")
    return timeline.narrowed(bound_index), timeline.narrowed(version_index)


def _explode_pages(ranges: DataFrame) -> DataFrame:
    """Explode position ranges into one row per page, in two steps to keep the arrays small."""
    last_page = _page_number("newest")
    chunk_starts = sequence(_page_number("oldest"), last_page, lit(_CHAPTER_PAGES))
    pages = sequence("chapter", least(col("chapter") + (_CHAPTER_PAGES - 1), last_page))
    return ranges.withColumn("chapter", explode(chunk_starts)).withColumn(
        "page", explode(pages)
    )


def _page_number(position_col: str) -> Column:
    return floor_div(col(position_col), _PAGE_SIZE)
