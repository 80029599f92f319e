"""Run a corpus operator on a dataset, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from subtrail.llm import queries
from subtrail.session import start_session
from subtrail.sources import files
from subtrail.sources.scratch import scratch_scope

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_id,
        queries.near_duplicates,
        queries.suffix_array_dedup,
        queries.passage_dedup,
        queries.benchmark_contamination,
        queries.secret_scan,
        queries.chat_perspectives,
        queries.tiered_packing,
        queries.balanced_shards,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m subtrail.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "dataset", help="the folder of documents.parquet and the other tables"
    )
    parser.add_argument("result", help="the new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session()
    with scratch_scope(), files.new_output(spark, args.result) as staging_dir:
        QUERIES[args.query](spark, args.dataset).write.parquet(staging_dir)


if __name__ == "__main__":
    main()
