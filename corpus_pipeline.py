"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
See the operator docstrings for edge cases. In short: the first stage drops null and empty texts,
the second removes duplicate rows, rows without an id pass through, long texts are not truncated,
extra columns are preserved until packing, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from subtrail.llm.decontamination import drop_contaminated
from subtrail.llm.language import filter_by_language_confidence, train_language_model
from subtrail.llm.near_dedup import drop_near_duplicates
from subtrail.llm.packing import pack_documents
from subtrail.llm.queries import END_OF_DOCUMENT, default_tokenizer, read_table
from subtrail.llm.secret_scan import redact_secrets
from subtrail.session import start_session
from subtrail.sources import files
from subtrail.sources.scratch import materialize, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-confidence documents.

    If no document is labelled, the model has no languages and the result is empty.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the dataset's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` if present. No rows are dropped."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into sequences and training steps, one row per segment."""
    return pack_documents(docs, default_tokenizer(), end_id=END_OF_DOCUMENT)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_class),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "dataset", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("result", help="the new folder for the packed pieces")
    args = parser.parse_args()
    spark = start_session()
    with scratch_scope(), files.new_output(spark, args.result) as staging_path:
        run(spark, args.dataset).write.parquet(staging_path)


if __name__ == "__main__":
    main()
