"""Reader for Parquet tables produced outside this library."""

from pyspark.sql import DataFrame, SparkSession

from subtrail.sources.files import STRICT


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with the given schema, failing on missing columns instead of reading nulls."""
    stored_columns = spark.read.options(**STRICT).parquet(path).columns
    df = spark.read.options(**STRICT).schema(schema).parquet(path)
    missing_columns = [name for name in df.columns if name not in stored_columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df
