"""Helpers for passing texts and models to Python code running on executors."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from subtrail.llm.arrays import Texts
from subtrail.llm.columns import text_bytes


def map_texts(func: Callable[[Texts], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to texts in batches of about 1 MB, producing one value per document."""

    @arrow_udf(result_type)
    def map_batches(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for texts in Texts.of(column).portions()])

    return map_batches(text_bytes())


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
