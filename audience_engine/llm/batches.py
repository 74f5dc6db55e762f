"""Running a task over Arrow batches whose results keep the id column's own type."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_batches(source: DataFrame, task: Callable, kept: list[str], added: str, **options) -> DataFrame:
    """Apply ``task(batches, schema=..., **options)``; it returns the columns ``kept`` and those of the DDL text ``added``."""
    fields = [T.StructField(name, source.schema[name].dataType) for name in kept]
    schema = T.StructType(fields + T.StructType.fromDDL(added).fields)
    return source.mapInArrow(partial(task, schema=to_arrow_schema(schema), **options), schema)
