"""Build Spark literals and DataFrames from small Python values without starting Python workers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Record = Mapping[str, object]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time as a timestamp_ntz literal, regardless of session time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def explode_records(records: Iterable[Record], schema: StructType | str) -> Column:
    """Return a generator that explodes each row once per literal record, adding its fields."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_json = json.dumps(list(records), default=str)
    return F.inline(
        F.from_json(F.lit(records_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    )


def create_seed_table(
    spark: SparkSession, records: Iterable[Record], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal records, such as a manually maintained series.

    Omitted fields are null.
    """
    return spark.range(1, numPartitions=1).select(explode_records(records, schema))
