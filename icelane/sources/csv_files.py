"""Lossless RFC 4180-style CSV export and import, for exchanging data with other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from icelane.sources.filesystem import Location, require_safe_to_overwrite

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, which makes the files non-splittable, so cap their size.
MAX_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, folder: Location, mode: str = "overwrite") -> None:
    """Write CSV files with a header. Nulls become empty fields, and empty strings are quoted."""
    writer = df.write.options(maxRecordsPerFile=MAX_ROWS_PER_FILE, **_CSV_OPTIONS)
    writer.csv(require_safe_to_overwrite(df.sparkSession, folder, ".csv"), mode=mode)


def read_csv(
    spark: SparkSession, folder: Location, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv`, failing on a mismatched header or a malformed row."""
    # Set `nullValue` to a sentinel that never occurs, so that `""` is not also read as null.
    reader = spark.read.options(
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue="\0",
        **_CSV_OPTIONS,
    )
    return reader.csv(str(folder), schema=schema)
