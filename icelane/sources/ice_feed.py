"""Parse the ice feed: CSV files that each cover one region and calendar month over many years.

The files have inconsistent headers and are often malformed, so each is parsed using its own header
and bad content never fails a job. Blank lines and lines that start with '#' are ignored, and the
first remaining line is the header. The first columns whose names contain "year" and "extent" are
used. The month is taken from the file name, because the month column is often wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icelane.functions import csv_text
from icelane.method import MAX_EXTENT, MIN_EXTENT, BASELINE_YEARS, YearRange
from icelane.operators.keyed import get_latest_records
from icelane.session import get_parallelism
from icelane.sources.catalog import EXTENT_TYPE, ICE_EXTENT

# Matches a feed file name and captures the month.
FILE_NAME_PATTERN = r"^N_(0[1-9]|1[0-2])_extent_v4\.0\.csv\z"

# Deduplication order: for each region, year and month, keep the record that sorts last by these.
PRECEDENCE_COLUMNS = ("fetched_at", "file_id", "line_no")

_FILE_COLUMNS = ("file_id", "region", "fetched_at", "month", "unusable")
_HEADER_COLUMNS = ("year_header", "extent_header")


def _with_headers(files_df: DataFrame) -> DataFrame:
    month = F.nullif(
        F.regexp_extract("file_name", FILE_NAME_PATTERN, 1), F.lit("")
    ).cast("int")
    body, header = F.col("body"), F.col("header")
    return (
        files_df.withColumns(
            {"month": month, "header": csv_text.first_content_line(body)}
        )
        .withColumn(
            "header", F.expr("IF(month IS NOT NULL AND header != '', header, NULL)")
        )
        .withColumn("header", csv_text.fields_of(header))
        .withColumns(
            {
                "year_at": csv_text.find_column_index(header, "year"),
                "extent_at": csv_text.find_column_index(header, "extent"),
                "header_no": csv_text.first_content_line_no(body),
            }
        )
        .selectExpr(
            "*",
            "size(header) AS header_size",
            "get(header, year_at) AS year_header",
            "get(header, extent_at) AS extent_header",
            """CASE WHEN month IS NULL THEN 'bad_name'
                    WHEN body IS NULL THEN 'missing'
                    WHEN header IS NULL THEN 'empty'
                    WHEN year_at < 0 OR extent_at < 0 THEN 'no_columns' END AS unusable""",
        )
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per data line, plus one row per file with a null `line_no`.

    Each line of a usable file has either a rejection `reason` or a `year` and an `extent`. For an
    unusable file, `unusable` gives the cause. Files are repartitioned by `file_id` first, because
    parsing costs far more than shuffling them; later per-file steps then need no shuffle.
    """
    line = F.col("line")
    parsable_body = F.expr("IF(header IS NULL, NULL, body)")
    lines_df = (
        _with_headers(
            files_df.repartition(get_parallelism(files_df.sparkSession), "file_id")
        )
        .select(
            "*",
            F.posexplode_outer(csv_text.split_lines(parsable_body)).alias(
                "index", "line"
            ),
        )
        .filter(line.isNull() | csv_text.has_content(line))
        .withColumn("line_no", F.expr("IF(index >= header_no, index + 1, NULL)"))
        .withColumn("fields", csv_text.fields_of(line))
        .selectExpr(
            "*",
            "get(fields, year_at) AS year_text",
            "get(fields, extent_at) AS extent_text",
        )
        .withColumns(
            {
                name: csv_text.unquote(F.col(name))
                for name in ("year_text", "extent_text")
            }
        )
        .withColumns(
            {
                name: csv_text.number_in(F.col(f"{name}_text"))
                for name in ("year", "extent")
            }
        )
        .selectExpr(
            "*",
            "line_no IS NOT NULL AND unusable IS NULL AS judged",
            f"""CASE WHEN size(fields) > header_size THEN 'too_many_fields'
                     WHEN try_cast(year AS INT) IS NULL THEN 'bad_year'
                     WHEN extent IS NULL OR abs(extent) = double('inf') THEN 'bad_extent'
                     WHEN extent <= {MIN_EXTENT} OR extent >= {MAX_EXTENT} THEN 'out_of_range'
                END AS reason""",
        )
    )
    # The `inline` generator blocks predicate pushdown, which would re-evaluate the parsing.
    result_expr = """inline(array(named_struct(
        'reason', IF(judged, reason, NULL),
        'line', IF(judged AND reason IS NOT NULL, line, NULL),
        'year', IF(judged AND reason IS NULL, try_cast(year AS INT), NULL),
        'extent', extent,
        'extent_text', extent_text)))"""
    return lines_df.selectExpr(*_FILE_COLUMNS, *_HEADER_COLUMNS, "line_no", result_expr)


def with_anomalies(
    lines_df: DataFrame, baseline_years: YearRange = BASELINE_YEARS
) -> DataFrame:
    """Add `anomaly` against each file's baseline mean, plus extent and anomaly rounded for storage.

    Stored values are rounded from the source text as decimals, since a double can fall on the wrong
    side of a rounding tie. Each window partition is one file, which already fit in a single row.
    """

    def baseline_mean(column: str) -> Column:
        baseline_extent = F.when(baseline_years.holds(), F.col(column))
        return F.avg(baseline_extent).over(Window.partitionBy("file_id"))

    exact_extent_expr = (
        "IF(year IS NULL, NULL, try_cast(extent_text AS DECIMAL(18, 16)))"
    )
    return (
        lines_df.withColumn("exact_extent", F.expr(exact_extent_expr))
        .withColumns(
            {
                "normal": baseline_mean("extent"),
                "exact_normal": baseline_mean("exact_extent"),
            }
        )
        .withColumns(
            {
                "anomaly": F.expr("extent - normal"),
                "extent_mkm2": F.expr("exact_extent").cast(EXTENT_TYPE),
                "anomaly_mkm2": F.expr("exact_extent - exact_normal").cast(EXTENT_TYPE),
            }
        )
        .drop("extent_text", "exact_extent", "normal", "exact_normal")
    )


def filter_valid_records(lines_df: DataFrame) -> DataFrame:
    """Return the lines that contain a valid observation."""
    return lines_df.filter("year IS NOT NULL")


def newest_records(candidates: DataFrame) -> DataFrame:
    """Deduplicate by region, year and month, keeping the last record of the latest fetch."""
    return get_latest_records(candidates, ICE_EXTENT.key, PRECEDENCE_COLUMNS)


def filter_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines of usable files that failed validation."""
    return lines_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line"
    )


def summarize_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, matched raw headers, and line and record counts."""
    return (
        lines_df.groupBy("file_id", "unusable", *_HEADER_COLUMNS)
        .agg(F.expr("count(line_no) AS data_lines"), F.expr("count(year) AS records"))
        .withColumn(
            "status", F.expr("coalesce(unusable, IF(records = 0, 'no_records', 'ok'))")
        )
        .drop("unusable")
    )
