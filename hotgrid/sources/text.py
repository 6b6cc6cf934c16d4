"""Headerless delimited text: the file formats of the original batch jobs.

Points and rectangles come as tab-separated files with the geometry text in
the first field; trips come as semicolon-separated files with the pickup
time in field 1 and the '(x,y)' pickup point in field 5. Every field is read
as a string with a declared schema, never inferred, and parsed once.

The writers produce the result files: quoted CSV rows, plain lines and the
two-line count report, always replacing earlier output.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hotgrid.sources.tables import with_point, with_rect, with_trip_fields, keep_valid


def _string_schema(n_fields: int) -> StructType:
    return StructType([StructField(f"_c{i}", StringType()) for i in range(n_fields)])


def read_delimited(spark: SparkSession, path: str, sep: str, n_fields: int) -> DataFrame:
    """Headerless text with ``n_fields`` string columns _c0.._c{n-1}.

    Missing trailing fields read as null; white space is kept as found.
    """
    return (
        spark.read.schema(_string_schema(n_fields))
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_points(spark: SparkSession, path: str, sep: str = "\t", on_error: str = "drop") -> DataFrame:
    """(location, x, y) from a tab-separated point file, 'x,y' in the first field."""
    raw = read_delimited(spark, path, sep, 1).withColumnRenamed("_c0", "location")
    df = with_point(raw, "location")
    return keep_valid(df, F.col("x").isNotNull(), on_error, "point", F.col("location"))


def read_rectangles(spark: SparkSession, path: str, sep: str = "\t", on_error: str = "drop") -> DataFrame:
    """(rectangle, xmin, ymin, xmax, ymax) from a tab-separated rectangle file."""
    raw = read_delimited(spark, path, sep, 1).withColumnRenamed("_c0", "rectangle")
    df = with_rect(raw, "rectangle")
    return keep_valid(df, F.col("xmin").isNotNull(), on_error, "rectangle", F.col("rectangle"))


def read_trips(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    time_field: int = 1,
    point_field: int = 5,
    on_error: str = "drop",
) -> DataFrame:
    """(pickup_ts, x, y) from a semicolon-separated trip file."""
    n = max(time_field, point_field) + 1
    raw = read_delimited(spark, path, sep, n).select(
        F.col(f"_c{time_field}").alias("pickup_datetime"), F.col(f"_c{point_field}").alias("pickup_point")
    )
    df = with_trip_fields(raw)
    valid = F.col("x").isNotNull() & F.col("pickup_ts").isNotNull()
    df = keep_valid(df, valid, on_error, "trip", F.concat_ws(";", "pickup_datetime", "pickup_point"))
    return df.select("pickup_ts", "x", "y")


def write_result(df: DataFrame, path: str) -> None:
    """Headerless CSV, replacing earlier output. Values with commas are quoted
    (so a rectangle text comes out in double quotes); white space is kept."""
    (
        df.write.mode("overwrite")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_lines(lines: DataFrame, path: str, order_col: str = "line_no", line_col: str = "line") -> None:
    """Write preformatted lines in ``order_col`` order, replacing earlier output.

    A global sort range-partitions the rows, and part files are numbered in
    partition order, so reading the folder's files in name order gives the
    lines in order.
    """
    lines.orderBy(order_col).select(line_col).write.mode("overwrite").text(path)


def count_report_lines(counts: DataFrame, name_col: str = "query", count_col: str = "n_rows") -> DataFrame:
    """Two lines per count, the name then the number: (name, line_no, line)."""
    return counts.select(
        F.col(name_col),
        F.inline(
            F.array(
                F.struct(F.lit(1).cast("bigint").alias("line_no"), F.col(name_col).alias("line")),
                F.struct(F.lit(2).cast("bigint").alias("line_no"), F.col(count_col).cast("string").alias("line")),
            )
        ),
    )


def write_count_report(counts: DataFrame, path: str, name_col: str = "query", count_col: str = "n_rows") -> None:
    """Write a one-row count as the two-line report: query name, then count."""
    write_lines(count_report_lines(counts, name_col, count_col), path)


def write_report(spark: SparkSession, name: str, count: int, path: str) -> None:
    """Write a known count as the two-line report, in one small task."""
    lines = spark.range(0, 1, 1, 1).select(F.explode(F.array(F.lit(name), F.lit(str(count)))).alias("line"))
    lines.write.mode("overwrite").text(path)


def write_many(runs: list[list[tuple[DataFrame, str]]], writer=None, threads: int = 8) -> None:
    """Write the small results of several runs with ``writer(df, path)``, by
    default :func:`write_lines`. Runs go side by side, the writes of a run in
    order; a failed write ends its run, and is raised when all runs ended."""
    writer = writer or write_lines

    def in_order(writes: list[tuple[DataFrame, str]]) -> None:
        for df, path in writes:
            writer(df, path)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        done = [pool.submit(in_order, writes) for writes in runs]
    for run in done:
        run.result()
