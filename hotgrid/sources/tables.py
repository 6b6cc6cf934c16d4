"""Readers that turn raw spatial tables into typed, validated DataFrames.

Raw tables keep geometry and time as text, exactly as the delimited source
files held them. Each reader parses once, at ingestion, into flat numeric
columns so that later filters reach the Parquet scan and joins compare
doubles instead of re-parsing strings per pair.

``on_error`` chooses what happens to unreadable rows: ``"drop"`` leaves them
out (their listing is the matching ``*_quarantine`` function) and ``"fail"``
stops the job at the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.geometry import assemble_numbers, number_parts, parse_wallclock

ON_ERROR = ("drop", "fail")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def keep_valid(df: DataFrame, valid: Column, on_error: str, what: str, text: Column) -> DataFrame:
    if on_error == "drop":
        return df.where(valid)
    if on_error == "fail":
        message = F.concat(F.lit(f"unreadable {what}: "), F.coalesce(text, F.lit("NULL")))
        return df.where(F.when(valid, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def materialize(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Append computed columns so that later operators read them as plain
    attributes instead of re-evaluating the expressions.

    Catalyst copies a projected expression into every filter pushed below
    it, and filters get no common-subexpression elimination, so a validity
    test on a parsed coordinate would parse the text again. Here the values
    are built as one struct in a projection (which shares common parts), and
    a one-element inline() unpacks it: a boundary the optimizer does not
    push filters through, kept inside whole-stage codegen.
    """
    packed = "_hg_parsed"
    staged = df.select("*", F.struct(*[c.alias(n) for n, c in columns.items()]).alias(packed))
    return staged.select(*[F.col(c) for c in df.columns], F.inline(F.array(F.col(packed))))


def _with_numbers(df: DataFrame, text_col: str, names: list[str], strip_parens: bool,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Parse ``len(names)`` comma-separated numbers of ``text_col`` into
    ``names`` (all null when unreadable), in two steps: the raw pieces behind
    a :func:`materialize` boundary, then the values from those attributes."""
    parts = number_parts(F.col(text_col), len(names), strip_parens)
    staged = materialize(df, {**(extra or {}), **parts})
    values = assemble_numbers(len(names))
    return staged.withColumns(dict(zip(names, values))).drop(*parts)


def with_point(df: DataFrame, text_col: str, x: str = "x", y: str = "y", strip_parens: bool = False) -> DataFrame:
    """Append parsed x and y (null when the text is unreadable)."""
    return _with_numbers(df, text_col, [x, y], strip_parens)


def with_rect(df: DataFrame, text_col: str) -> DataFrame:
    """Append the normalised box xmin, ymin, xmax, ymax (null when unreadable)."""
    corners = ["_hg_a", "_hg_b", "_hg_c", "_hg_d"]
    df = _with_numbers(df, text_col, corners, False)
    a, b, c, d = (F.col(n) for n in corners)
    box = {"xmin": F.least(a, c), "ymin": F.least(b, d), "xmax": F.greatest(a, c), "ymax": F.greatest(b, d)}
    return df.withColumns(box).drop(*corners)


def parse_points(
    raw: DataFrame,
    id_col: str = "point_id",
    text_col: str = "location",
    keep: tuple[str, ...] = (),
    on_error: str = "drop",
) -> DataFrame:
    """(id, x, y, *keep) for every row whose 'x,y' text is two finite numbers."""
    df = with_point(raw.select(id_col, text_col, *keep), text_col)
    df = keep_valid(df, F.col("x").isNotNull(), on_error, "point", F.col(text_col))
    return df.select(id_col, "x", "y", *keep)


def point_quarantine(raw: DataFrame, id_col: str = "point_id", text_col: str = "location") -> DataFrame:
    """Rows whose location text is null or unreadable, text verbatim."""
    df = with_point(raw.select(id_col, text_col), text_col)
    return df.where(F.col("x").isNull()).select(id_col, text_col)


def parse_rectangles(
    raw: DataFrame,
    id_col: str = "box_id",
    text_col: str = "bounds",
    keep: tuple[str, ...] = (),
    on_error: str = "drop",
) -> DataFrame:
    """(id, text, xmin, ymin, xmax, ymax, *keep) for every readable rectangle.

    The text is kept verbatim because it is also the rectangle's identity in
    the hot-zone reports. Zero-size and repeated rectangles stay.
    """
    df = with_rect(raw.select(id_col, text_col, *keep), text_col)
    df = keep_valid(df, F.col("xmin").isNotNull(), on_error, "rectangle", F.col(text_col))
    return df.select(id_col, text_col, "xmin", "ymin", "xmax", "ymax", *keep)


def rect_quarantine(raw: DataFrame, id_col: str = "box_id", text_col: str = "bounds") -> DataFrame:
    """Rows whose rectangle text is null or unreadable, text verbatim."""
    df = with_rect(raw.select(id_col, text_col), text_col)
    return df.where(F.col("xmin").isNull()).select(id_col, text_col)


def with_trip_fields(
    raw: DataFrame, time_col: str = "pickup_datetime", point_col: str = "pickup_point"
) -> DataFrame:
    """Append pickup_ts, x and y parsed from raw trip text (null when unreadable).

    The point text may carry parentheses, which are removed before splitting.
    """
    return _with_numbers(raw, point_col, ["x", "y"], True, {"pickup_ts": parse_wallclock(F.col(time_col))})


def parse_trips(
    raw: DataFrame,
    keep: tuple[str, ...] = (),
    time_col: str = "pickup_datetime",
    point_col: str = "pickup_point",
    need_time: bool = True,
    on_error: str = "drop",
) -> DataFrame:
    """(trip_id, pickup_ts, x, y, *keep) for trips with a readable point and,
    unless ``need_time`` is False, a readable pickup time. Repeated rows stay."""
    df = with_trip_fields(raw.select("trip_id", time_col, point_col, *keep), time_col, point_col)
    valid = F.col("x").isNotNull()
    if need_time:
        valid = valid & F.col("pickup_ts").isNotNull()
    df = keep_valid(df, valid, on_error, "trip", F.concat_ws(";", time_col, point_col))
    return df.select("trip_id", "pickup_ts", "x", "y", *keep)


def trip_fault(time_col: str = "pickup_datetime", point_col: str = "pickup_point") -> Column:
    """'bad_time', else 'bad_point', else null, for a row carrying the parsed
    columns of :func:`with_trip_fields`."""
    return (
        F.when(F.col("pickup_ts").isNull(), F.lit("bad_time"))
        .when(F.col("x").isNull(), F.lit("bad_point"))
    )


def trip_quarantine(raw: DataFrame, time_col: str = "pickup_datetime", point_col: str = "pickup_point") -> DataFrame:
    """Trips whose pickup time or point cannot be read, with the first fault."""
    df = with_trip_fields(raw.select("trip_id", time_col, point_col), time_col, point_col)
    return df.withColumn("reason", trip_fault(time_col, point_col)).where(F.col("reason").isNotNull()).select(
        "trip_id", time_col, point_col, "reason"
    )
