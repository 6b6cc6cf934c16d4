"""Structured Streaming jobs over arriving raw trip records.

Every job takes a streaming DataFrame of raw trip rows (the taxi_trips
columns, arriving in ingest_ts order), writes to a sink folder, and keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off: file sinks and per-batch overwrites make replayed batches idempotent.

* Append jobs (ingest, alerts, de-duplication) are stateless or keep state
  in Spark's state store.
* Running counts use complete output mode; their state is bounded by the
  grid or the zone table, and each batch rewrites the current counts.
* Late-trip detection needs, for every row, the largest pickup time among
  rows that arrived strictly earlier. Spark's watermark advances only between
  batches, so these jobs carry the running maximum themselves in a one-row
  state table, keyed by batch id, next to the checkpoint. Arrival times must
  not fall from one batch to the next; equal ones may be split.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hotgrid.functions.cells import NYC_GRID, Grid
from hotgrid.functions.geometry import contains
from hotgrid.operators import hotspots as hs
from hotgrid.operators import spatial as sp
from hotgrid.operators.ordering import max_before
from hotgrid.sources.tables import trip_fault, with_trip_fields

# Schema of the raw trip records as they arrive.
RAW_TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("vendor_id", StringType()),
        StructField("pickup_datetime", StringType()),
        StructField("dropoff_datetime", StringType()),
        StructField("passenger_count", StringType()),
        StructField("trip_distance", StringType()),
        StructField("pickup_point", StringType()),
        StructField("dropoff_point", StringType()),
        StructField("fare_amount", StringType()),
        StructField("payment_type", StringType()),
        StructField("source_file", StringType()),
        StructField("ingest_ts", TimestampNTZType()),
    ]
)

INGEST_COLUMNS = ["trip_id", "pickup_ts", "x", "y", "source_file", "ingest_ts"]
LATE_AFTER = "INTERVAL 24 HOURS"


def read_trip_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw trip records arriving as Parquet files in ``folder``, oldest first."""
    return (
        spark.readStream.schema(RAW_TRIP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _parsed(raw: DataFrame) -> DataFrame:
    return with_trip_fields(raw).withColumn("reason", trip_fault())


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _per_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run ``fn`` on a persisted batch, so a batch read twice is parsed once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# -- append jobs ----------------------------------------------------------------


def trip_ingest(raw: DataFrame, table: str, quarantine: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Append readable trips to ``table`` and unreadable ones, with their
    fault, to ``quarantine``. Each batch writes its own batch_id partition
    with overwrite, so a replayed batch replaces itself instead of doubling."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _parsed(batch)
        good = rows.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)
        good.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        bad = rows.where(F.col("reason").isNotNull()).select(
            "trip_id", "pickup_datetime", "pickup_point", "source_file", "ingest_ts", "reason")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return _start(raw.writeStream.foreachBatch(_per_batch(write)), checkpoint, once)


def range_alerts(
    raw: DataFrame, rect: tuple[float, float, float, float], sink: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Append trip_id, x, y, ingest_ts of arriving trips picked up inside
    ``rect`` (xmin, ymin, xmax, ymax); the pickup time is not needed."""
    xmin, ymin, xmax, ymax = rect
    hits = _parsed(raw).where(
        contains(F.lit(xmin), F.lit(ymin), F.lit(xmax), F.lit(ymax), F.col("x"), F.col("y"))
    ).select("trip_id", "x", "y", "ingest_ts")
    return _start(hits.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, once)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def dedup_trips(raw: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Append one parsed row per trip id, dropping every later delivery of it.

    Ids are remembered without a time limit, since a trip can be delivered
    again weeks later. They are kept in a state store on disk, so they need
    not fit in the executors' memory."""
    spark = raw.sparkSession
    unique = _parsed(raw).where(F.col("reason").isNull()).dropDuplicates(["trip_id"])
    out = unique.select("trip_id", "pickup_ts", "x", "y")
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, ROCKSDB)  # a query keeps the settings it started with
    try:
        return _start(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, once)
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


# -- running counts -------------------------------------------------------------


def _overwrite(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return write


def stream_cells(raw: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Streaming cube: running trip counts per occupied grid cell."""
    trips = _parsed(raw).where(F.col("reason").isNull())
    return hs.cell_counts(hs.clip_cells(hs.assign_cells(trips, grid), grid))


def cell_counts(raw: DataFrame, sink: str, checkpoint: str, grid: Grid = NYC_GRID, once: bool = False) -> StreamingQuery:
    """Keep cx, cy, cz, n_points per occupied cell in ``sink``, rewritten
    after every batch from state bounded by the grid size."""
    counts = stream_cells(raw, grid)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
    return _start(writer, checkpoint, once)


def hot_cells(
    raw: DataFrame, sink: str, checkpoint: str, grid: Grid = NYC_GRID, k: int = 50, once: bool = False
) -> StreamingQuery:
    """Keep the k hottest cells (rank, cx, cy, cz, g_score) in ``sink``,
    re-scored after every batch from the running cube."""

    def score(cube: DataFrame, batch_id: int) -> None:
        top = hs.top_cells(hs.getis_ord(cube, grid, hs.GI_STAR), k).select("rank", "cx", "cy", "cz", "g_score")
        top.write.mode("overwrite").parquet(sink)

    writer = stream_cells(raw, grid).writeStream.outputMode("complete").foreachBatch(_per_batch(score))
    return _start(writer, checkpoint, once)


def hot_zone_counts(raw: DataFrame, zones: DataFrame, sink: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Keep rectangle, n_points per zone text in ``sink``: a stream-static
    join of arriving pickups with the parsed zones, counted in state bounded
    by the number of zone texts."""
    trips = _parsed(raw).where(F.col("x").isNotNull()).select("x", "y")
    counts = sp.count_points_in_rects(zones, trips, "rectangle", collapse=False)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
    return _start(writer, checkpoint, once)


# -- arrival-order lateness -------------------------------------------------------


@dataclass(frozen=True)
class Arrivals:
    """What lateness needs to know of earlier batches: the last arrival time,
    the largest pickup time up to and with it, and the largest before it."""

    last_ingest: datetime | None = None
    max_pickup: datetime | None = None
    max_before: datetime | None = None


_ARRIVALS = "last_ingest timestamp_ntz, max_pickup timestamp_ntz, max_before timestamp_ntz"


def _stamp(value: datetime | None) -> F.Column:
    """A wall-clock time from the driver as an exact TIMESTAMP_NTZ literal."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def _previous(spark: SparkSession, state: str, batch_id: int) -> Arrivals:
    """The arrivals before ``batch_id``. Every batch writes its own state of
    one row, so a missing one is an error, except before the first batch."""
    if batch_id == 0:
        return Arrivals()
    return Arrivals(*spark.read.schema(_ARRIVALS).parquet(f"{state}/batch_id={batch_id - 1}").first())


def with_prior_max(valid: DataFrame, previous: Arrivals) -> DataFrame:
    """Append ``prior_max``: the largest pickup time among valid rows that
    arrived strictly earlier, in earlier batches or in this one. A row with
    the last arrival time of the batch before does not see its equals there.
    The in-batch part is a distributed prefix maximum over arrival times."""
    flagged = max_before(valid, "ingest_ts", "pickup_ts", "batch_prior")
    earlier = F.when(F.col("ingest_ts") > _stamp(previous.last_ingest), _stamp(previous.max_pickup)).otherwise(
        _stamp(previous.max_before))
    return flagged.withColumn("prior_max", F.greatest("batch_prior", earlier)).drop("batch_prior")


def _latest(*times: datetime | None) -> datetime | None:
    return max((t for t in times if t is not None), default=None)


def arrivals_after(valid: DataFrame, previous: Arrivals) -> Arrivals:
    """The arrivals up to the end of a batch."""
    newest = valid.agg(F.max("ingest_ts").alias("last"), F.max("pickup_ts").alias("top")).first()
    last = _latest(previous.last_ingest, newest["last"])
    before = valid.where(F.col("ingest_ts") < _stamp(last)).agg(F.max("pickup_ts").alias("top")).first()["top"]
    seen = previous.max_before if last == previous.last_ingest else previous.max_pickup
    return Arrivals(last, _latest(previous.max_pickup, newest["top"]), _latest(seen, before))


def _save(spark: SparkSession, arrivals: Arrivals, state: str, batch_id: int) -> None:
    row = (arrivals.last_ingest, arrivals.max_pickup, arrivals.max_before)
    spark.createDataFrame([row], _ARRIVALS).write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")


def _is_late() -> F.Column:
    return F.col("pickup_ts") < F.col("prior_max") - F.expr(LATE_AFTER)


def late_trips(raw: DataFrame, sink: str, checkpoint: str, state: str, once: bool = False) -> StreamingQuery:
    """Append trips whose pickup time is more than 24 hours before the
    largest pickup time of trips that arrived strictly earlier: trip_id,
    pickup_ts, ingest_ts, lag_seconds. Unreadable rows are neither late nor
    counted in the maximum."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _previous(spark, state, batch_id)
        valid = _parsed(batch).where(F.col("reason").isNull()).select("trip_id", "pickup_ts", "ingest_ts")
        flagged = with_prior_max(valid, previous).where(_is_late())
        out = flagged.select(
            "trip_id", "pickup_ts", "ingest_ts",
            F.expr("timestampdiff(SECOND, pickup_ts, prior_max)").cast("bigint").alias("lag_seconds"),
        )
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        _save(spark, arrivals_after(valid, previous), state, batch_id)

    return _start(raw.writeStream.foreachBatch(_per_batch(process)), checkpoint, once)


_OPEN_DAYS = "rectangle string, pickup_date date, n_points long"


def zone_daily_counts(
    raw: DataFrame, zones: DataFrame, sink: str, checkpoint: str, state: str, once: bool = False
) -> StreamingQuery:
    """Count on-time pickups per zone text and pickup date, dropping late
    trips, and append a day's counts to ``sink`` once no later arrival can
    change them: when the largest pickup time seen is 48 hours past the
    day's start, any later pickup on that day is more than 24 hours behind.

    Counts of days still open live in ``state``/open, rewritten per batch;
    :func:`zone_daily_result` unions them with the closed days.
    """

    # Parsed ahead of the batches: each goes over its rows several times.
    parsed = _parsed(raw).where(F.col("reason").isNull()).select("x", "y", "pickup_ts", "ingest_ts")

    def process(valid: DataFrame, batch_id: int) -> None:
        spark = valid.sparkSession
        previous = _previous(spark, f"{state}/max", batch_id)
        on_time = with_prior_max(valid, previous).where(~F.coalesce(_is_late(), F.lit(False)))
        on_time = on_time.withColumn("pickup_date", F.to_date("pickup_ts"))
        counts = sp.count_points_in_rects(zones, on_time, "rectangle", point_keys=("pickup_date",))
        merged = counts
        if batch_id:
            merged = counts.unionByName(spark.read.schema(_OPEN_DAYS).parquet(f"{state}/open/batch_id={batch_id - 1}"))
        merged = merged.groupBy("rectangle", "pickup_date").agg(
            F.sum("n_points").cast("bigint").alias("n_points"))
        after = arrivals_after(valid, previous)
        # Later rows may still arrive at the last arrival time, and those see only what came before it.
        closed = F.coalesce(
            F.col("pickup_date").cast("timestamp_ntz") + F.expr("INTERVAL 48 HOURS") <= _stamp(after.max_before),
            F.lit(False))
        merged = merged.withColumn("closed", closed).persist()
        merged.where("closed").drop("closed").write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        merged.where("NOT closed").drop("closed").write.mode("overwrite").parquet(
            f"{state}/open/batch_id={batch_id}")
        merged.unpersist()
        _save(spark, after, f"{state}/max", batch_id)

    return _start(parsed.writeStream.foreachBatch(_per_batch(process)), checkpoint, once)


def zone_daily_result(spark: SparkSession, sink: str, state: str) -> DataFrame:
    """Closed days from ``sink`` plus the days still open after the last batch."""
    closed = spark.read.parquet(sink).drop("batch_id")
    opened = spark.read.parquet(f"{state}/open")
    last = opened.agg(F.max("batch_id").alias("b"))
    still_open = opened.join(last, opened["batch_id"] == last["b"]).select("rectangle", "pickup_date", "n_points")
    return closed.unionByName(still_open).select("rectangle", "pickup_date", "n_points")
