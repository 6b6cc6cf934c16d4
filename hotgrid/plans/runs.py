"""Batch runs driven by stored argument lists (the job_requests table).

Each request is one run: argv[0] is an output prefix, and later tokens form
tasks, each a task name followed by its parameters. Splitting and validating
tasks is done with Spark over the whole request table; the counts are a
handful of set-based Spark jobs (one per kind of task, not one per task);
only the final file writes go task by task, since each task names its own
output folder. Requests are written side by side, the tasks of one in order.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.geometry import parse_number, point_fields, rect_fields
from hotgrid.operators import spatial as sp
from hotgrid.plans import inputs
from hotgrid.plans.hotspots import TOP_CELLS, hot_cell_lines, hot_cells
from hotgrid.plans.spatial import hot_zone_lines, zone_counts
from hotgrid.sources.tables import load_table
from hotgrid.sources.text import write_many, write_report

RUN_COLUMNS = ["request_id", "task_index", "task", "output_path", "status", "n_rows"]


def split_tasks(requests: DataFrame, marker: str) -> DataFrame:
    """(request_id, task_index, task, params, output_path) per task.

    A token containing ``marker`` (any case) starts a task; the tokens up to
    the next such token are its parameters; tokens before the first task are
    ignored. task is the lower-cased name; output_path is argv[0] followed by
    the task number.
    """
    tokens = requests.select("request_id", F.col("argv")[0].alias("prefix"),
                             F.posexplode("argv").alias("pos", "token")).where(F.col("pos") >= 1)
    starts = F.lower(F.col("token")).contains(marker)
    order = Window.partitionBy("request_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    tagged = tokens.withColumn("task_index", (F.sum(starts.cast("int")).over(order) - 1).cast("int"))
    tagged = tagged.where(F.col("task_index") >= 0)
    grouped = tagged.groupBy("request_id", "prefix", "task_index").agg(
        F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("parts"))
    return grouped.select(
        "request_id",
        "task_index",
        F.lower(F.col("parts")[0]["token"]).alias("task"),
        F.transform(F.slice("parts", F.lit(2), F.size("parts")), lambda p: p["token"]).alias("params"),
        F.concat(F.col("prefix"), F.col("task_index").cast("string")).alias("output_path"),
    )


def _param(i: int) -> Column:
    return F.get(F.col("params"), i)


def _first_failure(tasks: DataFrame, ok: Column) -> DataFrame:
    """Keep tasks up to and including each request's first failing task."""
    tasks = tasks.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("error")))
    w = Window.partitionBy("request_id")
    tasks = tasks.withColumn("_first_bad", F.min(F.when(F.col("status") == "error", F.col("task_index"))).over(w))
    keep = F.col("_first_bad").isNull() | (F.col("task_index") <= F.col("_first_bad"))
    return tasks.where(keep).drop("_first_bad")


def _target(spark: SparkSession, root: str, output_path: str) -> str:
    return f"{root.rstrip('/')}/{output_path.lstrip('/')}"



# -- point queries ------------------------------------------------------------------

SPATIAL_TASKS = {  # task name: parameter count
    "rangequery": 2,
    "rangejoinquery": 2,
    "distancequery": 3,
    "distancejoinquery": 3,
}


def spatial_tasks(requests: DataFrame) -> DataFrame:
    """Tasks of the point-query runs with their parsed parameters and status."""
    tasks = split_tasks(requests, "query")
    n = F.size("params")
    xmin, ymin, xmax, ymax = rect_fields(_param(1))
    cx, cy = point_fields(_param(1))
    dist = parse_number(_param(2))
    tasks = tasks.withColumns({"xmin": xmin, "ymin": ymin, "xmax": xmax, "ymax": ymax, "px": cx, "py": cy,
                               "d": dist})
    points = _param(0) == inputs.POINTS
    ok = (
        ((F.col("task") == "rangequery") & (n == 2) & points & F.col("xmin").isNotNull())
        | ((F.col("task") == "rangejoinquery") & (n == 2) & points & (_param(1) == inputs.BOXES))
        | ((F.col("task") == "distancequery") & (n == 3) & points & F.col("px").isNotNull() & F.col("d").isNotNull())
        | ((F.col("task") == "distancejoinquery") & (n == 3) & points & (_param(1) == inputs.POINTS)
           & F.col("d").isNotNull())
    )
    return _first_failure(tasks, F.coalesce(ok, F.lit(False)))


def spatial_task_counts(spark: SparkSession, tables_dir: str, tasks: DataFrame) -> DataFrame:
    """n_rows for every ok task, computed per kind of task over all tasks at once."""
    key = ["request_id", "task_index"]
    ok = tasks.where(F.col("status") == "ok")
    pts = inputs.points(spark, tables_dir)

    ranges = ok.where(F.col("task") == "rangequery").select(*key, "xmin", "ymin", "xmax", "ymax")
    range_counts = sp.count_points_in_rects(ranges, pts, key)

    circles = ok.where(F.col("task") == "distancequery").select(
        *key, "px", "py", "d",
        (F.col("px") - F.col("d")).alias("xmin"), (F.col("py") - F.col("d")).alias("ymin"),
        (F.col("px") + F.col("d")).alias("xmax"), (F.col("py") + F.col("d")).alias("ymax"),
    ).where(F.col("d") >= 0)
    near = sp.range_join(circles, pts.withColumnsRenamed({"x": "qx", "y": "qy"}), x="qx", y="qy")
    near = near.where(F.sqrt((F.col("qx") - F.col("px")) ** 2 + (F.col("qy") - F.col("py")) ** 2) <= F.col("d"))
    distance_counts = near.groupBy(*key).agg(F.count(F.lit(1)).alias("n_points"))

    parts = [range_counts, distance_counts]
    if ok.where(F.col("task") == "rangejoinquery").limit(1).count():
        boxes = inputs.boxes(spark, tables_dir).withColumn("_all", F.lit(0))
        total = sp.count_points_in_rects(boxes, pts, "_all").select("n_points")
        joins = ok.where(F.col("task") == "rangejoinquery").select(*key)
        parts.append(joins.crossJoin(F.broadcast(total)))
    joins = ok.where((F.col("task") == "distancejoinquery") & (F.col("d") >= 0))
    asked = joins.agg(F.array_sort(F.collect_set("d")).alias("all")).first()["all"]
    if asked:
        pairs = sp.count_pairs_within_each(pts, asked).select("d", F.col("n_pairs").alias("n_points"))
        parts.append(joins.join(F.broadcast(pairs), "d").select(*key, "n_points"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts


def spatial_query_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run every stored point-query request: write each ok task's two-line
    report (task name, count) below ``root`` at its output path, stop a run
    at its first failing task, and return one row per task reached:
    request_id, task_index, task, output_path, status, n_rows."""
    root = root or inputs.output_dir(spark, "spatial_query_run")
    tasks = spatial_tasks(load_table(spark, tables_dir, inputs.REQUESTS)).checkpoint()
    counts = spatial_task_counts(spark, tables_dir, tasks)
    result = tasks.join(counts, ["request_id", "task_index"], "left").select(
        "request_id", "task_index", "task", "output_path", "status",
        F.when(F.col("status") == "ok", F.coalesce("n_points", F.lit(0))).cast("bigint").alias("n_rows"),
    ).checkpoint()
    runs = defaultdict(list)
    reached = result.where(F.col("status") == "ok").select("request_id", "task_index", "task", "output_path", "n_rows")
    for row in reached.orderBy("request_id", "task_index").collect():
        runs[row["request_id"]].append((row, _target(spark, root, row["output_path"])))
    write_many(list(runs.values()), writer=lambda row, path: write_report(spark, row["task"], row["n_rows"], path))
    return result


# -- hot-spot analyses --------------------------------------------------------------


def hotspot_tasks(requests: DataFrame) -> DataFrame:
    """Tasks of the hot-spot runs with their status."""
    tasks = split_tasks(requests, "analysis")
    n = F.size("params")
    ok = (
        ((F.col("task") == "hotzoneanalysis") & (n == 2) & (_param(0) == inputs.TRIPS) & (_param(1) == inputs.ZONES))
        | ((F.col("task") == "hotcellanalysis") & (n == 1) & (_param(0) == inputs.TRIPS))
    )
    return _first_failure(tasks, F.coalesce(ok, F.lit(False)))


def hotspot_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run every stored hot-spot request: write the hot-zone or hot-cell lines
    of each ok task below ``root`` at its output path, stop a run at its
    first failing task, and return one row per task reached:
    request_id, task_index, task, output_path, status, n_rows (lines written)."""
    root = root or inputs.output_dir(spark, "hotspot_run")
    tasks = hotspot_tasks(load_table(spark, tables_dir, inputs.REQUESTS)).checkpoint()
    reached = tasks.where(F.col("status") == "ok").select("request_id", "task_index", "task", "output_path")
    todo = reached.orderBy("request_id", "task_index").collect()
    lines = {}
    sizes = {}
    for task in sorted({r["task"] for r in todo}):
        if task == "hotzoneanalysis":
            lines[task] = hot_zone_lines(zone_counts(spark, tables_dir)).checkpoint()
        else:
            lines[task] = hot_cell_lines(hot_cells(spark, tables_dir, TOP_CELLS)).checkpoint()
        sizes[task] = lines[task].count()
    runs = defaultdict(list)
    for r in todo:
        runs[r["request_id"]].append((lines[r["task"]], _target(spark, root, r["output_path"])))
    write_many(list(runs.values()))
    size_of = F.create_map(*[x for t, c in sizes.items() for x in (F.lit(t), F.lit(c))]) if sizes else None
    n_rows = F.when(F.col("status") == "ok", size_of[F.col("task")]) if size_of is not None else F.lit(None)
    return tasks.select("request_id", "task_index", "task", "output_path", "status",
                        n_rows.cast("bigint").alias("n_rows"))
