"""Run one named job from the command line (for spark-submit).

    python -m hotgrid hot_cells_with_score s3a://bucket/tables --out s3a://bucket/out/hot_cells
    python -m hotgrid distance_join /data/tables --param d=0.05 --out /data/out/pairs --format csv

Jobs are the public functions of hotgrid.plans.spatial, hotspots, places, zones,
hotgrid.plans.approx and hotgrid.plans.runs that take (spark, tables_dir).
Without --out, the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from hotgrid.plans import approx, hotspots, places, runs, spatial, zones

MODULES = (spatial, hotspots, places, zones, approx, runs)


def jobs() -> dict:
    """Job name -> function, for every public (spark, tables_dir, ...) function
    whose other parameters all have defaults."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "tables_dir"]
            defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_tables and defaults:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m hotgrid", description="Run one hotgrid job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding one Parquet file per input table")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. d=0.05 or rect=-74.0,40.7,-73.9,40.8")
    parser.add_argument("--out", help="write the result here (replacing earlier output)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"hotgrid-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").format(args.format).option("header", "true").save(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
