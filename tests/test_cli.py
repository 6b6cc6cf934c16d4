"""The command-line entry point runs a named job and writes its result."""

import os

from hotgrid.__main__ import jobs, main


def test_every_job_is_reachable():
    names = set(jobs())
    assert {"hot_cells_with_score", "distance_join", "spatial_query_run", "approx_hot_zones"} <= names
    assert len(names) >= 50


def test_runs_a_job_with_parameters(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    main(["distance_query", tables, "--param", "center=-89.110793,40.275855", "--param", "d=0.5",
          "--out", f"{scratch}/near"])
    assert spark.read.parquet(f"{scratch}/near").count() == 19
