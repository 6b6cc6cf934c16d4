"""Every job with a plain SQL statement returns the same rows as that DuckDB statement,
on the sf0.01 tables and on the small table set with nulls and repeats."""

import os

import pytest

from frames import assert_same_rows, duck
from hotgrid.plans import hotspots, places, spatial
from hotgrid.plans.plain_sql import PLAIN_SQL

JOBS = {name: getattr(spatial, name, None) or getattr(hotspots, name, None) or getattr(places, name) for name in PLAIN_SQL}
ORDERED = {"hot_zones", "hot_zones_include_empty"}


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_plain_sql(spark, data_root, name):
    for folder in _folders(data_root):
        got = JOBS[name](spark, folder).toPandas()
        want = duck(folder).execute(PLAIN_SQL[name]).df()
        assert_same_rows(got, want, ordered=name in ORDERED)
