"""hotgrid: spatial and space-time hot-spot analytics on Apache Spark.

Subpackages:

* ``hotgrid.functions``: column expressions (text parsers, predicates, cells)
  and SQL predicate registration.
* ``hotgrid.sources``: readers and writers for raw tables and result files.
* ``hotgrid.operators``: DataFrame operators: spatial filters and joins,
  grid cells and the Getis-Ord hot-spot statistic.
* ``hotgrid.plans``: the named jobs over a folder of input tables.
* ``hotgrid.streaming``: Structured Streaming jobs over arriving trips.
"""
