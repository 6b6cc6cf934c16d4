"""DataFrame operators: spatial filters and joins, grid cells, hot-spot statistics."""
