"""DataFrame operators: each takes and returns DataFrames and is independent of storage paths."""
