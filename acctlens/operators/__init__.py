"""Table-level transformations: each takes and returns DataFrames."""
