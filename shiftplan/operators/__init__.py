"""DataFrame-level roster operators: each takes and returns DataFrames."""
