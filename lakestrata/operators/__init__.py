"""DataFrame transforms. Each takes and returns DataFrames; none performs I/O."""
