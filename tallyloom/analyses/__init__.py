"""Survey analyses. Each takes one or more DataFrames and returns a result DataFrame."""
