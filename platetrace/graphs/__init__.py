"""Graph algorithms on edge DataFrames. All use iterative joins, regardless of graph size."""
