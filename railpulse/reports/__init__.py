"""Report functions that transform trip update or alert DataFrames into a result DataFrame."""
