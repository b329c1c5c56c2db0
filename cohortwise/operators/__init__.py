"""DataFrame transformations that return DataFrames or fitted models. Operators never write user-facing output."""
