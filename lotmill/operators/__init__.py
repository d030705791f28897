"""DataFrame transformations, independent of storage paths. Missing values must be null, not NaN."""
