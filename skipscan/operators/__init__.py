"""DataFrame transformations for building and validating dumps."""
