"""DataFrame-in, DataFrame-out analyses of the marketplace tables."""
