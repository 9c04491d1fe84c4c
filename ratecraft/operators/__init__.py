"""DataFrame-in, DataFrame-out operators of the rating workload."""
