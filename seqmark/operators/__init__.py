"""DataFrame operators of the tagging workload."""
