"""DataFrame -> DataFrame operators of the four workloads."""
