"""DataFrame operators: staging, standardization, history, merges, checks, profiling."""
