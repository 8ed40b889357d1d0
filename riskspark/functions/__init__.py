"""Column expressions shared by the feature, profiling and model jobs."""
