"""Column expressions shared by batch and streaming code. None of them uses a Python UDF."""
