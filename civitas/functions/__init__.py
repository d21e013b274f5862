"""Column expressions shared by the jobs.

Each helper returns a native Spark ``Column``, so it stays inside whole-stage
code generation; none of them runs Python per row.
"""
