"""Column expressions used by the cleaning and reporting jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""
