"""Pure-Python reference implementations of the jobs, sharing no code with the library.

Each function takes `tests.support.Tables` and returns the job's rows as tuples.
"""
