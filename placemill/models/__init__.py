"""Spark ML jobs that impute missing catalogue values and detect non-place pages."""
