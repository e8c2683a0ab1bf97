"""Turn crawls of a business directory into catalogues, link lists and reports with Spark."""

from placemill.settings import Site, WalkLimits

__all__ = ["Site", "WalkLimits"]
