"""A retail order warehouse on Spark that builds marts, quality checks and reports from untyped shop exports."""

__version__ = "0.2.0"
