"""Cleaning, validation, profiling, statistical tests and classification of tables on Spark."""

__version__ = "0.1.0"
