"""tablecare: audit and clean messy operational registers with Spark DataFrames.

Operators take and return DataFrames and build on built-in column expressions, so
Catalyst can prune, push down and pipeline them. Only sinks and job runners trigger
Spark jobs.
"""

__version__ = "0.1.0"
