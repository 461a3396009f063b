"""Product-specification analytics on Spark.

The package turns fetched product pages and extracted spec documents into a keyed
catalogue, profiles catalogue values, answers batches of faceted and scored searches,
evaluates rule templates against pages and keeps incremental job and cache state. Every
job is a DataFrame plan; Python runs per row only where HTML is split into elements.
"""

__all__ = ["session"]
