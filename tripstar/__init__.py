"""tripstar: an incremental star-schema loader and trip analytics on Spark.

Monthly files of trip records are landed in a raw zone, merged into four
value dimensions and a datetime dimension, appended to a fact table with
gapless trip IDs, and exposed through a star view for reporting.
"""

__version__ = "0.1.0"
