"""Transit trip-duration analytics on Spark.

The package reads a GTFS-style feed and the serving and tracking tables of a
trip-duration prediction service, and runs the service's batch and streaming
jobs as DataFrame plans: feed typing and joins, trip features and splits,
distributed training and scoring of the duration model, quality metrics and
gates, A/B comparisons, serving health windows and model rollbacks.
"""

__version__ = "0.1.0"
