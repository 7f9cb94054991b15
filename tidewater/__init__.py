"""tidewater: maritime shipment analytics on Spark.

Cleaning of raw shipment files, logistics KPIs, reports, change-feed merges,
messaging and account state, and a delay-risk model, all written against the
Spark DataFrame, ML and Structured Streaming APIs.
"""

__version__ = "0.1.0"
