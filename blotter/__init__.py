"""Incident analytics on Spark.

Typed ingest, ranking reports, income and station-distance joins, data-quality
checks and correction-feed streaming for large tables of dated, geolocated
crime reports. Every job is a lazy DataFrame plan; the library never collects
fact rows to the driver.
"""

__all__ = ["session", "schemas"]
