"""Marketplace analytics on Apache Spark: load, validate and analyse the nine marketplace tables."""
