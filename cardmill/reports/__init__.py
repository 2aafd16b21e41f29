"""Billing, collections, campaign and store reports. Each takes a SparkSession and the source data location."""
