"""Scoring and segmentation models trained on the source data with Spark ML."""
