"""Transformations for the daily jobs: the named extracts, the card snapshot, the customer feed and their components."""
