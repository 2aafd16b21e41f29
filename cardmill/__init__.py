"""PySpark jobs for a store-card CRM: data lake extracts, the card snapshot, the customer feed and reports."""

__version__ = "0.2.0"
