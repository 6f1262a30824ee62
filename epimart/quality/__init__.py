"""Data quality checks that detect problems in the reports before they reach the mart."""
