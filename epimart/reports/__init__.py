"""Analyses of the daily reports and the mart, for use in charts and dashboards."""
