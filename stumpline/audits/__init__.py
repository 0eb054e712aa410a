"""Data quality reports for feeds, loads and stored tables."""
