"""Data quality reports for the exports and their inputs, and summaries for data exploration."""
