"""Readers for the raw logs and the summary table, and the table writers jobs use."""
