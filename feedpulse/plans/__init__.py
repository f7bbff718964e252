"""Scheduled jobs: operators plus the table writes that make them safe to rerun."""
