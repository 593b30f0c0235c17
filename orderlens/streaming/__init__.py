"""Structured Streaming versions of the funnel, volume, review, value, first-order,
repeat-rate, cohort and quarantine jobs."""
