"""Descriptive statistics of hourly data for summaries, box plots and trend lines."""
