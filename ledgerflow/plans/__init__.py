"""Runnable jobs taking (spark, folder) and returning a report."""
