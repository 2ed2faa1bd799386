"""Cohort payback, survival and lifetime-value analytics as Spark DataFrame jobs."""
