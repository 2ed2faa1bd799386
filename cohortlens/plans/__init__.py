"""Layered models over an input folder, per-query entry functions and batch jobs."""
