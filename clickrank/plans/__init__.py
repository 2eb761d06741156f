"""Batch jobs that apply operators and models to input tables and write the results."""
