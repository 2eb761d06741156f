"""Operators: DataFrame transformations that write no persistent output."""
