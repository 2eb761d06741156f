"""Tests for the clickrank library."""
