"""Tests for the corpus operators. All texts, dialogues and archives used here are synthetic."""
