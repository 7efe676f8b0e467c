"""Tests for the corpus operators. All texts, conversations and credentials are synthetic."""
