"""Tests for the snapwake library."""
