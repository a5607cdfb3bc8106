"""Tests for the waitline package."""
