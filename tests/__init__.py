"""Tests for the markbook package."""
