"""Tests for the saldera library."""
