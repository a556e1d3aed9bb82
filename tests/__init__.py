"""Tests for shelfsort."""
