"""Tests for feedlens."""
