"""Shared utilities for corpus operators: text expressions, skew-resistant joins and Arrow helpers."""
