"""Parsing rules, labels, calendar arithmetic and skew-safe helpers."""
