"""Readers of CSV exports and the stored layers."""
