"""Lightweight statistical models, fitted with aggregations and applied with expressions or joins."""
