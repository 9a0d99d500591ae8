"""Lightweight models for imputation, market clustering and pattern proposals. Estimates are never written to the store."""
