"""Reusable DataFrame transformations: skew-safe primitives, features, audits and metrics."""
