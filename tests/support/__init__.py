"""Shared test helpers: table builders, assertions and brute-force reference implementations."""
