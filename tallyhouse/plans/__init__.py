"""Reconciliation jobs: loading, full runs, per-shop and per-upload runs, reports and history."""
