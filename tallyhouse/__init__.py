"""Reconcile shop orders with a payment ledger on Spark."""
