"""Reports that break down reconciliation results by class, time, product, payout and cause."""
