"""Small statistical models of fees, payment times, receipts and links, fitted by aggregation."""
