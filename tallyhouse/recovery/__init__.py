"""Record linkage between orphan payments and unpaid orders."""
