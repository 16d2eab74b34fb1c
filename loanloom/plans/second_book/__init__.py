"""The second book's loan-level tables and its first-payment and collection analyses."""
