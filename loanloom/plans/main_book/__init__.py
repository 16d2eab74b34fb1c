"""The main book's loan-level tables, from labelled applications to the event ledger."""
