"""Readers and writers for declared tables, CSV files, workbooks, the sales ledger, keyed tables and logs."""
