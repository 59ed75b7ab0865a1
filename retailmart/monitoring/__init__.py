"""Monitoring reports built from the run ledger."""
