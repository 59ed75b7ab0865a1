"""Output sinks: per-tenant snapshots, keyed tables, delimited text and the run ledger."""
