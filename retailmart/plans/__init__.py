"""End-to-end pipelines that build datasets across tenants, deliver them and record the results."""
