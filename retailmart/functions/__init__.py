"""Column expressions shared by all jobs: codes, labels, dates and exact decimal arithmetic."""
