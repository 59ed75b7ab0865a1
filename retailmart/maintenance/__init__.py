"""Incremental table maintenance and change detection."""
