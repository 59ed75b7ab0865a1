"""Publish snapshots to downstream consumers and verify the integrity of the copies."""
