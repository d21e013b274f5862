"""Readers and writers: landed payloads, dated snapshots, versioned tables."""
