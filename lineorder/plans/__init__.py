"""Named queries over a store snapshot, and sizing decisions."""
