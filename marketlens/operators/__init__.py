"""DataFrame-to-DataFrame building blocks: de-duplication, rollups, checks and constraints."""
