"""Input schemas, validating readers, and raw log normalization."""
