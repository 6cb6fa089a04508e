"""DataFrame-to-DataFrame transforms: grading, validation, marts and keyed merges."""
