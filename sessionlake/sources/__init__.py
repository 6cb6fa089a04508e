"""Table I/O: format-checked reads and writes, schema-checked appends, ledgers and snapshots."""
