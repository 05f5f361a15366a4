"""Table storage and write operations: append, upsert, restate and compact."""
