"""Table schemas, readers and the versioned table writer."""
