"""Readers and writers for landed provider files, warehouse tables, relational databases and exported files."""
