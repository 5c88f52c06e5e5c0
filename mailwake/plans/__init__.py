"""End-to-end jobs that read and write a warehouse, maintain its load log, and are safe to rerun after interruption."""
