"""Table operators: storage-agnostic DataFrame transformations."""
