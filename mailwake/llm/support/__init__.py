"""Shared utilities for the text operators: word hashing, Arrow tasks, packed shuffles and materialization."""
