"""Text preprocessing for language-model training: archives, extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. See ``README.md`` in this directory for details of each operator.
"""
