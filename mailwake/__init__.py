"""E-mail response analytics on Spark: load a mail provider's events, store them, export and analyse them."""

__version__ = "0.2.0"
