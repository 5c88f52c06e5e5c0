"""Structured Streaming versions of the loads and reports.

``events`` defines the transformations, ``jobs`` attaches their sinks, and ``running`` provides the sources and starts
the queries.
"""
