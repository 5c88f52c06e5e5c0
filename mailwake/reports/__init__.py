"""Reports over the stored tables and the raw feeds.

Events can be heavily skewed: a single contact, such as the one used for a mailing's public web version, may account for
a third of them. Reports therefore aggregate per contact before joining, and apply window functions only to partitions
whose row count is bounded by the time range.
"""
