"""Entry points that run each job and report on a folder of tables: ``query(spark, folder) -> DataFrame``.

The queries only pass tables and dates to the library, and also serve as usage examples. The input folder is
read-only; jobs write to a new warehouse in the session's checkpoint directory. Where a result can be expressed in
plain SQL, a DuckDB reference query named ``<NAME>_SQL`` is defined next to it, and the tests compare the two.
"""
