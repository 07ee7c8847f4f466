"""fleetfold: consolidate a fleet of same-schema application databases on Spark.

Each installation of the application is one database with the same tables. Once landed
(as Parquet or read over JDBC) every row carries its ``installation_id``, and every join,
grouping key, window partition and uniqueness check in this package includes that column,
because ids are local to one installation.

Sub-packages:

* ``sources``   - readers for the landed tables, the registry and JDBC endpoints
* ``functions`` - reusable column expressions (name keys, month starts, flags)
* ``operators`` - DataFrame operators that Spark lacks as one call (dense keys,
                  distributed prefix scans, skew-safe sessions and top-k, key checks)
* ``plans``     - the reporting and audit queries, each a function of the tables
* ``jobs``      - the write side: incremental activity copy, snapshots, fan-out, refresh
* ``streaming`` - Structured Streaming versions of the copy and of the live aggregates
"""

__version__ = "0.1.0"
