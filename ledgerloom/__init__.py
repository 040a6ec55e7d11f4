"""ledgerloom: order, catalog and income analytics for multi-store donation shops, on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   read landed API pages, uploaded sheets, relational tables and write exports;
* ``functions`` column expressions for cleaning names, keys, times, periods and KPIs;
* ``operators`` joins, reports, audits, merges and maintenance jobs over whole tables;
* ``streaming`` the incremental (checkpointed) form of page ingestion;
* ``plans``     ready-to-run jobs that read a folder of Parquet tables and return a result.
"""

from ledgerloom.tables import Tables

__all__ = ["Tables"]
