"""normsmith: check, split and store large flat tables in normal forms with Spark.

The library loads a flat table, measures how well declared functional
dependencies hold in its rows, discovers dependencies and keys from the data,
splits multi-valued cells (first normal form), decomposes the table into
second, third or Boyce-Codd normal form, verifies that the fragments join back
without loss, stores them as catalog tables and lets users query and change
them with SQL.  Every step is a Spark DataFrame or SQL job.
"""

from normsmith.fds import FD, FDSpec

__all__ = ["FD", "FDSpec"]
