"""Daily loading, analysis and maintenance of date-partitioned tables on Spark."""

from daytally.tables.partitioning import BY_CREATED_DAY, BY_DATE, Partitioning
from daytally.tables.warehouse import Warehouse

__all__ = ["BY_CREATED_DAY", "BY_DATE", "Partitioning", "Warehouse"]
