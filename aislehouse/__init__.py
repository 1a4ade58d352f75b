"""Retail warehouse analytics on Spark.

Raw feeds of a multi-channel grocery retailer (tills, web shop, warehouses,
product master) are turned into type-2 history, a star schema of conformed
dimensions and facts, metric views evaluated at any grain, fixed reports and
data audits. Everything is expressed with the public DataFrame API so that
Catalyst plans it and the work partitions across a cluster.
"""

from aislehouse.session import configure, storage_root

__all__ = ["configure", "storage_root"]
