"""Deleting the sessions of visitors who asked for erasure from bronze, silver and gold.

Bronze and silver are Parquet tables partitioned by directory, bronze by landing day for example and silver by grade
and landing day. Only partitions that hold a requested visitor are written anew; a large table with few requests
keeps most of its files. The gold tables are then built again from the silver that remains.

An erasure is a rewrite with a name and a state folder of its own, and can be stopped at any moment; running it again
completes it. In the end the copied rows and the list of visitors are overwritten with empty tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.plans.rewrites import PartitionedTable, PartitionRewrite, partition_text

#: Requests of up to so many visitors are compared in each task's memory, about 100 bytes each, which leaves the rows in place.
VISITORS_IN_MEMORY = 1_000_000


def same_visitor(column: str = "fullVisitorId") -> Column:
    """A visitor id without the blanks around it; leading zeros count."""
    return F.trim(F.col(column))


class VisitorErasure(PartitionRewrite):
    """One request to forget some visitors, carried out once."""

    def run(self, visitors: DataFrame, tables: Mapping[str, PartitionedTable], publish: Callable[[], None]) -> None:
        """Erase the visitors in the first column of ``visitors`` from every table, then ``publish`` what is built from them.

        Ids are compared without the blanks around them; NULL matches nothing and repeated ids mean nothing. A name that
        was carried out before does nothing. After a stop, the visitors of the first call count.
        """
        if "done" in self.ledger.keys("step"):
            return
        column = visitors.columns[0]
        ids = visitors.select(same_visitor(column).alias("visitor")).where("visitor is not null").distinct()
        self._once("visitors", lambda: ids.write.mode("overwrite").parquet(f"{self.path}/visitors"))
        requested = self.spark.read.schema("visitor string").parquet(f"{self.path}/visitors")
        for name, table in tables.items():
            self._once(f"{name} copied", lambda: self._copy_rest(name, table, requested))
            self._once(f"{name} replaced", lambda: self._replace(name, table))
        self._once("published", publish)
        for folder in ("visitors", *(f"{name}/rest" for name in tables)):
            self._empty(f"{self.path}/{folder}")
        self.ledger.record("step", "done")

    def _copy_rest(self, name: str, table: PartitionedTable, requested: DataFrame) -> None:
        """Copy the rows that stay in partitions that hold a requested visitor."""
        asked = same_visitor() == F.col("visitor")
        few = requested.count() <= VISITORS_IN_MEMORY
        visitors = F.broadcast(requested) if few else requested
        held = self.spark.read.parquet(table.path).join(visitors, asked, "left_semi")
        touched = held.select(partition_text(table.partition_by).alias("partition"))

        def rest(rows: DataFrame) -> DataFrame:
            staying = rows.join(visitors, asked, "left_anti")
            # The join with many visitors deals the rows out by visitor.
            return staying if few else staying.hint("rebalance", *table.partition_by)

        self._copy(name, table, touched, rest)
