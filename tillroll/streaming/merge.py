"""Stored, keyed totals that micro-batches add to, each exactly once.

A micro-batch is reduced to totals per key, written to a folder of its own that
its number names. Reading sums the folders. Structured Streaming replays a
stopped batch with the same number and input, so the replay replaces what the
first attempt left. No batch reads or rewrites what others wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.config import folder_exists


@dataclass(frozen=True)
class KeyedTable:
    """A stored table of ``schema`` (DDL) keyed by ``keys``.

    ``measures`` are additive columns: counts add, sums add with null meaning
    "no value yet". ``derived`` computes further columns from the summed
    measures (a ratio is recomputed from sums, never averaged).
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    derived: tuple[tuple[str, Callable[[], Column]], ...] = ()

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per key over all batches; none before the first batch that has any."""
        types = {f.name: f.dataType for f in StructType.fromDDL(self.schema)}
        kept = StructType([f for f in StructType.fromDDL(self.schema) if f.name in (*self.keys, *self.measures)])
        rows = spark.read.schema(kept).parquet(self.path) if folder_exists(spark, self.path) else spark.createDataFrame([], kept)
        merged = rows.groupBy(*self.keys).agg(*[F.sum(m).cast(types[m]).alias(m) for m in self.measures])
        for name, expr in self.derived:
            merged = merged.withColumn(name, expr())
        return merged.select(*types)

    def merge(self, totals: DataFrame, batch_id: int, stream: str = "all") -> None:
        """Store one batch's totals (``keys`` + ``measures``). Streams that share the table number their batches apart."""
        totals.select(*self.keys, *self.measures).write.mode("overwrite").parquet(f"{self.path}/stream={stream}/batch={batch_id}")


def merge_batches(table: KeyedTable, totals: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges ``totals(batch)`` into ``table``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        table.merge(totals(batch), batch_id)

    return run
