"""Running totals per month, from which an aggregated warehouse table is kept current.

Each trigger of a stream adds the sums of its own rows to the totals of the months they report on,
and replaces those months in the table. Totals are kept in two copies per month. A trigger reads
the copy of an earlier trigger and writes the other one, so a trigger that runs again after a
failure starts from the same totals as the first time. However many triggers have run, a month has
two folders of files, and no state is held between triggers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwarehouse.sources.loads import read_if_there
from epiwarehouse.sources.warehouse import reload_table

TRIGGER, MONTH, COPY = "trigger_id", "month_label", "copy"


@dataclass(frozen=True)
class DeltaRefresh:
    """A ``foreachBatch`` function that keeps ``table`` equal to ``product`` over all rows so far.

    ``product`` turns feed rows into sums at the table's grain: ``keys`` identify a group (NULLs
    equal NULLs), ``measures`` are added up over triggers, and any other column takes the value of
    the newest trigger. ``month_column`` partitions the table; it is the month of ``day_column``.
    The totals are kept in ``folder``.
    """

    product: Callable[[DataFrame], DataFrame]
    table: str
    keys: Sequence[str]
    measures: Sequence[str]
    day_column: str
    month_column: str
    folder: str

    def __call__(self, rows: DataFrame, trigger: int) -> None:
        month = F.trunc(self.day_column, "month")
        sums = self.product(rows).withColumns(
            {
                self.month_column: month,
                TRIGGER: F.lit(trigger).cast("long"),
                MONTH: F.coalesce(F.date_format(month, "yyyy-MM"), F.lit("none")),
            }
        )
        # One trigger's sums are small and used twice; a lost executor has its part summed again.
        own = sums.persist()
        try:
            months = [row[0] for row in own.select(MONTH).distinct().collect()]
            if months:
                self._replace(own, months, trigger)
        finally:
            own.unpersist()

    def _replace(self, own: DataFrame, months: list[str], trigger: int) -> None:
        schema = T.StructType([*own.schema, T.StructField(COPY, T.IntegerType())])
        kept = read_if_there(own.sparkSession, schema, self.folder).where(F.col(MONTH).isin(months))
        earlier = kept.where(F.col(TRIGGER) < trigger)
        # The newest earlier trigger of each month, at most one row per month and copy.
        found = earlier.groupBy(MONTH, COPY).agg(F.max(TRIGGER).alias(TRIGGER)).collect()
        newest = {row[MONTH]: row[COPY] for row in sorted(found, key=lambda row: row[TRIGGER])}
        second = [name for name in months if newest.get(name) == 0]

        def in_second(column: Column) -> Column:
            return column.isin(second) if second else F.lit(False)

        # Where totals go to the second copy, they come from the first, and the other way round.
        base = earlier.where(F.col(COPY) == F.when(in_second(F.col(MONTH)), 0).otherwise(1))
        totals = self._totals(base.drop(COPY).unionByName(own)).withColumns(
            {TRIGGER: F.lit(trigger).cast("long"), COPY: in_second(F.col(MONTH)).cast("int")}
        )
        (
            totals.select(*schema.fieldNames())
            .hint("rebalance", MONTH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH, COPY)
            .parquet(self.folder)
        )
        now = read_if_there(own.sparkSession, schema, self.folder).where(
            F.col(MONTH).isin(months) & (F.col(TRIGGER) == trigger)
        )
        reload_table(now.hint("rebalance", self.month_column), self.table)

    def _totals(self, parts: DataFrame) -> DataFrame:
        """Sums of earlier triggers and of the present one added up per group."""
        keys = [*self.keys, self.month_column, MONTH]
        others = [c for c in parts.columns if c not in (*keys, *self.measures, TRIGGER)]
        return parts.groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in self.measures],
            *[F.max_by(c, TRIGGER).alias(c) for c in others],
        )
