"""Generic data quality rules and check reporting."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.numbers import sum_or_zero
from hoopmart.operators.joins import join_null_safe
from hoopmart.operators.reshape import union_batches
from hoopmart.session import run_concurrently
from hoopmart.sources.tables import Tables

WHOLE_ROW = "*"


@dataclass(frozen=True, eq=False)
class Check:
    """A rule applied to a table. Each row in ``rows`` where ``broken`` is true is one failure."""

    table_name: str
    rule: str
    column_name: str
    rows: DataFrame
    broken: Column

    def violations(self) -> DataFrame:
        """Return the rows that violate the rule. The check passes if there are none."""
        return self.rows.filter(self.broken)

    def failures(self) -> Column:
        """Return an aggregate expression over ``rows`` that counts violations."""
        return F.count_if(self.broken)


@dataclass(frozen=True, eq=False)
class SummaryCheck(Check):
    """A check on pre-aggregated ``rows``. Each failing row counts as ``weight`` ``offenders``."""

    weight: Column
    offenders: DataFrame

    def violations(self) -> DataFrame:
        return self.offenders

    def failures(self) -> Column:
        return sum_or_zero(F.when(self.broken, self.weight))


class TableRules:
    """Builds checks for one table. Nulls pass every rule except ``not_null`` and ``one_row_per``.

    Rules that count rows can reuse ``counts_df``, a finer-grained aggregate with a ``row_count``
    column, so that several rules share one table scan.
    """

    def __init__(self, tables: Tables, name: str):
        self.name = name
        self.rows = tables[name]

    def not_null(self, column: str) -> Check:
        """Flag rows where the column is null."""
        return Check(self.name, "not_null", column, self.rows, F.col(column).isNull())

    def in_range(self, column: str, low: float, high: float) -> Check:
        """Flag rows with a value below ``low`` or above ``high``."""
        return Check(
            self.name, "range", column, self.rows, ~F.col(column).between(low, high)
        )

    def accepted_values(
        self, column: str, values: Sequence[str], counts_df: DataFrame | None = None
    ) -> Check:
        """Flag each value that is not in ``values``, with its ``row_count``."""
        counts = self._row_counts([column], counts_df)
        return Check(
            self.name, "accepted_values", column, counts, ~F.col(column).isin(*values)
        )

    def unique(self, column: str) -> Check:
        """Flag each duplicate value, with its ``row_count``."""
        is_duplicate = F.col(column).isNotNull() & (F.col("row_count") > 1)
        return Check(
            self.name, "unique", column, self._row_counts([column]), is_duplicate
        )

    def unique_expression(self, rule: str, key: Column) -> Check:
        """Flag each duplicate value of a key expression, with its ``row_count``."""
        counts = self._row_counts([key])
        return self.custom(
            rule, counts, counts[0].isNotNull() & (F.col("row_count") > 1)
        )

    def one_row_per(self, rule: str, columns: Sequence[str]) -> Check:
        """Flag each duplicate combination of ``columns``, with its ``row_count``."""
        return self.custom(rule, self._row_counts(columns), F.col("row_count") > 1)

    def relationship(
        self, column: str, parent: DataFrame, counts_df: DataFrame | None = None
    ) -> Check:
        """Flag rows whose foreign key has no match in the parent column of the same name."""
        parent_keys = parent.select(column).distinct()
        has_key = F.col(column).isNotNull()
        orphans = self._row_counts([column], counts_df).join(
            parent_keys, column, "left_anti"
        )
        violations = join_null_safe(
            self.rows, orphans.filter(has_key), [column], "left_semi"
        )
        return SummaryCheck(
            self.name,
            "relationship",
            column,
            orphans,
            has_key,
            F.col("row_count"),
            violations,
        )

    def custom(self, rule: str, df: DataFrame, is_violation: Column) -> Check:
        """Build a table-level check evaluated on ``df``, a DataFrame derived from the table."""
        return Check(self.name, rule, WHOLE_ROW, df, is_violation)

    def _row_counts(
        self, keys: Sequence[Column | str], counts_df: DataFrame | None = None
    ) -> DataFrame:
        if counts_df is None:
            return self.rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
        return counts_df.groupBy(*keys).agg(F.sum("row_count").alias("row_count"))


def report(checks: Iterable[Check]) -> DataFrame:
    """Return one row per check with its number of ``failures`` and whether it ``passed``.

    Checks on the same DataFrame are aggregated together in a single pass.
    """
    return union_batches(_build_partial_reports(checks))


def run_checks(checks: Iterable[Check]) -> DataFrame:
    """Compute the ``report`` eagerly. Many checks run faster concurrently than as a single plan."""
    reports = _build_partial_reports(checks)
    spark = reports[0].sparkSession
    results = run_concurrently(spark, *[df.toArrow for df in reports])
    return spark.createDataFrame(
        pa.concat_tables(results, promote_options="default")
    ).coalesce(1)


def _build_partial_reports(checks: Iterable[Check]) -> list[DataFrame]:
    checks_by_df: dict[int, list[Check]] = {}
    for check in checks:
        checks_by_df.setdefault(id(check.rows), []).append(check)
    return [
        group[0]
        .rows.select(F.inline(F.array(*map(_build_report_row, group))))
        .toDF("table_name", "rule", "column_name", "failures")
        .selectExpr("*", "failures = 0 AS passed")
        for group in checks_by_df.values()
    ]


def _build_report_row(check: Check) -> Column:
    labels = (check.table_name, check.rule, check.column_name)
    return F.struct(*map(F.lit, labels), check.failures())
