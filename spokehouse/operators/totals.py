"""Helpers for attaching aggregate totals to detail rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.arithmetic import percent


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Prepend the columns of a single-row ``summary`` to every row of a DataFrame of any size.

    The summary is a scalar subquery, so ``df`` needs no join or shuffle.
    """
    with_struct = df.withColumn(
        "_summary", summary.select(F.struct(*summary.columns)).scalar()
    )
    return with_struct.select("_summary.*", *df.columns)


def report_total(measure: str, *partition_cols: str) -> Column:
    """Return the window sum of ``measure`` over all report rows, optionally partitioned by ``partition_cols``.

    Intended for rows already aggregated to categories such as zones or channels, where it avoids a second
    scan of the fact table. If the row count grows with the data, use :func:`with_summary`.
    """
    return F.sum(measure).over(Window.partitionBy(*partition_cols))


def share_of_total(measure: str, *partition_cols: str) -> Column:
    """Return each row's ``measure`` as a percentage of :func:`report_total`."""
    return percent(measure, report_total(measure, *partition_cols))
