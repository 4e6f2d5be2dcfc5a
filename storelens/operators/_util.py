"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def colref(name: str) -> Column:
    """Column by its exact name, even when the name holds dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def rows_to_frame(agg: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one aggregated row into one output row per struct (an unpivot of a single row)."""
    return agg.select(F.inline(F.array(*structs)))


def require_comparable(df: DataFrame, columns: list[str], what: str) -> None:
    """Raise a clear error when a column type cannot be compared for equality (maps)."""
    bad = [f.name for f in df.schema.fields if f.name in columns and isinstance(f.dataType, MapType)]
    if bad:
        raise TypeError(f"{what} cannot compare map columns for equality: {', '.join(bad)}")


@dataclass(frozen=True)
class AggregateReport:
    """A report computed by one global aggregate.

    ``helpers`` are per-row columns the aggregates read, ``aggs`` the
    aggregate expressions (with aliases unique to this report) and ``rows``
    turns the single aggregated row into the report's rows.
    """

    aggs: tuple[Column, ...]
    rows: Callable[[DataFrame], DataFrame]
    helpers: Mapping[str, Column] = field(default_factory=dict)

    def run(self, df: DataFrame) -> DataFrame:
        return self.rows(fused_aggregate(df, {"report": self}))


def fused_aggregate(df: DataFrame, reports: Mapping[str, AggregateReport]) -> DataFrame:
    """One row holding the aggregates of every report, computed in a single scan of ``df``.

    Pass the result (or a written copy of it) to each report's ``rows``.
    """
    helpers: dict[str, Column] = {}
    aggs: list[Column] = []
    for report in reports.values():
        helpers.update(report.helpers)
        aggs.extend(report.aggs)
    base = df.withColumns(helpers) if helpers else df
    return base.agg(*aggs)
