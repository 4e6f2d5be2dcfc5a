"""DataFrame operators that work on any table; none of them triggers a Spark action."""

from storelens.operators._util import AggregateReport, fused_aggregate

__all__ = ["AggregateReport", "fused_aggregate"]
