"""Reusable distributed steps that the jobs are composed of."""

from pricepulse.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, skew_join
from pricepulse.operators.effects import NotConvergedError, two_way_effects
from pricepulse.operators.extremes import at_either_end, pair_extremes, repeated, value_ends
from pricepulse.operators.union import tagged_union
from pricepulse.operators.components import connected_components
from pricepulse.operators.trimming import trim_cells, trimmed_summary

__all__ = [
    "DEFAULT_BROADCAST_ROWS", "NotConvergedError", "at_either_end", "bounded_broadcast", "connected_components", "pair_extremes",
    "repeated", "skew_join", "tagged_union", "trim_cells", "trimmed_summary", "two_way_effects",
    "value_ends",
]
