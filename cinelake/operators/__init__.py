"""Reusable distributed operators that Spark does not offer as one call."""

from cinelake.operators.components import connected_components
from cinelake.operators.fill import fill_down, fill_sorted
from cinelake.operators.ranges import numbered_in_order
from cinelake.operators.topk import top_k_per_group

__all__ = [
    "connected_components",
    "fill_down",
    "fill_sorted",
    "numbered_in_order",
    "top_k_per_group",
]
