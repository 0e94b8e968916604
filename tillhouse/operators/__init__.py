"""Domain-agnostic DataFrame operators that preserve parallelism under key skew."""

from tillhouse.operators.frames import (
    materialize,
    materialize_result,
    scratch_scope,
    shuffle_partitions,
    spread,
    union_all,
)
from tillhouse.operators.joins import (
    broadcast_if_few,
    can_broadcast,
    excluding,
    lookup,
    matching,
    narrowed,
    prefiltered,
)
from tillhouse.operators.ordered_groups import OrderedGroups

__all__ = [
    "OrderedGroups",
    "broadcast_if_few",
    "can_broadcast",
    "excluding",
    "lookup",
    "matching",
    "materialize",
    "materialize_result",
    "narrowed",
    "prefiltered",
    "scratch_scope",
    "shuffle_partitions",
    "spread",
    "union_all",
]
