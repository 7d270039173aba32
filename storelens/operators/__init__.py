"""Relational building blocks that the reports share."""

from storelens.operators.joins import (
    BROADCAST_ROW_LIMIT,
    claims_per_sale,
    dealt,
    dealt_by_sale,
    dimension,
    hashed_claims,
    left_join_spreading_nulls,
)
from storelens.operators.keyed import (
    dimension_survivors,
    first_arrival,
    first_per_key,
    latest_per_key,
    nulls_last_order,
)
from storelens.operators.ranking import ranked, top_rows
from storelens.operators.tiles import equal_count_tiles

__all__ = [
    "BROADCAST_ROW_LIMIT", "claims_per_sale", "dealt", "dealt_by_sale", "dimension", "dimension_survivors",
    "hashed_claims", "left_join_spreading_nulls",
    "first_arrival", "first_per_key", "latest_per_key", "nulls_last_order", "ranked",
    "top_rows", "equal_count_tiles",
]
