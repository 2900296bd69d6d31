"""Reusable table operators: any table, column names as arguments."""

from salesmart.operators.dedupe import first_per_key
from salesmart.operators.keys import require_keys
from salesmart.operators.defaults import fill_defaults, impute_mean
from salesmart.operators.ranking import dense_rank_desc, previous_value_growth

__all__ = [
    "dense_rank_desc",
    "fill_defaults",
    "first_per_key",
    "impute_mean",
    "previous_value_growth",
    "require_keys",
]
