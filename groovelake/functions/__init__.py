"""Column expressions shared by the catalogue jobs. All are built-in Spark expressions."""

from groovelake.functions.text import (
    WHITESPACE,
    blank,
    is_whole_number,
    list_items,
    norm,
    sorted_distinct,
    trim_ws,
    year_of_released,
)
from groovelake.functions.ordering import random_order_key

__all__ = [
    "WHITESPACE",
    "blank",
    "is_whole_number",
    "list_items",
    "norm",
    "sorted_distinct",
    "trim_ws",
    "year_of_released",
    "random_order_key",
]
