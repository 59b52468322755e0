"""Sources: the warehouse tables from parquet, JDBC or loaded typed tables; user SQL over them."""

from .query import register_views, run_query
from .warehouse import (
    Warehouse,
    load_warehouse,
    read_jdbc_table,
    read_loaded_warehouse,
    read_table,
    read_warehouse,
)

__all__ = [
    "Warehouse",
    "load_warehouse",
    "read_jdbc_table",
    "read_loaded_warehouse",
    "read_table",
    "read_warehouse",
    "register_views",
    "run_query",
]
