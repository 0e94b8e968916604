"""Warehouse storage: Parquet tables under one root directory, registered in the Spark catalog."""

from tillhouse.warehouse.layout import Warehouse
from tillhouse.warehouse.table import StoredTable

__all__ = ["StoredTable", "Warehouse"]
