"""Tillhouse: an e-commerce analytics warehouse built with Spark."""

from tillhouse.models.staging import Shop, read_shop
from tillhouse.session import create_session
from tillhouse.settings import Settings
from tillhouse.warehouse import Warehouse

__all__ = ["Settings", "Shop", "Warehouse", "create_session", "read_shop"]
