"""Warehouse layers, table naming and directory layout."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.folders import Folder
from tillhouse.models.marts import EVENT_FACT
from tillhouse.session import new_shared_path
from tillhouse.warehouse import catalog
from tillhouse.warehouse.table import StoredTable

# Layers rebuilt from the raw layer. Intermediate models are never persisted, but their schema is
# cleared with the others in case objects were created there manually.
DERIVED_LAYERS = ("staging", "intermediate", "marts")

# "rejected" holds rows quarantined by the raw load, "live" holds streaming output tables, and
# "summaries" holds mergeable sketches and the repair log of the last full refresh.
LAYERS = ("raw", "rejected", *DERIVED_LAYERS, "live", "summaries")

# Lookup keys for upserts into the event fact table and the live tables.
_BLOOM_FILTER_COLUMNS = ("order_id", "event_id", "payment_id")


class Warehouse:
    """A collection of tables under one root directory, with a catalog schema for each layer.

    Args:
        folder: Root directory for the tables. Defaults to a new directory under `spark.checkpoint.dir`.
        schema_prefix: Optional prefix added to each layer name to form its schema name. Warehouses
            that share a catalog need different prefixes, or they overwrite each other's entries.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, schema_prefix: str = ""
    ) -> None:
        if not re.fullmatch(r"\w*", schema_prefix, re.ASCII):
            raise ValueError(
                f"a schema prefix may hold only letters, digits and underscores: {schema_prefix!r}"
            )
        self.spark = spark
        self.folder = Folder(spark, folder or new_shared_path(spark, "warehouse")).uri
        self._schema_prefix = schema_prefix

    def schema(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}; the layers are {', '.join(LAYERS)}"
            )
        return self._schema_prefix + layer

    def table(self, layer: str, name: str) -> StoredTable:
        lookup_keys = (
            _BLOOM_FILTER_COLUMNS if layer == "live" or name == EVENT_FACT else ()
        )
        return StoredTable(
            self.spark,
            self._writable_name(layer, name),
            f"{self.folder}/{layer}/{name}",
            lookup_keys,
        )

    def mart(self, name: str) -> StoredTable:
        return self.table("marts", name)

    def published(self, layer: str, name: str) -> DataFrame:
        """Read a published table or view through the catalog."""
        return self.spark.table(f"{self.schema(layer)}.{name}")

    def publish_view(self, layer: str, name: str, query: str) -> None:
        catalog.publish_view(self.spark, self._writable_name(layer, name), query)

    def publish_files(self, layer: str, name: str, schema_ddl: str, path: str) -> None:
        """Register existing Parquet files as an external table without copying them."""
        location = Folder(self.spark, path).uri
        catalog.publish_table(
            self.spark,
            self._writable_name(layer, name),
            StructType.fromDDL(schema_ddl),
            location,
        )

    def stored_tables(self, layers: tuple[str, ...] = LAYERS) -> list[StoredTable]:
        """Return every table written to the given layers, including dropped tables."""
        return [
            self.table(layer, name)
            for layer in layers
            for name in Folder(self.spark, f"{self.folder}/{layer}").names()
        ]

    def republish(self) -> None:
        """Register all stored tables in the catalog, which starts empty in a session without a metastore."""
        for table in self.stored_tables():
            if table.exists():
                table.publish()

    def wipe(self) -> None:
        """Drop every table and view in the derived layers, leaving the raw layer unchanged."""
        for schema in map(self.schema, DERIVED_LAYERS):
            for name in catalog.list_tables_and_views(self.spark, schema):
                catalog.drop(self.spark, f"{schema}.`{name}`")
        for table in self.stored_tables(DERIVED_LAYERS):
            table.drop()

    def _writable_name(self, layer: str, name: str) -> str:
        catalog.create_schema(self.spark, self.schema(layer), f"{self.folder}/{layer}")
        return f"{self.schema(layer)}.{name}"
