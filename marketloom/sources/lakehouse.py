"""Lakehouse layout: a landing zone plus bronze, silver and gold tables under one root directory."""

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.selection import FilterSpec, filter_by_spec
from marketloom.session import scratch_folder
from marketloom.sources.tables import MissingTableError, Table, create_namespace

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")


def identifier(name: str) -> str:
    """Sanitize a name for catalogs and paths. Altered names get a hash suffix to avoid collisions."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", name.lower()).lstrip("_")
    return (
        sanitized
        if sanitized == name
        else f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}".lstrip("_")
    )


@dataclass(frozen=True)
class Lakehouse:
    """A lakehouse that stores table ``<name>_<layer>.<feed>_<dataset>`` at ``<root>/<layer>/<feed>_<dataset>``.

    Tables in all layers share the same ``format`` and writer ``options``.
    """

    spark: SparkSession
    root: str
    name: str = "market"
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Return a new, empty lakehouse in the cluster's shared directory, for trial runs and rebuilds."""
        return cls(spark, scratch_folder(spark), f"scratch_{uuid.uuid4().hex[:12]}")

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace for a layer."""
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.name}_{layer}"

    def create_namespaces(self) -> None:
        """Create each layer's namespace if it does not exist."""
        for layer in LAYERS:
            create_namespace(self.spark, self.namespace(layer), f"{self.root}/{layer}")

    def landing(self, *names: str) -> str:
        """Return the landing directory for a feed and dataset."""
        return "/".join([self.root, "landing", *map(identifier, names)])

    def table(
        self,
        layer: str,
        *names: str,
        partition_by: Sequence[str] = (),
        regroup: bool = True,
    ) -> Table:
        """Return a table in the given layer, identified by feed and dataset or by fact name."""
        table_name = "_".join(map(identifier, names))
        qualified_name = f"{self.namespace(layer)}.{table_name}"
        path = f"{self.root}/{layer}/{table_name}"
        return Table(
            self.spark,
            qualified_name,
            path,
            tuple(partition_by),
            self.format,
            self.options,
            regroup,
        )

    def read(
        self,
        table: str | None = None,
        *,
        layer: str | None = None,
        feed: str | None = None,
        dataset: str | None = None,
        where: FilterSpec | None = None,
        streaming: bool = False,
    ) -> DataFrame:
        """Read a table, named either in full or by layer, feed and dataset, through a filter mapping."""
        name_parts = (layer, feed, dataset)
        if (table and any(name_parts)) or not (table or all(name_parts)):
            raise ValueError(
                "name the table either in full or by layer, feed and dataset"
            )
        if table and self.spark.catalog.tableExists(table):
            self.spark.catalog.refreshTable(table)
            reader = self.spark.readStream if streaming else self.spark.read
            return filter_by_spec(reader.table(table), where)
        resolved_table = self._own_table(table) if table else self.table(*name_parts)
        return resolved_table.stream(where) if streaming else resolved_table.read(where)

    def _own_table(self, qualified_name: str) -> Table:
        """Resolve a table in this lakehouse, even if it is not yet registered in the session catalog."""
        namespace, _, table_name = qualified_name.lower().rpartition(".")
        for layer in LAYERS:
            if namespace == self.namespace(layer):
                return self.table(layer, table_name)
        raise MissingTableError(f"table {qualified_name} does not exist")
