"""Layered tables that support frequent incremental writes without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wakeline.sources.versions import VersionedFolder, size_on_disk

MIN_LAYERS_TO_MERGE = 8
# Parquet readers skip whole pages, so use small pages for tables that are read selectively.
_SHORT_PAGES = {"parquet.page.row.count.limit": "1000"}


class TableChange(NamedTuple):
    """New ``rows`` to append to a table, or to overwrite it with if ``replaces`` is set.

    ``condense`` may drop or combine rows when adjacent layers are compacted, provided readers get
    the same results. Setting ``sorted_by`` lets filters on that column skip most pages. They also
    skip most files if ``rows`` and the output of ``condense`` are range-partitioned by it.
    """

    rows: DataFrame
    condense: Callable[[DataFrame], DataFrame] = lambda df: df
    replaces: bool = False
    sorted_by: str | None = None


class Layer(NamedTuple):
    """A Parquet folder's path relative to the root, and its size in bytes."""

    path: str
    size: int


class LayeredFolder(VersionedFolder):
    """Named tables, each stored as a union of layers. A version can add a layer to any of them.

    Compaction is size-tiered: the newest layers are merged once enough have a similar size. The
    cost of a write is therefore roughly proportional to its size, and the layer count grows
    logarithmically with the table. Each version lists its active layers; readers ignore the rest.
    """

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read all layers of a table. ``schema`` is required only if it may not exist yet."""
        table = self._tables().get(name)
        if table is None and schema is None:
            raise FileNotFoundError(f"{self.root} has no table {name}")
        return self._union(
            self.layers(name), schema or StructType.fromJson(table["schema"])
        )

    def layers(self, name: str) -> list[Layer]:
        """Return the layers of a table, oldest first."""
        return [
            Layer(*layer) for layer in self._tables().get(name, {}).get("layers", [])
        ]

    def add(self, tag: str, **changes: TableChange) -> None:
        """Commit changes to multiple tables atomically."""
        tables = self._tables()
        existing = {
            name: self.layers(name) for name, new in changes.items() if not new.replaces
        }
        # Metadata is written when the block exits, so it includes the layers added below.
        with self.new_version(tag, tables=tables) as path:
            for name, change in changes.items():
                layers = [
                    *existing.get(name, []),
                    self._write(change, f"{path}/{name}"),
                ]
                if n_to_merge := _count_layers_to_compact(layers):
                    merged = change.condense(
                        self._union(layers[-n_to_merge:], change.rows.schema)
                    )
                    merged_change = change._replace(rows=merged)
                    layers[-n_to_merge:] = [
                        self._write(merged_change, f"{path}/{name}-merged")
                    ]
                tables[name] = {
                    "schema": change.rows.schema.jsonValue(),
                    "layers": layers,
                }

    def _tables(self) -> dict[str, dict]:
        version = self.current()
        return {} if version is None else self.notes(version)["tables"]

    def _union(self, layers: list[Layer], schema: StructType | str) -> DataFrame:
        paths = (f"{self.root}/{layer.path}" for layer in layers)
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, change: TableChange, path: str) -> Layer:
        if change.sorted_by is None:
            change.rows.write.parquet(path)
        else:
            sorted_df = change.rows.sortWithinPartitions(change.sorted_by)
            sorted_df.write.options(**_SHORT_PAGES).parquet(path)
        return Layer(
            path.removeprefix(f"{self.root}/"), size_on_disk(self._spark, path)
        )


def _count_layers_to_compact(layers: list[Layer]) -> int:
    """Return how many of the newest layers to compact.

    A layer qualifies only if it is at most twice the total size of all newer layers.
    """
    n_layers, total_size = 1, layers[-1].size
    while n_layers < len(layers) and layers[-n_layers - 1].size <= 2 * total_size:
        n_layers += 1
        total_size += layers[-n_layers].size
    return n_layers if n_layers >= MIN_LAYERS_TO_MERGE else 0
