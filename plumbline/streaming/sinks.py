"""A streaming sink whose write cost scales with the batch size rather than the table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumbline.sources.folders import Folder
from plumbline.sources.warehouse import Table

MAX_LAYERS = 8


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table: each batch is appended as a layer, and reads apply `resolve` across all layers.

    At `max_layers`, the newest layers are compacted into one. An older layer is included only once the newer ones
    together have reached its size, so a row is rewritten about once each time the table doubles. This requires
    `resolve` to return the same result when part of its input has already been resolved.
    """

    table: Table
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df
    partition_by: Sequence[str] = ()
    max_layers: int = MAX_LAYERS

    def read(self) -> DataFrame:
        return self.resolve(self.table.read())

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the unresolved rows of all batches except `batch_id`, or None if there are no other batches."""
        layers = self._layers_before(batch_id)
        return self.table.read(layers) if layers else None

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt with the same ID, and return the stored rows."""
        layers = self._layers_before(batch_id)
        if len(layers) >= self.max_layers:
            self._merge_newest(layers)
        return self.table.put(str(batch_id), df, self.partition_by)

    def _layers_before(self, batch_id: int) -> list[str]:
        """List all layers except `batch_id`, newest first. Each is named after the last batch it contains."""
        return sorted(set(self.table.parts()) - {str(batch_id)}, key=int, reverse=True)

    def _merge_newest(self, layers: list[str]) -> None:
        layer_paths = self.table.parts()
        sizes = [
            Folder(self.table.spark, layer_paths[layer]).size() for layer in layers
        ]
        n_to_compact = max(
            [
                2,
                *(
                    index + 1
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[:index])
                ),
            ]
        )
        compacted_df = self.resolve(self.table.read(layers[:n_to_compact])).hint(
            "rebalance", *self.partition_by
        )
        self.table.put(
            layers[0], compacted_df, self.partition_by, instead_of=layers[:n_to_compact]
        )
