"""Persisted tables maintained through upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tideline.operators.joins import bloom_prefilter
from tideline.operators.ordered import last_per_key
from tideline.sources.output import OutputFolder, Write, append, replace


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per key by `order`, regardless of which batch wrote it.

    Upserts are idempotent and write only the incoming rows, so their cost does not grow with the table.
    Every `max_parts` upserts, the table is compacted to drop superseded rows.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    max_parts: int = 32

    def versions(self, output: OutputFolder) -> DataFrame:
        """Read all row versions, including superseded ones. Filter by key before calling `current`."""
        return output.read(self.name, self.schema)

    def current(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.keys, self.order)

    def read(self, output: OutputFolder) -> DataFrame:
        return self.current(self.versions(output))

    def read_keys(self, output: OutputFolder, keys_df: DataFrame) -> DataFrame:
        """Read the latest rows for a superset of the keys in the staged `keys_df`. Other rows are not shuffled."""
        return self.current(bloom_prefilter(self.versions(output), keys_df, self.keys))

    def upsert(self, output: OutputFolder, updates_df: DataFrame) -> Write:
        if len(output.paths(self.name)) < self.max_parts:
            return append(self.name, self.current(updates_df))
        return replace(
            self.name, self.current(self.versions(output).unionByName(updates_df))
        )
