"""Derived tables that are refreshed incrementally as their source partitions change."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame

from starloom.sources.warehouse import Warehouse, partition_value


@dataclass(frozen=True)
class DerivedTable:
    """A table whose partitions are each computed from a set of partitions in ``sources``.

    ``partition_of`` maps a source partition value to a target partition value, both as strings.
    Every load writes new folders, so a hash of a partition's source paths detects staleness.
    """

    warehouse: Warehouse
    table: str
    partition_by: str
    sources: Sequence[str]
    partition_of: Callable[[str], str] = str

    def stale_partitions(self) -> list[str]:
        """Return partitions whose sources were loaded, replaced or emptied since the last refresh."""
        stored_digests = json.loads(self.warehouse.mark(self._mark) or "{}")
        return sorted(
            {
                partition
                for partition, _ in stored_digests.items() ^ self._digests().items()
            }
        )

    def refresh(self, build: Callable[[list[str]], DataFrame]) -> list[str]:
        """Atomically overwrite stale partitions with ``build(stale)`` and return their values."""
        digests = self._digests()
        stale = self.stale_partitions()
        if stale or not self.warehouse.has(self.table):
            with self.warehouse.load() as txn:
                txn.replace_partitions(
                    self.table, build(stale), self.partition_by, stale
                )
                txn.marks[self._mark] = json.dumps(digests)
        return stale

    @property
    def _mark(self) -> str:
        return f"{self.table}.sources"

    def _digests(self) -> dict[str, str]:
        digests = defaultdict(sha256)
        for table in self.sources:
            for folder in self.warehouse.folders(table):
                relative_path = folder.removeprefix(self.warehouse.root)
                digests[self.partition_of(partition_value(folder))].update(
                    relative_path.encode()
                )
        return {
            partition: digest.hexdigest()[:16] for partition, digest in digests.items()
        }
