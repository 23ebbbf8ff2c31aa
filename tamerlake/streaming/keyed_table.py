"""A keyed table in the lake that micro-batches upsert into.

The merge rule of the table (for the rating stream: keep the newest row per
key) is order-free and idempotent, so an upsert only has to *append* the
batch, already reduced to one row per key, as a new delta folder.  Reading
the table applies the same merge over the base folder and the deltas; it is a
partial aggregate, so the deltas cost little.  Every ``compact_every``
upserts the deltas are folded into a new base, so writes stay proportional to
the batch most of the time and the table is rewritten only now and then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tamerlake.sources.lake import Lake


class KeyedTable:
    def __init__(
        self,
        lake: Lake,
        name: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self.lake = lake
        self.name = name
        self.merge = merge
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        """The table's current rows: one per key after merging base and deltas."""
        return self.merge(self.lake.read(self.name))

    def upsert(self, rows: DataFrame, note: str) -> bool:
        """Merge ``rows`` into the table.

        Returns False, changing nothing, when the newest published version
        already carries ``note`` (the same micro-batch replayed after a restart).
        """
        snap = self.lake.snapshot()
        if note in snap.notes:
            return False
        delta = self.lake.write(self.name, self.merge(rows))
        current = snap.paths.get(self.name, [])
        if len(current) + 1 >= self.compact_every:
            everything = rows.sparkSession.read.parquet(*current, delta)
            base = self.lake.write(self.name, self.merge(everything))
            self.lake.publish(replace={self.name: [base]}, note=note, expect_version=snap.version)
        else:
            self.lake.publish(append={self.name: [delta]}, note=note, expect_version=snap.version)
        return True
