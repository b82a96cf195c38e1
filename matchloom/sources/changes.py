"""File-level change data capture: find a table's changes since a baseline by reading only the files that changed.

Data files are immutable, and updates and deletes replace only the files they affect. The full delta is therefore the
rows of the added files minus the rows of the removed files, regardless of which jobs made the changes.
"""

from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from matchloom.schema import Table
from matchloom.sources import files
from matchloom.sources.store import Change, Store


class Baseline(NamedTuple):
    """A point-in-time reference to a table's files, small enough to keep in the store's metadata."""

    parts: list[str]
    revision: str

    @classmethod
    def of(cls, store: Store, table: Table, change: Change | None = None) -> "Baseline":
        """Capture the table's current state, or the state it will have once ``change`` is committed."""
        parts = store.parts(table, change)
        return cls(parts, store.revision_of(parts))

    def is_readable(self, store: Store) -> bool:
        """Return False if a plain table file has since been replaced or removed, so that its old rows are lost."""
        try:
            return store.revision_of(self.parts) == self.revision
        except Py4JJavaError:
            return False

    def rows(self, store: Store, table: Table) -> DataFrame:
        return store.scan(table, self.parts)

    def signed_changes(self, store: Store, table: Table) -> DataFrame:
        """Return the rows of added files with ``sign`` 1, and the rows of removed files with ``sign`` -1.

        A row that only moved to another file appears with both signs.
        """
        old_parts = set(self.parts)
        new_parts = set(store.parts(table))
        removed_df, added_df = (
            store.scan(table, sorted(parts))
            for parts in (old_parts - new_parts, new_parts - old_parts)
        )
        # A partially rewritten directory is removed as a whole, and its unchanged files are re-added individually.
        if unchanged_files := set(removed_df.inputFiles()) & set(added_df.inputFiles()):
            changed_paths = (
                sorted(map(files.from_uri, set(df.inputFiles()) - unchanged_files))
                for df in (removed_df, added_df)
            )
            removed_df, added_df = (store.scan(table, paths) for paths in changed_paths)
        return added_df.withColumn("sign", lit(1)).unionByName(
            removed_df.withColumn("sign", lit(-1))
        )
