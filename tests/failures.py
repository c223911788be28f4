"""Table stores for fault injection tests."""

from contextlib import contextmanager

from coverlake.schemas import Table
from coverlake.sources.store import TableStore


class FailBeforeCommitStore(TableStore):
    """Raises after writing the given table's files, simulating a job that crashes before it commits."""

    def __init__(self, store: TableStore, table: Table) -> None:
        super().__init__(store.spark, store.root)
        self.table = table

    def write_folder(self, table, df):
        folders = super().write_folder(table, df)
        if table is self.table:
            raise OSError("simulated outage")
        return folders


class FailAfterCommitStore(TableStore):
    """Raises right after a commit, simulating a stream that crashes before it checkpoints its progress."""

    def __init__(self, store: TableStore) -> None:
        super().__init__(store.spark, store.root)

    @contextmanager
    def transaction(self):
        with super().transaction() as transaction:
            yield transaction
        raise OSError("simulated outage")
