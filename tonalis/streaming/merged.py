"""Stored tables that a stream adds to: rows with equal keys are merged when the table is read.

Each micro-batch writes only its own rows, to a folder named for the micro-batch, so a replay after
a failure rewrites the same folder. Now and then all rows so far are merged into one folder, once the
rows since the last merge are as many as the merged ones. A micro-batch's cost thus follows its own
rows, not those stored.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonalis import paths

#: Micro-batches between two looks at whether to merge.
MERGE_EVERY = 16


class MergedTable:
    """A table in ``folder`` whose rows ``merge`` brings together.

    Merging must not depend on order or grouping: merging merged rows with others gives the same as
    merging all rows at once, as for sums, smallest values or distinct rows.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str,
                 merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.schema, self.merge = spark, folder, schema, merge
        self._written: list[tuple[int, str]] = []

    def _folders(self, kind: str) -> dict[int, str]:
        names = paths.list_names(self.spark, os.path.join(self.folder, kind))
        return {int(n): os.path.join(self.folder, kind, n) for n in names if n.isdigit()}

    def _state(self, before: int | None = None) -> tuple[int, list[str], list[str]]:
        """The last merge's number, its folder, and the folders of the micro-batches since."""
        merged = [n for n, path in self._folders("merged").items()
                  if (before is None or n < before)
                  and paths.exists(self.spark, os.path.join(path, "_SUCCESS"))]
        last = max(merged, default=-1)
        base = [os.path.join(self.folder, "merged", str(last))] if merged else []
        return last, base, [path for n, path in sorted(self._folders("added").items()) if n > last]

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The table as of the last micro-batch."""
        _, base, added = self._state()
        return self.merge(self._rows(base + added))

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        path = os.path.join(self.folder, kind, str(number))
        rows.write.mode("overwrite").parquet(path)
        self._written.append((number, path))

    def add(self, rows: DataFrame, epoch_id: int) -> None:
        """Store a micro-batch's rows; a replay replaces them."""
        self._write(self.merge(rows), "added", epoch_id)
        if (epoch_id + 1) % MERGE_EVERY:
            return
        last, base, added = self._state(before=epoch_id)
        if self._rows(added).count() >= self._rows(base).count():
            self._write(self.merge(self._rows(base + added)), "merged", epoch_id)
            # Readers may still use the state before this merge, but not the one before that.
            for number, path in [w for w in self._written if w[0] <= last]:
                if path not in base:
                    paths.remove_own(self.spark, path)
                    self._written.remove((number, path))
