"""A master table of messages that lasts: exports are merged into it as they arrive, the newest export's copy winning.

The folder holds one set of rows per merge and a ledger that tells, for every
export applied, where its rows lie.  A merge writes its rows first and the
ledger last, so a job that stops in between has applied nothing and the next run
starts from the same exports again.  As copies are chosen by the order of their
exports, not by the order of merges, late exports do no harm either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.messages import MESSAGE_COLUMNS
from chatlens.sources.snapshots import Snapshots

# When rows lie in this many folders, the next merge brings them together in one.
MAX_FOLDERS = 16
EXPORT_ORDER = ("exported_at", "export_id")


def newest_copies(rows: DataFrame) -> DataFrame:
    """One row per ``local_id``: the copy from the latest export by ``exported_at``, then ``export_id``."""
    cols = [c for c in (*MESSAGE_COLUMNS, "exported_at") if c != "local_id"]
    # Few rows are copies, so they are shuffled as they are, without the order beside them.
    best = rows.repartition("local_id").groupBy("local_id").agg(F.max_by(F.struct(*cols), F.struct(*EXPORT_ORDER)).alias("_r"))
    return best.select("local_id", "_r.*")


class MasterTable:

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.ledger = Snapshots(spark, f"{self.path}/ledger")

    def applied(self) -> DataFrame:
        """``export_id`` of every export applied so far, and the ``folder`` that holds its rows."""
        ledger = self.ledger.latest()
        return self.spark.createDataFrame([], "export_id long, folder string") if ledger is None else ledger

    def apply(self, raw: DataFrame, exports: DataFrame, at_most: int | None = None) -> int:
        """Merge the next exports that are not applied yet, oldest first, and return their number.

        ``raw`` may hold rows of any exports; those of exports that are applied
        already, or are missing from ``exports``, are left out.  ``at_most`` limits
        the exports of one merge.
        """
        applied = self.applied()
        pending = exports.select("export_id", "exported_at").join(applied, "export_id", "left_anti")
        if at_most is not None:
            pending = pending.orderBy("exported_at", "export_id").limit(at_most)
        count = pending.count()
        if not count:
            return 0
        rows = newest_copies(raw.select(*MESSAGE_COLUMNS).join(pending, "export_id"))
        folders = self._folders()
        bring_together = len(folders) >= MAX_FOLDERS
        if bring_together:
            rows = newest_copies(self._rows(folders).unionByName(rows))
        folder = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        here = F.lit(folder).alias("folder")
        entries = applied.select("export_id", here if bring_together else "folder")
        self.ledger.write(entries.unionByName(pending.select("export_id", here)).coalesce(1))
        return count

    def _folders(self) -> list[str]:
        return [r["folder"] for r in self.applied().select("folder").distinct().collect()]

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def read(self) -> DataFrame | None:
        """The current row of every message, or None before the first merge."""
        folders = self._folders()
        return newest_copies(self._rows(folders)).select(*MESSAGE_COLUMNS) if folders else None
