"""Tables that outlive a session and change in whole steps.

A saved table is a folder in the warehouse with the table's name, so any later session opens it by that name, with or
without a lasting catalog. Each change adds one folder of Parquet files: ``all`` holds the whole table anew, ``more``
adds rows to what is there. Spark marks a folder once all its files are written. A folder without that mark was left by
a run that failed and is never read, so such a run leaves the table as it was, and readers always see whole steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.sets import except_all

ALL, MORE = "all", "more"


class SavedTable:
    """A saved table by name, whether it exists already or not. One writer at a time; a second one fails."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"
        self._written: list[str] = []

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _folders(self) -> list[str]:
        """All steps in order, those of failed runs included."""
        files = self._files()
        return sorted(s.getPath().getName() for s in files.listStatus(self._path())) if files.exists(self._path()) else []

    def _current(self) -> list[str]:
        """The complete steps that make up the table now: the last whole one and all that were added to it."""
        files = self._files()
        steps = [s for s in self._folders() if files.exists(self._path(s, "_SUCCESS"))]
        whole = [i for i, s in enumerate(steps) if s.endswith(ALL)]
        return steps[whole[-1]:] if whole else steps

    def exists(self) -> bool:
        return bool(self._current())

    def read(self) -> DataFrame:
        """The table's rows as they are now; later changes don't show in this DataFrame."""
        steps = self._current()
        if not steps:
            raise LookupError(f"there is no saved table {self.name} in {self.folder}")
        return self.spark.read.parquet(*[f"{self.folder}/{s}" for s in steps])

    def _write(self, rows: DataFrame, kind: str) -> DataFrame:
        last = max((int(s.split("-")[0]) for s in self._folders()), default=0)
        step = f"{last + 1:08d}-{kind}"
        rows.write.mode("errorifexists").parquet(f"{self.folder}/{step}")
        self._written.append(step)
        return self.spark.read.parquet(f"{self.folder}/{step}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table and return them as saved. ``rows`` may be made from the table itself.

        Steps that this object wrote before are removed, but for the last one, which others may still be reading. Those
        of earlier sessions stay.
        """
        saved = self._write(rows, ALL)
        while len(self._written) > 2:
            self._files().delete(self._path(self._written.pop(0)), True)
        return saved

    def append(self, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to the table and return them as saved. What was there isn't written again."""
        return self._write(rows, MORE)

    def append_missing(self, rows: DataFrame) -> DataFrame:
        """Add as many copies of each row as the table lacks, so that adding the same rows again adds nothing."""
        return self.append(except_all(rows, self.read()) if self.exists() else rows)
