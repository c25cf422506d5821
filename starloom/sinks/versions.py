"""Tables that are replaced as a whole and keep their earlier versions readable.

Every version is a table of its own, at a folder that is never written again.  The
table's own name is a view of the current version.  Publishing, like rolling back,
changes the view in a single catalog update after all rows are stored, so readers
find a complete table at any moment.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ..session import remove_folder
from .tables import ensure_namespace, qualified, split_name, table_exists, write_snapshot


class VersionedTable:
    """Versions are numbered from 1; a number is never used twice while a later version exists."""

    def __init__(self, spark: SparkSession, name: str):
        ensure_namespace(spark, name)
        self.spark, self.name = spark, name
        self._written: dict[int, str] = {}

    def _version_name(self, version: int) -> str:
        return f"{self.name}__v{version}"

    def versions(self) -> list[int]:
        """All versions that can be read, oldest first."""
        namespace, name = split_name(self.name)
        prefix = f"{name}__v".lower()
        tables = [t.name.lower() for t in self.spark.catalog.listTables(namespace)]
        return sorted(int(t[len(prefix) :]) for t in tables if t.startswith(prefix) and t[len(prefix) :].isdigit())

    def current(self) -> int | None:
        """The version that a plain read of the table gives; None before the first one."""
        if not table_exists(self.spark, self.name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(self.name)}").where("col_name = 'View Text'").collect()
        if not rows:
            raise ValueError(f"{self.name} exists, but not as a versioned table")
        return int(rows[0].data_type.rsplit("__v", 1)[1].rstrip("`"))

    def read(self, version: int) -> DataFrame:
        if version not in self.versions():
            raise ValueError(f"{self.name} has no version {version}")
        return self.spark.table(self._version_name(version))

    def publish(self, df: DataFrame, comments: Mapping[str, str] | None = None, gate: Callable[[DataFrame], object] | None = None) -> int:
        """Store the rows as a new version and make it the current one; returns its number.

        ``gate`` is called with the stored rows first.  If it raises, the table stays at its version.
        """
        version = max([0, *self.versions()]) + 1
        self._written[version] = write_snapshot(df, self._version_name(version), comments, gate)
        self._show(version)
        return version

    def roll_back(self, version: int) -> None:
        """Make an earlier version the current one again; refuses a version that has expired."""
        self.read(version)
        self._show(version)

    def _show(self, version: int) -> None:
        exists = table_exists(self.spark, self.name)
        self.spark.sql(f"{'ALTER' if exists else 'CREATE'} VIEW {qualified(self.name)} AS SELECT * FROM {qualified(self._version_name(version))}")

    def expire(self, up_to: int) -> list[int]:
        """Give up all versions up to a number, except the current one; returns those that are gone.

        Rows that this object has stored are deleted.  Folders written by other runs are only taken out of the
        catalog; removing them is left to whoever looks after the storage.
        """
        gone = [v for v in self.versions() if v <= up_to and v != self.current()]
        for version in gone:
            self.spark.sql(f"DROP TABLE {qualified(self._version_name(version))}")
            if version in self._written:
                remove_folder(self.spark, self._written.pop(version))
        return gone
