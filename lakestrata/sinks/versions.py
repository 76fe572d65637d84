"""Tables whose earlier versions can be read and brought back.

The rows of all versions lie in one Parquet table, ``<name>__parts``, which holds the rows of each
write in a partition of their own. A version is a set of such parts, so an append stores only its
own rows and bringing a version back stores none. ``<name>`` itself is a view of the newest
version. Replacing the view is what completes a write: until then readers see the old rows, and a
write that fails leaves them.

Like other tables here, one writer at a time is assumed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.names import TableName, _quote
from lakestrata.sinks.storage import delete_tree
from lakestrata.sinks.tables import PROP_VERSION, Table, _sql_str

PART = "written_part"
PROP_VERSIONS = "lakestrata.versions"

# Folders of parts that this process wrote, which it may delete once no version needs them.
_OWN_PARTS: dict[tuple[str, int], str] = {}

# The parts of a version as runs of consecutive numbers, so that many appends stay one short entry.
Runs = list[list[int]]


def _condition(runs: Runs) -> str:
    return " OR ".join(f"{PART} BETWEEN {first} AND {last}" for first, last in runs) or "false"


def _with_part(runs: Runs, part: int) -> Runs:
    if runs and runs[-1][1] == part - 1:
        return [*runs[:-1], [runs[-1][0], part]]
    return [*runs, [part, part]]


class VersionedTable:
    """A stored table that numbers its writes from 1 and keeps what each of them made of it."""

    def __init__(self, spark: SparkSession, name: TableName):
        self.spark = spark
        self.name = name
        self.parts = Table(spark, name.with_table(f"{name.table}__parts"))

    def _versions(self) -> dict[int, Runs]:
        table = Table(self.spark, self.name)
        if not table.exists():
            return {}
        return {int(k): runs for k, runs in json.loads(table.properties()[PROP_VERSIONS]).items()}

    def _stored_parts(self) -> list[int]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.parts.sql_name}").collect()
        return sorted(int(r[0].split("=")[1]) for r in rows)

    def _publish(self, versions: dict[int, Runs]) -> None:
        columns = ", ".join(_quote(c) for c in self.parts.declared_columns() if c != PART)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name.sql(self.spark)} "
            f"TBLPROPERTIES ({_sql_str(PROP_VERSIONS)} = {_sql_str(json.dumps(versions))}) "
            f"AS SELECT {columns} FROM {self.parts.sql_name} WHERE {_condition(versions[max(versions)])}"
        )

    @property
    def versions(self) -> list[int]:
        """Numbers of the versions that can be read, oldest first."""
        return sorted(self._versions())

    @property
    def df(self) -> DataFrame:
        """The current rows."""
        return self.spark.table(self.name.sql(self.spark))

    def as_of(self, version: int) -> DataFrame:
        """The rows as they were after write number ``version``."""
        return self.parts.df.where(_condition(self._kept(version))).drop(PART)

    def _kept(self, version: int) -> Runs:
        versions = self._versions()
        if version not in versions:
            raise ValueError(f"{self.name.dotted} has no version {version}; it keeps {sorted(versions)}")
        return versions[version]

    def append(self, rows: DataFrame) -> int:
        """Add rows, matched by column name; returns the number of the new version."""
        versions = self._versions()
        return self._write(rows, versions, versions[max(versions)] if versions else [])

    def overwrite(self, rows: DataFrame) -> int:
        """Replace all rows, which may be computed from the table itself."""
        return self._write(rows, self._versions(), [])

    def _write(self, rows: DataFrame, versions: dict[int, Runs], kept: Runs) -> int:
        if not self.parts.exists():
            self.parts.create_if_not_exists(rows.withColumn(PART, F.lit(0)).schema, partition_by=[PART])
        used = [last for runs in versions.values() for _, last in runs]
        # a write that stopped before it was published may have left a part
        part = max([0, *used, *self._stored_parts()]) + 1
        self.parts.append(rows.withColumn(PART, F.lit(part)))
        _OWN_PARTS[self.parts.sql_name, part] = f"{self.parts.properties()[PROP_VERSION]}/{PART}={part}"
        return self._add(versions, _with_part(kept, part))

    def _add(self, versions: dict[int, Runs], runs: Runs) -> int:
        version = max(versions, default=0) + 1
        self._publish({**versions, version: runs})
        return version

    def restore(self, version: int) -> int:
        """Bring a version back. This is a write like any other and can be undone in turn."""
        return self._add(self._versions(), self._kept(version))

    def forget_versions(self, keep: int) -> list[int]:
        """Forget all but the newest ``keep`` versions and delete the files that only they need.

        Files that another process wrote are left in place. Returns the numbers of their parts,
        folders ``written_part=<number>`` of the parts table, which an operator may delete.
        """
        if keep < 1:
            raise ValueError("the newest version is always kept")
        versions = self._versions()
        if not versions:
            return []
        kept = {v: versions[v] for v in sorted(versions)[-keep:]}
        self._publish(kept)
        needed = [run for runs in kept.values() for run in runs]
        left = []
        for part in self._stored_parts():
            if any(first <= part <= last for first, last in needed):
                continue
            folder = _OWN_PARTS.pop((self.parts.sql_name, part), None)
            if folder is None:
                left.append(part)
                continue
            self.spark.sql(f"ALTER TABLE {self.parts.sql_name} DROP IF EXISTS PARTITION ({PART} = {part})")
            delete_tree(self.spark, folder)
        self.parts.refresh()
        return left
