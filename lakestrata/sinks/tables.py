"""Stored tables in the session catalog, kept as Parquet files.

``Table`` offers what a lakehouse table API offers, built from Spark SQL DDL and
``DataFrameWriter`` on plain Parquet:

* create schema and table if absent, with partitioning *or* clustering, string
  properties and generated columns;
* append (columns matched by name, table created when missing), overwrite (written once
  as a new version that then takes the table's name, so a failing write leaves the old
  rows), skip-if-exists and fail-if-exists;
* writer options: file options (compression, maxRecordsPerFile) applied to the files
  written; ``mergeSchema``, ``overwriteSchema``, ``partitionOverwriteMode`` and
  ``replaceWhere`` honoured explicitly; anything else rejected before writing;
* upsert and delete by key or condition;
* compaction, whole table or the partitions matching a predicate (``maintenance``).

Table metadata the Parquet format has no slot for is kept in table properties under
``lakestrata.*``: the declared column order (Spark moves partition columns last),
clustering columns and generated column expressions.

Every version of a table has a folder of its own, so folders left by an earlier session are
never in the way. Writes assume a single writer per table. If a job stops between the two
renames of an overwrite, the next write brings the old version back first.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.config import lake_root, run_id
from lakestrata.names import TableName, _quote
from lakestrata.sinks.storage import child_folders, delete_tree

PROP_COLUMNS = "lakestrata.columns"
PROP_CLUSTER = "lakestrata.clusterBy"
PROP_GENERATED = "lakestrata.generated."
PROP_VERSION = "lakestrata.version"
PROP_REVISED = "lakestrata.revisedVersion"

# Writer options that change what is stored and are handled explicitly.
TABLE_OPTIONS = ("mergeSchema", "overwriteSchema", "partitionOverwriteMode", "replaceWhere")

# Parquet file options and the session settings that apply them to table inserts.
FILE_OPTIONS = {
    "compression": "spark.sql.parquet.compression.codec",
    "maxRecordsPerFile": "spark.sql.files.maxRecordsPerFile",
}

# Properties Spark sets itself and refuses in DDL.
RESERVED_PROPERTIES = ("owner", "location", "provider", "comment", "external", "is_managed_location", "transient_lastDdlTime")

MODES = ("append", "overwrite", "ignore", "errorifexists")
MODE_ALIASES = {"error": "errorifexists", "default": "errorifexists"}


@dataclass(frozen=True)
class GeneratedColumn:
    """A column computed from a SQL expression over the base columns."""

    name: str
    type: str | T.DataType
    expression: str

    @property
    def type_sql(self) -> str:
        return self.type if isinstance(self.type, str) else self.type.simpleString()

    def column(self) -> Column:
        return F.expr(self.expression).cast(self.type_sql)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session settings, restoring the previous values afterwards."""
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Most partitions a partition-scoped replace lists explicitly.
MAX_LISTED_PARTITIONS = 10_000


def _literal(value) -> str | None:
    """A SQL literal for a partition value, or None when it has no safe literal form."""
    import datetime as _dt

    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return str(value)
    if isinstance(value, _dt.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return _sql_str(value)
    return None


def _partition_spec(columns: Sequence[str], row) -> str | None:
    literals = [_literal(row[c]) for c in columns]
    if any(v is None for v in literals):
        return None
    return ", ".join(f"{_quote(c)} = {v}" for c, v in zip(columns, literals))


def cluster_rows(df: DataFrame, columns: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Range-partition rows on clustering columns and sort them inside each partition.

    ``ranges`` fixes the number of partitions; by default Spark sizes them.

    Each output file then covers a narrow range of every key: several keys are ordered along a
    curve that treats them alike. A row hash and the input partition id break ties, so a single
    hot key, or a large group of identical rows, is spread over several range partitions instead
    of landing in one task.
    """
    keys = [F.col(_quote(c)) for c in columns]
    order = keys if len(keys) == 1 else [curve_place(df, keys)]
    split = F.xxhash64(*[F.col(_quote(c)) for c in df.columns])
    placed = df.withColumns({f"__order{i}": key for i, key in enumerate(order)})
    names = [f"__order{i}" for i in range(len(order))]
    return (
        placed.withColumns({"__split": split, "__part": F.spark_partition_id()})
        .repartitionByRange(*([ranges] if ranges else []), *names, "__split", "__part")
        .sortWithinPartitions(*names)
        .drop("__split", "__part", *names)
    )


def _as_number(df: DataFrame, key: Column) -> Column:
    """A number, date or timestamp in the order of the key; of a text its first seven bytes."""
    kind = df.select(key).schema[0].dataType
    if isinstance(kind, T.BooleanType):
        return key.cast("int")
    if isinstance(kind, (T.StringType, T.BinaryType)):
        digits = F.rpad(F.hex(F.substring(key.cast("binary"), 1, 7)), 14, "0")
        return F.conv(digits, 16, 10).cast("bigint")
    return key


def curve_place(df: DataFrame, keys: Sequence[Column]) -> Column:
    """Where a row lies on a Z-order curve over the ranks of its keys.

    Ranks count the quantiles of a key below its value (up to 63, fewer for over ten keys), so
    skewed keys divide the rows as evenly as others. One aggregation finds all quantiles.
    """
    bits = max(1, min(6, 62 // len(keys)))
    parts = 1 << bits
    numbers = [_as_number(df, key) for key in keys]
    shares = [i / parts for i in range(1, parts)]
    found = df.agg(*[F.percentile_approx(n, shares, 1000).alias(f"q{i}") for i, n in enumerate(numbers)]).first()
    place = F.lit(0).cast("bigint")
    for at, (number, quantiles) in enumerate(zip(numbers, found)):
        above = [F.when(number > F.lit(q), 1).otherwise(0) for q in sorted(set(quantiles or ()))]
        rank = reduce(lambda a, b: a + b, above, F.lit(0)).cast("bigint")
        for bit in range(bits):
            own = F.shiftright(rank, bit).bitwiseAND(F.lit(1).cast("bigint"))
            place = place + F.shiftleft(own, bit * len(keys) + at)
    return place


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _loses_digits(given: T.DataType, stored: T.DataType) -> bool:
    """Whether Spark would cast silently while cutting off part of the values."""
    fractional = (T.FloatType, T.DoubleType, T.DecimalType)
    if isinstance(stored, T.DecimalType):
        return isinstance(given, T.DecimalType) and given.scale > stored.scale
    if isinstance(stored, T.IntegralType):
        return isinstance(given, fractional) and getattr(given, "scale", 1) > 0
    if isinstance(stored, T.DateType):
        return isinstance(given, (T.TimestampType, T.TimestampNTZType))
    return isinstance(stored, T.FloatType) and isinstance(given, T.DoubleType)


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_schema(spark: SparkSession, name: TableName, root: str | None = None) -> None:
    """Create the table's schema if absent, under ``root`` or else the environment's storage root.

    A schema that exists keeps the root it was created with.
    """
    parts = name.schema_parts(spark)
    if not parts:
        return
    location = f"{(root or lake_root(spark, parts[-1])).rstrip('/')}/{parts[-1]}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.schema_sql(spark)} LOCATION {_sql_str(location)}")


# Table folders that this process created, which it may delete when their table is dropped.
_OWN_FOLDERS: dict[str, str] = {}


class Table:
    """One stored table, addressed by optional catalog, schema and table name."""

    def __init__(self, spark: SparkSession, name: TableName):
        self.spark = spark
        self.name = name
        self._snapshot: dict | None = None

    @contextmanager
    def _metadata_snapshot(self) -> Iterator[None]:
        """Read properties and partition columns once for the duration of one write."""
        outer = self._snapshot is not None
        if not outer:
            self._snapshot = {}
        try:
            yield
        finally:
            if not outer:
                self._snapshot = None

    def _cached(self, key: str, load):
        if self._snapshot is None:
            return load()
        if key not in self._snapshot:
            self._snapshot[key] = load()
        return self._snapshot[key]

    @classmethod
    def of(cls, spark: SparkSession, table: str, schema: str | None = None, catalog: str | None = None):
        return cls(spark, TableName(table, schema, catalog))

    # -- metadata -------------------------------------------------------------------

    @property
    def sql_name(self) -> str:
        return self.name.sql(self.spark)

    def _schema_folder(self) -> str:
        """Where the schema keeps its files."""
        parts = self.name.schema_parts(self.spark)
        if parts:
            folder = self.spark.catalog.getDatabase(".".join(map(_quote, parts))).locationUri
        else:
            folder = lake_root(self.spark)
        return folder.rstrip("/")

    def _new_location(self) -> str:
        """A fresh folder for one version of the table."""
        return f"{self._schema_folder()}/{self.name.table}-{run_id()}"

    def earlier_folders(self) -> list[str]:
        """Folders of replaced versions that are still there, since other processes wrote them."""
        current = self.properties().get(PROP_VERSION, "").rsplit("/", 1)[-1]
        own = re.compile(re.escape(self.name.table) + r"(__new)?-[0-9a-f]{10}")
        folders = child_folders(self.spark, self._schema_folder())
        return [f for f in folders if (last := f.rsplit("/", 1)[-1]) != current and own.fullmatch(last)]

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(".".join(self.name.parts(self.spark)))

    def properties(self) -> dict[str, str]:
        def load():
            rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name}").collect()
            return {r["key"]: r["value"] for r in rows}

        return self._cached("properties", load)

    def version(self) -> str:
        """Names the table's current version; every overwrite of the whole table changes it."""
        properties = self.properties()
        return properties.get(PROP_REVISED) or properties.get(PROP_VERSION, "")

    def partition_columns(self) -> list[str]:
        def load():
            cols = self.spark.catalog.listColumns(".".join(self.name.parts(self.spark)))
            return [c.name for c in cols if c.isPartition]

        return self._cached("partitions", load)

    def cluster_columns(self) -> list[str]:
        raw = self.properties().get(PROP_CLUSTER)
        return json.loads(raw) if raw else []

    def generated_columns(self) -> list[GeneratedColumn]:
        props = self.properties()
        types = {f.name: f.dataType for f in self.spark.table(self.sql_name).schema.fields}
        out = []
        for k, v in props.items():
            if k.startswith(PROP_GENERATED):
                col = k[len(PROP_GENERATED):]
                out.append(GeneratedColumn(col, types[col], v))
        return out

    def declared_columns(self) -> list[str]:
        stored = self.spark.table(self.sql_name).columns
        raw = self.properties().get(PROP_COLUMNS)
        declared = json.loads(raw) if raw else stored
        # columns added later (schema merging) follow the declared ones
        return declared + [c for c in stored if c not in declared]

    @property
    def df(self) -> DataFrame:
        """A fresh lazy scan of the current rows, columns in declared order."""
        return self.spark.table(self.sql_name).select(
            *[F.col(_quote(c)) for c in self.declared_columns()]
        )

    # -- DDL ------------------------------------------------------------------------

    def create_schema_if_not_exists(self, root: str | None = None) -> None:
        """``root`` is where the files of all tables of a new schema go."""
        ensure_schema(self.spark, self.name, root)

    def create_if_not_exists(
        self,
        schema: T.StructType,
        cluster_by: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
        properties: Mapping[str, str] | None = None,
        generated_columns: Sequence[GeneratedColumn] | None = None,
        options: Mapping[str, str] | None = None,
    ) -> "Table":
        """Create schema and an empty table unless the table exists; an existing table is left alone."""
        if cluster_by and partition_by:
            raise ValueError("a table is either partitioned or clustered, not both")
        generated_columns = list(generated_columns or [])
        names = [f.name for f in schema.fields] + [g.name for g in generated_columns]
        columns_ddl = ", ".join(
            [_ddl_columns(schema)] if schema.fields else []
        )
        if generated_columns:
            gen_ddl = ", ".join(f"{_quote(g.name)} {g.type_sql}" for g in generated_columns)
            columns_ddl = f"{columns_ddl}, {gen_ddl}" if columns_ddl else gen_ddl
        for c in list(cluster_by or []) + list(partition_by or []):
            if c not in names:
                raise ValueError(f"layout column {c!r} is not a column of the table")
        self.create_schema_if_not_exists()
        self._recover()
        props = {PROP_COLUMNS: json.dumps(names)}
        if cluster_by:
            props[PROP_CLUSTER] = json.dumps(list(cluster_by))
        for g in generated_columns:
            props[PROP_GENERATED + g.name] = g.expression
        props.update(properties or {})
        ddl = f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({columns_ddl}) USING parquet"
        if options:
            ddl += " OPTIONS (" + ", ".join(f"{_sql_str(k)} {_sql_str(str(v))}" for k, v in options.items()) + ")"
        if partition_by:
            ddl += " PARTITIONED BY (" + ", ".join(_quote(c) for c in partition_by) + ")"
        self._create(ddl, props)
        return self

    def _create(self, ddl: str, properties: Mapping[str, str]) -> None:
        folder = self._new_location()
        pairs = ", ".join(f"{_sql_str(k)} = {_sql_str(str(v))}" for k, v in {**properties, PROP_VERSION: folder}.items())
        existed = self.exists()
        self.spark.sql(f"{ddl} LOCATION {_sql_str(folder)} TBLPROPERTIES ({pairs})")
        if not existed:
            _OWN_FOLDERS[folder] = folder

    def drop_if_exists(self) -> None:
        """Drop the table. Its files go too if this process wrote them; others are left."""
        if not self.exists():
            return
        folder = _OWN_FOLDERS.pop(self.properties().get(PROP_VERSION, ""), None)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")
        if folder:
            delete_tree(self.spark, folder)

    def _sibling(self, suffix: str) -> "Table":
        return Table(self.spark, self.name.with_table(f"{self.name.table}__{suffix}"))

    def _rename_to(self, other: "Table") -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} RENAME TO {other.sql_name}")

    def _recover(self) -> None:
        """Bring back the old version if an earlier overwrite stopped between its renames."""
        old = self._sibling("old")
        if not self.exists() and old.exists():
            old._rename_to(self)

    def _replace_with(
        self,
        rows: DataFrame,
        settings: Mapping[str, str],
        new: "Table | None" = None,
        laid_out: bool = False,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Write ``rows`` once as a new version, then let it take the table's name.

        ``new`` is an empty table to fill; by default it gets the definition of this one. Rows
        that are ``laid_out`` keep their partitions, one file each. ``properties`` change together
        with the rows.
        """
        if new is None:
            new = self._sibling("new")
            new.drop_if_exists()
            kept = {k: v for k, v in self.properties().items() if k not in (*RESERVED_PROPERTIES, PROP_REVISED)}
            new._create(f"CREATE TABLE {new.sql_name} LIKE {self.sql_name}", {**kept, **(properties or {})})
        try:
            new._insert(rows, overwrite=False, settings=settings, laid_out=laid_out)
        except Exception:
            new.drop_if_exists()
            raise
        old = self._sibling("old")
        old.drop_if_exists()
        self._rename_to(old)
        new._rename_to(self)
        old.drop_if_exists()
        self.refresh()

    # -- writes ---------------------------------------------------------------------

    def _conform(self, df: DataFrame, merge_schema: bool = False) -> DataFrame:
        """Match ``df`` to the table by column name, fill and check generated columns.

        Raises before anything is written when ``df`` has a column the table lacks (unless
        merging the schema) or lacks one of the table's base columns.
        """
        stored = self.spark.table(self.sql_name)
        table_cols = stored.columns
        generated = {g.name: g for g in self.generated_columns()}
        extra = [c for c in df.columns if c not in table_cols]
        if extra and not merge_schema:
            raise ValueError(f"columns {extra} are not in table {self.name.dotted}")
        for field in stored.schema.fields:
            if field.name in df.columns and field.name not in generated:
                self._check_type(df, field)
        if extra:
            types = {f.name: f.dataType for f in df.schema.fields}
            adds = ", ".join(f"{_quote(c)} {types[c].simpleString()}" for c in extra)
            self.spark.sql(f"ALTER TABLE {self.sql_name} ADD COLUMNS ({adds})")
            stored = self.spark.table(self.sql_name)
            table_cols = stored.columns
        missing = [c for c in table_cols if c not in df.columns and c not in generated]
        if missing and not merge_schema:
            raise ValueError(f"columns {missing} of table {self.name.dotted} are missing")
        types = {f.name: f.dataType for f in stored.schema.fields}
        out = []
        for c in table_cols:
            if c in generated:
                expected = generated[c].column()
                if c in df.columns:
                    supplied = F.col(_quote(c)).cast(types[c])
                    out.append(
                        F.when(supplied.eqNullSafe(expected), supplied)
                        .otherwise(F.raise_error(F.lit(f"generated column {c} differs from its expression")))
                        .cast(types[c])
                        .alias(c)
                    )
                else:
                    out.append(expected.cast(types[c]).alias(c))
            elif c in df.columns:
                out.append(F.col(_quote(c)).cast(types[c]).alias(c))
            else:
                out.append(F.lit(None).cast(types[c]).alias(c))
        return df.select(*out)

    @staticmethod
    def _check_type(df: DataFrame, field: T.StructField) -> None:
        """Refuse values that the stored type cannot take whole."""
        given, stored = df.schema[field.name].dataType, field.dataType
        if _loses_digits(given, stored):
            raise ValueError(
                f"column {field.name} is {stored.simpleString()}; values of type {given.simpleString()} would lose digits"
            )
        # Spark checks the other types once the query is analysed
        df.select(F.col(_quote(field.name)).cast(stored)).schema

    def _layout(self, df: DataFrame) -> DataFrame:
        """Shape the rows for the table's layout before they are written."""
        cluster = self.cluster_columns()
        if cluster:
            return cluster_rows(df, cluster)
        parts = self.partition_columns()
        if parts:
            # few, evenly sized files per partition value; AQE splits hot values
            return df.hint("rebalance", *parts)
        return df

    def _insert(self, df: DataFrame, overwrite: bool, settings: Mapping[str, str], laid_out: bool = False) -> None:
        # settings go to the session that runs the write (a streaming micro-batch runs
        # in a clone of the session that owns this table)
        with session_settings(df.sparkSession, settings):
            (df if laid_out else self._layout(df)).write.insertInto(self.sql_name, overwrite=overwrite)
        self.refresh()

    def refresh(self) -> None:
        """Drop this session's cached file listing, e.g. after another session wrote."""
        self.spark.catalog.refreshTable(".".join(self.name.parts(self.spark)))

    def write(
        self,
        df: DataFrame,
        mode: str = "append",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write ``df`` to the table with a save mode and writer options.

        A failed write leaves the table as it was, and a failed first write leaves none.
        """
        mode = MODE_ALIASES.get(mode.lower(), mode.lower())
        if mode not in MODES:
            raise ValueError(f"unknown save mode {mode!r}")
        options = dict(options or {})
        unknown = [k for k in options if k not in TABLE_OPTIONS and k not in FILE_OPTIONS]
        if unknown:
            raise ValueError(f"writer options {unknown} are not supported for Parquet tables")
        settings = {FILE_OPTIONS[k]: str(v) for k, v in options.items() if k in FILE_OPTIONS}
        merge = str(options.get("mergeSchema", "false")).lower() == "true"
        replace_schema = str(options.get("overwriteSchema", "false")).lower() == "true"
        dynamic = str(options.get("partitionOverwriteMode", "static")).lower() == "dynamic"
        replace_where = options.get("replaceWhere")
        if (replace_where or dynamic or replace_schema) and mode != "overwrite":
            raise ValueError("replaceWhere, partitionOverwriteMode and overwriteSchema need mode overwrite")

        self._recover()
        exists = self.exists()
        if exists and mode == "ignore":
            return
        if exists and mode == "errorifexists":
            raise ValueError(f"table {self.name.dotted} already exists")
        if dynamic and not (exists and self.partition_columns()):
            raise ValueError("dynamic partition overwrite needs a partitioned table")
        if replace_schema:
            materialize_table(self, df, settings)
            return
        if not exists:
            self.create_if_not_exists(df.schema)
        try:
            with self._metadata_snapshot():
                self._write_rows(df, mode, settings, merge, dynamic, replace_where)
        except Exception:
            if not exists:
                self.drop_if_exists()
            raise

    def _write_rows(self, df, mode, settings, merge, dynamic, replace_where) -> None:
        rows = self._conform(df, merge_schema=merge)
        if mode in ("append", "ignore", "errorifexists"):
            self._insert(rows, overwrite=False, settings=settings)
        elif replace_where:
            self._replace_where(rows, replace_where, settings)
        elif dynamic:
            dynamically = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
            self._insert(rows, overwrite=True, settings={**settings, **dynamically})
        else:
            self._replace_with(rows, settings)

    def uses_only_partition_columns(self, predicate: str) -> bool:
        """Whether ``predicate`` resolves against the partition columns alone."""
        parts = self.partition_columns()
        if not parts:
            return False
        fields = {f.name: f for f in self.spark.table(self.sql_name).schema.fields}
        only_parts = self.spark.createDataFrame([], T.StructType([fields[p] for p in parts]))
        try:
            only_parts.where(predicate)
        except Exception:
            return False
        return True

    def _replace_where(self, rows: DataFrame, predicate: str, settings: Mapping[str, str]) -> None:
        """Replace the rows matching ``predicate`` with ``rows``; rows not matching it stay.

        Every new row must satisfy the predicate (checked before anything changes). Old
        rows for which the predicate is false or NULL are kept. When the predicate names
        partition columns only, just the matching partitions are rewritten; otherwise the
        table is rewritten from a staged result.
        """
        cond = F.expr(predicate)
        bad = rows.where(~F.coalesce(cond, F.lit(False))).limit(1).count()
        if bad:
            raise ValueError(f"new rows do not all satisfy replaceWhere: {predicate}")
        if self.uses_only_partition_columns(predicate) and self._replace_partitions(rows, predicate, settings):
            return
        keep = self.spark.table(self.sql_name).where(~F.coalesce(cond, F.lit(False)))
        result = keep.unionByName(rows)
        self._replace_with(result, settings)

    def _replace_partitions(self, rows: DataFrame, predicate: str, settings: Mapping[str, str]) -> bool:
        """Rewrite only the partitions matching a partition-column predicate.

        Partitions holding new rows are replaced by dynamic overwrite; matching partitions
        without new rows are emptied by an empty static-partition overwrite. Returns False,
        before changing anything, when the matching partitions are too many to list or a
        partition value cannot be written as a literal.
        """
        parts = self.partition_columns()
        matched = self.spark.table(self.sql_name).where(predicate).select(*parts).distinct()
        fresh = rows.select(*parts).distinct()
        cond = reduce(lambda a, b: a & b, [matched[p].eqNullSafe(fresh[p]) for p in parts])
        emptied = matched.join(fresh, cond, "left_anti").limit(MAX_LISTED_PARTITIONS + 1).collect()
        if len(emptied) > MAX_LISTED_PARTITIONS:
            return False
        specs = [_partition_spec(parts, r) for r in emptied]
        if any(spec is None for spec in specs):
            return False
        self._insert(rows, overwrite=True, settings={**settings, "spark.sql.sources.partitionOverwriteMode": "dynamic"})
        fields = {f.name: f for f in self.spark.table(self.sql_name).schema.fields}
        data_cols = ", ".join(
            f"CAST(NULL AS {fields[c].dataType.simpleString()}) AS {_quote(c)}"
            for c in self.spark.table(self.sql_name).columns
            if c not in parts
        )
        for spec in specs:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.sql_name} PARTITION ({spec}) SELECT {data_cols} WHERE false")
        self.refresh()
        return True

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Replace the stored rows whose ``key`` occurs in ``df`` by the rows of ``df``; add the rest.

        NULL matches NULL. Several rows of ``df`` with one key are all stored. The result is
        written as a new version of the table.
        """
        self._replace_keys(df.select(*key), key, df)

    def delete_keys(self, keys: DataFrame, key: Sequence[str]) -> None:
        """Delete the stored rows whose ``key`` occurs in ``keys``, NULL matching NULL."""
        self._replace_keys(keys, key, None)

    def delete_where(self, predicate: str) -> None:
        """Delete the rows for which a SQL condition is true."""
        rows = self.spark.table(self.sql_name)
        self.write(rows.limit(0), "overwrite", {"replaceWhere": predicate})

    def _replace_keys(self, keys: DataFrame, key: Sequence[str], rows: DataFrame | None) -> None:
        self._recover()
        with self._metadata_snapshot():
            result = null_safe_semi(self.spark.table(self.sql_name), keys, key, "left_anti")
            if rows is not None:
                result = result.unionByName(self._conform(rows))
            self._replace_with(result, {})

    def revise(self, df: DataFrame, properties: Mapping[str, str] | None = None) -> None:
        """Replace all rows, but let the table pass for the same version.

        For changes after which jobs that continue from the table need not begin anew.
        ``properties`` of the table change in the same step.
        """
        self._recover()
        self._replace_with(self._conform(df), {}, properties={PROP_REVISED: self.version(), **(properties or {})})

    def append(self, df: DataFrame, options: Mapping[str, str] | None = None) -> None:
        self.write(df, "append", options)

    def overwrite(self, df: DataFrame, options: Mapping[str, str] | None = None) -> None:
        self.write(df, "overwrite", options)


def null_safe_semi(df: DataFrame, keys: DataFrame, columns: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` with (or, by ``how``, without) a match in ``keys``, NULL matching NULL."""
    names = [f"__k{i}" for i in range(len(columns))]
    k = keys.select(*[F.col(c).alias(n) for c, n in zip(columns, names)])
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k[n]) for c, n in zip(columns, names)])
    return df.join(k, cond, how)


# Most partition values a rewrite lists explicitly to prune partitions; beyond it a semi join
# restricts the rows instead (correct, but reading every partition).
MAX_PRUNE_VALUES = 10_000


def restrict_partitions(rows: DataFrame, column: str, touched: DataFrame) -> DataFrame:
    """Rows of a table partitioned by ``column`` whose partition value occurs in ``touched``.

    The touched values (dates or key buckets, bounded by their domain) are listed once and
    applied as an ``IN`` filter, which prunes partitions when the scan is planned; a semi
    join alone is not pruned because the touched side carries no selective filter. More
    than ``MAX_PRUNE_VALUES`` values fall back to the semi join.
    """
    values = [r[0] for r in touched.select(column).distinct().limit(MAX_PRUNE_VALUES + 1).collect()]
    if len(values) > MAX_PRUNE_VALUES:
        return null_safe_semi(rows, touched.select(column).distinct(), [column])
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(column).isNull()
    return rows.where(cond)


def materialize_table(
    table: Table,
    df: DataFrame,
    settings: Mapping[str, str] | None = None,
    partition_by: Sequence[str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Replace a table whole, rows and columns; the user's table properties stay.

    The result is written as a new table that then takes the old one's name, so a failing
    write leaves the old table as it was.
    """
    table._recover()
    exists = table.exists()
    kept = table.properties() if exists else {}
    props = {
        k: v for k, v in kept.items() if not k.startswith(("lakestrata.", "spark.")) and k not in RESERVED_PROPERTIES
    }
    new = table._sibling("new")
    new.drop_if_exists()
    new.create_if_not_exists(df.schema, partition_by=partition_by, properties={**props, **(properties or {})})
    if exists:
        table._replace_with(df, dict(settings or {}), new)
        return
    try:
        new._insert(df, overwrite=False, settings=dict(settings or {}))
    except Exception:
        new.drop_if_exists()
        raise
    new._rename_to(table)
    table.refresh()


def materialize(
    spark: SparkSession,
    model: str,
    result: DataFrame,
    default_schema: str,
    custom_schema: str | None = None,
    catalog: str | None = None,
) -> Table:
    """Store a model's result as ``<schema>.<model>``, replacing rows and columns.

    The schema is the custom name with surrounding white space removed, or the default
    schema when no custom name is given; the two are never joined.
    """
    schema = custom_schema.strip() if custom_schema is not None else default_schema
    table = Table(spark, TableName(model, schema, catalog))
    materialize_table(table, result)
    return table
