"""Layered tables: naming, namespaces, reads and writes.

A lake is a root folder plus a name.  Layer ``bronze`` of lake ``tierlake``
is the schema ``tierlake_bronze`` in the session catalog, and its table
``trips`` is stored at ``{root}/bronze/trips`` as an external table.

Writes go to the storage path first and register the table afterwards:

* ``replace_partitions`` uses dynamic partition overwrite on the path, so
  only the partitions present in the new rows are replaced and a rerun
  never appends twice.  Spark stages the new files under a hidden folder
  and moves them in on commit, so readers never see half-written files.
* ``append`` registers any existing files before adding rows, so an
  unregistered path is extended, never replaced.
* ``overwrite`` replaces the whole table.
* ``release`` points the names of tables written aside at their new files, and
  ``rewriting`` lets a copy stand in for partitions while they are replaced.

Registration is ``CREATE TABLE ... USING fmt LOCATION path``, which keeps
tables findable by name from any session sharing the catalog, and
``register_all`` re-creates them for a new application.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LAYERS = ("bronze", "silver", "gold")


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    Only a local-mode session without the setting gets a fresh local folder;
    on a cluster the setting is required, since a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierlake-"))
    return sc.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has just written itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


_REWRITES = "layer string, table string, partition_col string, values array<string>, copy string, done boolean"


class Lake:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, name: str = "tierlake", fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.fmt = fmt

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, name: str | None = None) -> "Lake":
        """A lake in a new folder under the shared checkpoint directory.

        Its name defaults to ``tierlake_{job}``, so different jobs in one
        session never re-point each other's table names.
        """
        root = f"{shared_dir(spark)}/tierlake-lakes/{job}-{uuid.uuid4().hex[:12]}"
        return cls(spark, root, name or f"tierlake_{job}")

    # ------------------------------------------------------------ naming

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def ensure_namespace(self, layer: str) -> None:
        """Create the layer's schema, located in the lake's layer folder."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace(layer)} LOCATION '{self.root}/{layer}'"
        )

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    # ------------------------------------------------------------ catalog

    def _registered_location(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(name):
            return None
        for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
            if r.col_name == "Location":
                return r.data_type
        return None

    def register(
        self, layer: str, table: str, partitioned: bool = False, fmt: str | None = None,
        written: DataFrame | None = None, replaced: bool = False,
    ) -> str:
        """Register the stored table by name and pick up its partitions.

        The catalog entry is re-created only when its location changed or the
        rows just ``written`` have columns it lacks (or, for a table
        ``replaced`` whole, another schema), so readers keep finding the table
        by name while new partitions are committed.  A new entry has the
        columns of all stored files together.
        """
        name = self.table_name(layer, table)
        path = self.path(layer, table)
        self.ensure_namespace(layer)
        loc = self._registered_location(name)
        same = loc is not None and loc.rstrip("/").replace("file:", "") == path.rstrip("/").replace("file:", "")
        if same and written is not None:
            known = {(f.name.lower(), f.dataType) for f in self.spark.table(name).schema}
            new = {(f.name.lower(), f.dataType) for f in written.schema}
            same = new == known if replaced else new <= known
        if not same:
            # Dropping an external table removes only the catalog entry, never files.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE TABLE {name} USING {fmt or self.fmt} OPTIONS ('mergeSchema' = 'true') LOCATION '{path}'")
        if partitioned:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {name}")
        return name

    def register_all(self, partitioned: dict[tuple[str, str], bool]) -> None:
        """Register every given (layer, table) whose files exist, e.g. in a new application."""
        for (layer, table), part in partitioned.items():
            if self.exists(layer, table):
                self.register(layer, table, part)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, table))

    # ------------------------------------------------------------ writes

    def write_partitions(self, df: DataFrame, layer: str, table: str, partition_col: str) -> None:
        """As ``replace_partitions``, for several commits in a row: the caller registers the table after the last."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).format(self.fmt).save(self.path(layer, table)))

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition_col: str) -> str:
        """Replace the partitions present in ``df``; other partitions are untouched."""
        self.write_partitions(df, layer, table, partition_col)
        return self.register(layer, table, partitioned=True, written=df)

    def clear_partitions(self, layer: str, table: str, partition_col: str, values: Sequence[str]) -> None:
        """Empty whole partitions (a month that no longer has rows) through Spark's overwrite."""
        if not values or not self.exists(layer, table):
            return
        name = self.register(layer, table, partitioned=True)
        data_cols = [c for c in self.spark.table(name).columns if c != partition_col]
        empty = self.spark.table(name).select(*data_cols).limit(0)
        view = f"tierlake_empty_{uuid.uuid4().hex[:8]}"
        # Materialize the empty source so the insert does not read its own target.
        self.spark.createDataFrame([], empty.schema).createOrReplaceTempView(view)
        try:
            for v in values:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = '{v}') "
                    f"SELECT {', '.join(f'`{c}`' for c in data_cols)} FROM {view}"
                )
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.sql(f"REFRESH TABLE {name}")

    def append(self, df: DataFrame, layer: str, table: str, partition_col: str | None = None) -> str:
        """Add rows; existing files are registered first so they are kept."""
        if self.exists(layer, table):
            self.register(layer, table, partitioned=partition_col is not None)
        w = df.write.mode("append").format(self.fmt)
        if partition_col:
            w = w.partitionBy(partition_col)
        w.save(self.path(layer, table))
        return self.register(layer, table, partitioned=partition_col is not None, written=df)

    def overwrite(self, df: DataFrame, layer: str, table: str, partition_col: str | None = None) -> str:
        """Replace the whole table."""
        w = df.write.mode("overwrite").format(self.fmt)
        if partition_col:
            w = w.partitionBy(partition_col)
        w.save(self.path(layer, table))
        return self.register(layer, table, partitioned=partition_col is not None, written=df, replaced=True)

    # ------------------------------------------------------------ load log

    def log_path(self, layer: str, table: str) -> str:
        return f"{self.root}/_loads/{layer}/{table}"

    def log_loads(self, layer: str, table: str, entries: list[tuple[str, int, int]]) -> None:
        """Record committed (period, file_id, row_count) entries; appended after the commit."""
        rows = self.spark.createDataFrame(
            [(p, int(f), int(n)) for p, f, n in entries],
            "period string, file_id bigint, row_count bigint",
        ).withColumn("loaded_at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").parquet(self.log_path(layer, table))

    def loads(self, layer: str, table: str) -> dict[str, tuple[int, int]]:
        """Latest committed ``{period: (file_id, row_count)}`` of a table, from its load log."""
        if not path_exists(self.spark, self.log_path(layer, table)):
            return {}
        try:
            log = self.spark.read.parquet(self.log_path(layer, table))
        except AnalysisException:
            return {}
        latest = log.groupBy("period").agg(F.max_by(F.struct("file_id", "row_count"), "loaded_at").alias("load"))
        return {r.period: (int(r.load.file_id), int(r.load.row_count)) for r in latest.collect()}

    def loaded_files(self, layer: str, table: str) -> dict[str, int]:
        """Latest committed ``{period: file_id}`` of a table, from its load log."""
        return {period: file_id for period, (file_id, _) in self.loads(layer, table).items()}

    # ------------------------------------------------------------ rebuilds under way

    def _rebuild_path(self) -> str:
        return f"{self.root}/_loads/rebuilds"

    def log_rebuild(self, period: str, months: Sequence[str]) -> None:
        """Record the months still to be rebuilt after a period's reload; none once they are."""
        row = self.spark.createDataFrame([(period, list(months))], "period string, months array<string>")
        row.withColumn("logged_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self._rebuild_path())

    def months_to_rebuild(self, period: str) -> set[str]:
        """Months that a stopped reload of the period left to rebuild."""
        if not path_exists(self.spark, self._rebuild_path()):
            return set()
        log = self.spark.read.schema("period string, months array<string>, logged_at timestamp").parquet(self._rebuild_path())
        last = log.filter(F.col("period") == period).agg(F.max_by("months", "logged_at").alias("months")).first()
        return set(last.months or [])

    # ------------------------------------------------------------ releases

    def write_aside(self, df: DataFrame, layer: str, table: str) -> str:
        """Write a candidate for a table into a folder of its own, where no reader looks; returns the path."""
        path = f"{self.root}/{layer}/_releases/{table}-{uuid.uuid4().hex}"
        df.write.format(self.fmt).save(path)
        return path

    def _point(self, name: str, path: str) -> None:
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING {self.fmt} LOCATION '{path}'")

    def switch(self, layer: str, table: str, path: str) -> None:
        """Let one table's name lead to files written aside; earlier files stay."""
        self.ensure_namespace(layer)
        self._point(self.table_name(layer, table), path)

    def _release_log(self) -> str:
        return f"{self.root}/_loads/releases"

    def release(self, candidates: dict[tuple[str, str], str]) -> None:
        """Let the names of several tables lead to their candidates; earlier files stay.

        The release counts once it is logged: ``restore_release`` completes one
        that was stopped while the names were switched.
        """
        rows = [(layer, table, path[len(self.root):]) for (layer, table), path in candidates.items()]
        log = self.spark.createDataFrame([(rows,)], "tables array<struct<layer: string, table: string, path: string>>")
        log.withColumn("released_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self._release_log())
        self.restore_release()

    def restore_release(self) -> None:
        """Point the tables of the last release at its files, if there was one."""
        if not path_exists(self.spark, self._release_log()):
            return
        last = self.spark.read.parquet(self._release_log()).agg(F.max_by("tables", "released_at").alias("tables")).first()
        for layer, table, path in last.tables or ():
            self.switch(layer, table, f"{self.root}{path}")

    # ------------------------------------------------------------ rewrites

    def _rewrite_log(self) -> str:
        return f"{self.root}/_loads/rewrites"

    def _log_rewrite(self, layer: str, table: str, partition_col: str, values: Sequence[str], copy: str, done: bool) -> None:
        row = self.spark.createDataFrame([(layer, table, partition_col, list(values), copy, done)], _REWRITES)
        row.coalesce(1).write.mode("append").parquet(self._rewrite_log())

    def _locate(self, layer: str, table: str, partition_col: str, values: Sequence[str], folder: str) -> None:
        name = self.table_name(layer, table)
        for value in values:
            self.spark.sql(f"ALTER TABLE {name} PARTITION ({partition_col} = '{value}') SET LOCATION '{folder}/{partition_col}={value}'")
        self.spark.sql(f"REFRESH TABLE {name}")

    @contextmanager
    def rewriting(self, rows: DataFrame, layer: str, table: str, partition_col: str, values: Sequence[str]) -> Iterator[DataFrame]:
        """While the body replaces the partitions ``values``, a copy of their ``rows`` stands in for them.

        The body gets the copy to read from.  If it fails, the copy goes on
        standing in, and ``finish_rewrites`` puts its rows back in place.
        """
        copy = f"{self.root}/_rewrites/{layer}-{table}-{uuid.uuid4().hex}"
        rows.write.partitionBy(partition_col).format(self.fmt).save(copy)
        self._log_rewrite(layer, table, partition_col, values, copy[len(self.root):], False)
        self._locate(layer, table, partition_col, values, copy)
        yield self._copied(copy, partition_col)
        self._locate(layer, table, partition_col, values, self.path(layer, table))
        self._log_rewrite(layer, table, partition_col, values, copy[len(self.root):], True)
        remove_folder(self.spark, copy)

    def _copied(self, copy: str, partition_col: str) -> DataFrame:
        # Partition values are strings, whatever they look like.
        schema = self.spark.read.format(self.fmt).load(copy).schema
        fields = ", ".join(f"`{f.name}` {'string' if f.name == partition_col else f.dataType.simpleString()}" for f in schema)
        return self.spark.read.schema(fields).format(self.fmt).load(copy)

    def finish_rewrites(self) -> None:
        """Complete rewrites that were stopped, from the copies that stand in for their partitions."""
        if not path_exists(self.spark, self._rewrite_log()):
            return
        log = self.spark.read.schema(_REWRITES).parquet(self._rewrite_log())
        for r in log.groupBy("layer", "table", "partition_col", "values", "copy").agg(F.max("done").alias("done")).filter("not done").collect():
            self.write_partitions(self._copied(f"{self.root}{r.copy}", r.partition_col), r.layer, r.table, r.partition_col)
            self.register(r.layer, r.table, partitioned=True)
            self._locate(r.layer, r.table, r.partition_col, r["values"], self.path(r.layer, r.table))
            self._log_rewrite(r.layer, r.table, r.partition_col, r["values"], r.copy, True)
