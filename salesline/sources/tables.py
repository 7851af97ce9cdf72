"""Stored tables with atomic, restartable publication.

A table lives under `<root>/<name>/`. Every write goes to a fresh data folder
that nothing reads yet; only after the write has finished is a one-row commit
record added under `<root>/<name>/_commits/`. Readers see the table as of its
latest committed full write plus the appends committed after it, so a job
stopped half-way never exposes partial files, a failed gate leaves the
previous version current, and a rerun that finds its version already
committed reuses it instead of writing again. Nothing is ever deleted: old
versions stay on storage until an operator prunes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("committed_at_ns", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("cluster_by", T.ArrayType(T.StringType())),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)


@dataclass(frozen=True)
class Commit:
    table: str
    version: str
    mode: str
    path: str
    format: str
    committed_at_ns: int
    description: str | None
    cluster_by: tuple[str, ...]
    tags: tuple[str, ...]


# Every written part is a folder `data/part_version=<id>`, so parts of one
# table read together form one partitioned layout under `data/`.
PART_COLUMN = "part_version"


def columns_tag(pairs) -> str:
    """Commit tag exposing `source:name` columns of the committed files; None exposes all."""
    return "columns=" + ("" if not pairs else ",".join(f"{a}:{b}" for a, b in pairs))


def _exposed(commit: "Commit"):
    for t in commit.tags:
        if t.startswith("columns=") and t != "columns=":
            return [tuple(p.split(":", 1)) for p in t[len("columns="):].split(",")]
    return None


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit records seen by this store, per table. A table is listed once
        # and then kept current with this store's own commits; one store
        # instance is the single writer of its tables during a run.
        self._known: dict[str, list[Commit]] = {}
        self._listed = False

    def _commit_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def commits(self, name: str) -> list[Commit]:
        """All commit records of a table, oldest first (one small JSON file each).

        The first call lists the commit records of every table under the root
        in one read; later calls use that listing and this store's commits.
        """
        if not self._listed:
            self._list_all()
        if name not in self._known:
            self._known[name] = []
        return list(self._known[name])

    def _list_all(self) -> None:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/*/_commits/*").collect()
        except AnalysisException:
            rows = []
        found: dict[str, list[Commit]] = {}
        for r in rows:
            if r.version is None or r.table is None:
                continue
            found.setdefault(r.table, []).append(
                Commit(r.table, r.version, r.mode, r.path, r.format, r.committed_at_ns,
                       r.description, tuple(r.cluster_by or ()), tuple(r.tags or ()))
            )
        for name, cs in found.items():
            mine = self._known.get(name, [])
            merged = {(c.version, c.path): c for c in [*cs, *mine]}
            self._known[name] = sorted(merged.values(), key=lambda c: (c.committed_at_ns, c.version))
        self._listed = True

    def refresh(self) -> None:
        """Forget listed commits, so the next access lists the store again."""
        self._known.clear()
        self._listed = False

    def live_commits(self, name: str) -> list[Commit]:
        """The latest full write and the appends committed after it.

        A table that was only ever appended to consists of all its appends.
        """
        cs = self.commits(name)
        last_full = max((i for i, c in enumerate(cs) if c.mode == "overwrite"), default=0)
        return cs[last_full:]

    def has_version(self, name: str, version: str) -> bool:
        return any(c.version == version for c in self.commits(name))

    def exists(self, name: str) -> bool:
        return bool(self.live_commits(name))

    def _record(self, name: str, version: str, mode: str, path: str, fmt: str,
                description: str | None, cluster_by: Sequence[str], tags: Sequence[str]) -> Commit:
        c = Commit(name, version, mode, path, fmt, time.time_ns(), description,
                   tuple(cluster_by), tuple(tags))
        row = [(c.table, c.version, c.mode, c.path, c.format, c.committed_at_ns,
                c.description, list(c.cluster_by), list(c.tags))]
        record_dir = f"{self._commit_dir(name)}/{version}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            record_dir
        )
        self._known[name] = sorted(self.commits(name) + [c], key=lambda x: (x.committed_at_ns, x.version))
        return c

    def write_files(
        self,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        spread: bool = False,
    ) -> str:
        """Write `df` to a fresh, not yet visible data folder of the table; return its path.

        With `cluster_by`, rows are range-partitioned and sorted on those keys
        plus `order_id` when present, so readers filtering on the keys skip
        whole files and a hot key combination still spreads over several files.
        Range partitioning samples its input first, which computes it twice;
        rows that are `spread` by those keys already are only sorted.
        """
        path = f"{self.root}/{name}/data/{PART_COLUMN}={new_version()}"
        out = df
        if cluster_by:
            ranges = [*partition_by, *cluster_by, *(["order_id"] if "order_id" in df.columns else [])]
            out = df if spread else df.repartitionByRange(*ranges)
            out = out.sortWithinPartitions(*partition_by, *cluster_by)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(
        self,
        name: str,
        path: str,
        *,
        mode: str = "overwrite",
        version: str | None = None,
        description: str | None = None,
        cluster_by: Sequence[str] = (),
        tags: Sequence[str] = (),
        fmt: str = "parquet",
    ) -> Commit:
        """Make written files visible as a full version (`overwrite`) or an extra part (`append`).

        Committing a version that is already committed returns the existing record.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown write mode {mode!r}")
        version = version or new_version()
        for c in self.commits(name):
            if c.version == version:
                return c
        return self._record(name, version, mode, path, fmt, description, cluster_by, tags)

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        mode: str = "overwrite",
        version: str | None = None,
        description: str | None = None,
        cluster_by: Sequence[str] = (),
        tags: Sequence[str] = (),
    ) -> Commit:
        """Write and commit in one step; a committed `version` is not written again."""
        if version is not None:
            for c in self.commits(name):
                if c.version == version:
                    return c
        path = self.write_files(name, df, cluster_by)
        return self.commit(name, path, mode=mode, version=version, description=description,
                           cluster_by=cluster_by, tags=tags)

    def register(self, name: str, path: str, *, version: str | None = None,
                 description: str | None = None, fmt: str = "parquet") -> Commit:
        """Make existing files the current full version of a table, without copying."""
        return self.commit(name, path, version=version, description=description, fmt=fmt)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """The table as of its latest full version plus later appends.

        Each part is read with its own schema, narrowed to the columns its
        commit exposes; `columns` selects the same columns from every part
        before they are unioned.
        """
        live = self.live_commits(name)
        if not live:
            raise LookupError(f"table {name!r} has no committed version under {self.root}")
        # Consecutive parts in the same folder with the same format and exposed
        # columns are read in one load, that folder as the base path of
        # partition discovery, so a table of many appends is not a union of
        # many scans.
        groups: list[tuple[tuple, list[str]]] = []
        for c in live:
            key = (c.format, tuple(_exposed(c) or ()), c.path.rstrip("/").rsplit("/", 1)[0])
            if groups and groups[-1][0] == key:
                groups[-1][1].append(c.path)
            else:
                groups.append((key, [c.path]))
        parts = []
        for (fmt, exposed, parent), paths in groups:
            reader = self.spark.read.format(fmt)
            if len(paths) > 1:
                reader = reader.option("basePath", parent)
            df = reader.load(paths)
            if PART_COLUMN in df.columns:
                df = df.drop(PART_COLUMN)
            if exposed:
                df = df.select(*[F.col(a).alias(b) for a, b in exposed])
            parts.append(df.select(*columns) if columns else df)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def describe(self, name: str) -> Commit | None:
        live = self.live_commits(name)
        return live[0] if live else None


def publish_by_name(store: TableStore, name: str) -> None:
    """Make the last full version of a stored table readable as `name` in the session's catalog.

    The name becomes an external table over the stored files, with the
    version's description. An earlier publication is pointed at the new files
    and can no longer be read; its files are left for the storage's own
    clean-up. A managed table of that name is refused, as replacing it would
    delete its files.
    """
    spark = store.spark
    schema = store.read(name).schema
    current = store.describe(name)
    location = current.path.replace("'", "\\'")
    target = f"{spark.catalog.currentDatabase()}.{name}"
    exists = spark.catalog.tableExists(target)
    if exists and spark.catalog.getTable(target).tableType != "EXTERNAL":
        raise ValueError(f"{target} is a managed table or a view; drop or rename it before publishing")
    if exists and spark.table(target).schema != schema:
        spark.sql(f"DROP TABLE {target}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{location}'")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet LOCATION '{location}'")
    comment = "NULL" if current.description is None else "'" + current.description.replace("'", "\\'") + "'"
    spark.sql(f"COMMENT ON TABLE {target} IS {comment}")
    spark.catalog.refreshTable(target)
