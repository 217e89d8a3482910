"""Layer storage on plain Parquet: whole tables that are replaced at once, and tables that only grow.

Parquet has no transactions, so a layer has two places. A write overwrites the place that is not
in use and then marks it with the next version number; readers take the marked place with the
highest one. They see the old or the new layer, never a half-written one, and a reader of the
layer before a write finishes undisturbed. No more than one former version stays on disk, until the
next write. A group of tables (the six gold tables) shares its places and marks, so its tables are
replaced together. All file-system calls go through Hadoop's FileSystem API, so the store works on
any shared storage the cluster can reach.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.sizing import small_table

MARKER = "_COMMITTED"
PLACES = ("a", "b")
# The least and most deltas of a merge-on-read layer that are folded into a new base.
COMPACT_BOUNDS = (8, 64)
_VERSION = re.compile(rf"/v=(\d+)/{MARKER}$")


class LayerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Rows written by this store object, per table ("name" or "name/member").
        self.written_rows: dict[str, int] = {}

    def _write_counted(self, df: DataFrame, path: str, label: str) -> None:
        df.write.mode("overwrite").parquet(path)
        # Counting stored Parquet reads the row counts in the file footers, not the data.
        self.written_rows[label] = self.spark.read.parquet(path).count()

    # ---- file-system helpers ----------------------------------------------

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def _mark(self, folder: str, version: int | None) -> None:
        """Name the version that ``folder`` holds; None while it is being written."""
        out = self._fs.create(self._Path(f"{folder}/{MARKER}"), True)
        try:
            out.write(bytearray("" if version is None else str(version), "utf-8"))
        finally:
            out.close()

    def _marked(self, folder: str) -> int | None:
        path = f"{folder}/{MARKER}"
        if not self._exists(path):
            return None
        stream = self._fs.open(self._Path(path))
        try:
            return int(self._text.toString(stream, "UTF-8") or 0) or None
        finally:
            stream.close()

    # ---- layers that are replaced as a whole -------------------------------

    def place(self, name: str) -> tuple[int, str] | None:
        """Version and folder of the current layer, or None."""
        folders = [f"{self.root}/{name}/{place}" for place in PLACES]
        return max(((version, f) for f in folders if (version := self._marked(f))), default=None)

    def current_version(self, name: str) -> int | None:
        current = self.place(name)
        return current and current[0]

    def exists(self, name: str) -> bool:
        return self.place(name) is not None

    def is_committed(self, name: str, version: int) -> bool:
        return version <= (self.current_version(name) or 0)

    def read(self, name: str, member: str | None = None) -> DataFrame:
        current = self.place(name)
        if current is None:
            raise FileNotFoundError(f"layer {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(f"{current[1]}/{member}" if member else current[1])

    def _next_place(self, name: str, version: int | None) -> tuple[int, str]:
        current = self.place(name)
        free = next(p for p in PLACES if current is None or not current[1].endswith(f"/{p}"))
        return version or (current[0] if current else 0) + 1, f"{self.root}/{name}/{free}"

    def write(self, name: str, df: DataFrame, mode: str = "replace", version: int | None = None) -> str | None:
        """Store ``df`` as layer ``name``.

        ``replace`` commits a new version; ``ignore`` (create if missing) writes
        only when no committed version exists and otherwise leaves it untouched.
        Returns the committed folder, or None when nothing was written.
        """
        if mode not in ("replace", "ignore"):
            raise ValueError(f"mode must be 'replace' or 'ignore', not {mode!r}")
        if mode == "ignore" and self.exists(name):
            return None
        version, path = self._next_place(name, version)
        self._write_counted(df, path, name)
        self._mark(path, version)
        return path

    def write_group(self, name: str, tables: dict[str, DataFrame], version: int | None = None) -> str:
        """Store several tables as one version of group ``name``; all become visible together."""
        version, path = self._next_place(name, version)
        self._mark(path, None)
        for member, df in tables.items():
            self._write_counted(df, f"{path}/{member}", f"{name}/{member}")
        self._mark(path, version)
        return path

    def write_member(self, name: str, member: str, df: DataFrame) -> DataFrame:
        """Replace one table of a group, keep the others, and return it as stored."""
        current = self.place(name)
        kept = {}
        if current:
            names = [status.getPath().getName() for status in self._fs.listStatus(self._Path(current[1]))]
            kept = {n: self.read(name, n).coalesce(1) for n in names if not n.startswith("_") and n != member}
        self.write_group(name, {**kept, member: df})
        return self.read(name, member)

    def empty_former(self, name: str, members: Sequence[str] = ()) -> None:
        """Overwrite what is left of the version before the current one with empty tables."""
        _, former = self._next_place(name, None)
        if self._exists(former):
            self._mark(former, None)
            for member in members or (None,):
                path = f"{former}/{member}" if member else former
                self.read(name, member).limit(0).write.mode("overwrite").parquet(path)

    # ---- tables that only grow ----------------------------------------------

    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version:08d}"

    def write_version(self, name: str, df: DataFrame, version: int) -> None:
        """Store ``df`` beside the other versions of ``name``; writing a version again is idempotent."""
        path = self.version_path(name, version)
        df.write.mode("overwrite").parquet(path)
        self._mark(path, version)

    def versions(self, name: str, above: int = 0) -> list[int]:
        """The committed versions of ``name`` that are higher than ``above``, in order."""
        marks = self._fs.globStatus(self._Path(f"{self.root}/{name}/v=*/{MARKER}"))
        found = [int(_VERSION.search(status.getPath().toString()).group(1)) for status in marks]
        return sorted(version for version in found if version > above)

    def append(self, name: str, df: DataFrame, part: str) -> str:
        """Write ``df`` as part ``part`` of an append-only table; rewriting a part is idempotent."""
        path = f"{self.root}/{name}/part={part}"
        df.write.mode("overwrite").parquet(path)
        return path

    def read_appended(self, name: str, schema=None) -> DataFrame:
        folder = f"{self.root}/{name}"
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if not self._exists(folder):
            if schema is None:
                raise FileNotFoundError(folder)
            return self.spark.createDataFrame([], schema)
        return reader.option("recursiveFileLookup", "true").parquet(folder)


class MergeOnReadLayer:
    """A keyed layer stored as a base version plus small per-batch deltas, resolved on read.

    A batch commits only the rows it changed, as delta version ``v`` with a
    ``_version`` column, so a commit costs the size of the batch, not of the
    layer. Reading takes the base (version ``b``) and every committed delta
    above ``b`` and keeps each key's row with the highest version; the
    per-key limit runs before the shuffle, so this is one exchange of the
    delta-sized part plus the base scan. ``compact`` folds the deltas into a
    new base, which bounds how many deltas a reader resolves.
    """

    VERSION_COL = "_version"

    def __init__(self, store: LayerStore, name: str, key: str, schema):
        self.store = store
        self.name = name
        self.delta = f"{name}_delta"
        self.key = key
        self.schema = schema

    def base_version(self) -> int:
        return self.store.current_version(self.name) or 0

    def live_deltas(self) -> list[int]:
        return self.store.versions(self.delta, above=self.base_version())

    def is_committed(self, version: int) -> bool:
        return version <= self.base_version() or version in self.live_deltas()

    def _versioned(self) -> DataFrame:
        from pyspark.sql import functions as F
        from pyspark.sql import types as T

        spark = self.store.spark
        base = self.store.place(self.name)
        if base:
            rows = spark.read.schema(self.schema).parquet(base[1]).withColumn(self.VERSION_COL, F.lit(base[0]).cast("long"))
        else:
            rows = small_table(spark, [], self.schema).withColumn(self.VERSION_COL, F.lit(0).cast("long"))
        live = [self.store.version_path(self.delta, v) for v in self.store.versions(self.delta, above=base[0] if base else 0)]
        if live:
            stored = T.StructType([*self.schema.fields, T.StructField(self.VERSION_COL, T.LongType())])
            rows = rows.unionByName(spark.read.schema(stored).parquet(*live))
        return rows

    def versions_of(self, keys: DataFrame) -> DataFrame:
        """Every row stored for ``keys`` since the last compaction, the current ones among them, without a shuffle of the layer."""
        return self._versioned().join(keys, self.key, "left_semi").drop(self.VERSION_COL)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """The current layer: each key's row from the highest version holding it.

        With ``keys`` (a one-column DataFrame of keys, broadcast when small),
        only those keys are resolved; the semi join runs before the shuffle,
        so the base is scanned but not moved.
        """
        from pyspark.sql import Window
        from pyspark.sql import functions as F

        rows = self._versioned()
        if keys is not None:
            rows = rows.join(keys, self.key, "left_semi")
        if not self.live_deltas():
            return rows.drop(self.VERSION_COL)
        w = Window.partitionBy(self.key).orderBy(F.col(self.VERSION_COL).desc())
        return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", self.VERSION_COL)

    def commit(self, changed: DataFrame, version: int) -> None:
        """Commit the changed rows of one batch as delta ``version``."""
        from pyspark.sql import functions as F

        cols = [f.name for f in self.schema.fields]
        self.store.write_version(self.delta, changed.select(*cols, F.lit(version).cast("long").alias(self.VERSION_COL)), version)

    def compact_if_due(self, every: int | None = None) -> None:
        """Fold the deltas into a new base once there are ``every``, or without it as many as the base has versions.

        The base is then rewritten less often as it grows. ``COMPACT_BOUNDS`` bound how many deltas that takes.
        """
        least, most = COMPACT_BOUNDS
        if len(self.live_deltas()) >= (every or min(max(least, self.base_version()), most)):
            self.compact()

    def compact(self) -> int:
        """Fold all live deltas into a new base; return the base version."""
        live = self.live_deltas()
        if not live:
            return self.base_version()
        self.store.write(self.name, self.read(), version=live[-1])
        return live[-1]
