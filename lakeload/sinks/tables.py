"""A target table kept as Parquet files in a folder.

Every write has a folder of its own in the current version, and Spark's commit
protocol writes its ``_SUCCESS`` marker last: an append shows all of its rows or
none, and a replace (an upsert, a merge) writes a complete new version to which
readers switch once it is whole.  A failed write leaves nothing to clean up.  A table may start from a read-only *seed*: existing Parquet data
(say, the table as an earlier system left it) that counts as part of the
first version without being copied.  Reads take only Spark's part files
(``part-*.parquet``), so stray files beside them are ignored.

Limit: one writer per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.session import committed, write_attempt

_VERSION_PREFIX = "v"
_BASE, _APPEND = "base-", "append-"


def _version_name(n: int) -> str:
    return f"{_VERSION_PREFIX}{n:05d}"


def append_to_catalog(df: DataFrame, table: str) -> None:
    """Insert rows into an existing catalog table, columns matched by name."""
    columns = df.sparkSession.table(table).columns
    df.select(*[F.col(f"`{c}`") for c in columns]).write.insertInto(table)


class ParquetTable:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        # The table's schema once known, so later reads need no footer scan.
        self._known_schema: T.StructType | None = None

    # -- storage -------------------------------------------------------------
    def _versions(self) -> dict[int, list[str]]:
        """The finished writes of each version that is whole: its base first, then the appends."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.root)
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        found = {}
        for name in sorted(status.getPath().getName() for status in fs.listStatus(root)):
            if name.startswith(_VERSION_PREFIX) and name[1:].isdigit():
                base = committed(self.spark, f"{self.root}/{name}", _BASE)
                appended = committed(self.spark, f"{self.root}/{name}", _APPEND)
                if base or int(name[1:]) == 0 and appended:
                    found[int(name[1:])] = base[:1] + appended
        return found

    def current_version(self) -> int | None:
        return max(self._versions(), default=None)

    def _path(self, n: int) -> str:
        return f"{self.root}/{_version_name(n)}"

    def _read_parts(self, *paths: str, schema: T.StructType | None = None, glob: str = "part-*.parquet") -> DataFrame:
        reader = self.spark.read.option("pathGlobFilter", glob)
        schema = schema or self._known_schema
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        if self._known_schema is None:
            self._known_schema = df.schema
        return df

    def _read_version(self, versions: dict[int, list[str]], n: int | None) -> DataFrame | None:
        """Version ``n``; the seed belongs to the first one."""
        if self.seed is None or n:
            return None if n is None else self._read_parts(*versions[n])
        seed = self._read_parts(self.seed, glob="*.parquet")
        return seed if n is None else seed.unionByName(self._read_parts(*versions[n], schema=seed.schema))

    # -- API -----------------------------------------------------------------
    def exists(self) -> bool:
        return self.seed is not None or self.current_version() is not None

    def create(self, schema: T.StructType) -> "ParquetTable":
        """Create the table empty with ``schema``; an existing table is left as it is."""
        if not self.exists():
            write_attempt(self.spark.createDataFrame([], schema), self._path(0), _BASE)
            self._known_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
        return self

    def read(self) -> DataFrame:
        versions = self._versions()
        rows = self._read_version(versions, max(versions, default=None))
        if rows is None:
            raise FileNotFoundError(f"table {self.root} does not exist")
        return rows

    @property
    def schema(self) -> T.StructType:
        return self.read().schema

    def _aligned(self, df: DataFrame) -> DataFrame:
        fields = self.schema.fields
        names = set(df.columns)
        missing = [f.name for f in fields if f.name not in names]
        if missing:
            raise ValueError(f"rows for {self.root} lack columns {missing}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])

    def append(self, df: DataFrame) -> None:
        """Add rows, matched to the table's columns by name."""
        current = self.current_version() or 0
        write_attempt(self._aligned(df), self._path(current), _APPEND)

    def read_before(self, n: int) -> DataFrame | None:
        """The latest complete version numbered below ``n`` (the seed for ``n <= 1``)."""
        versions = self._versions()
        return self._read_version(versions, max((v for v in versions if v < n), default=None))

    def write_version(self, df: DataFrame, n: int) -> bool:
        """Write ``df`` as version ``n`` unless that version is already committed.

        A step that always computes the same version ``n`` (a replayed batch)
        is thereby harmless; nothing is deleted.
        """
        if n in self._versions():
            return False
        write_attempt(df, self._path(n), _BASE)
        return True

    def compact(self, files: int) -> int:
        """Rewrite the current rows into ``files`` files as a new version.

        Many small appends leave many small files; a compacted version reads
        faster.  Rows are spread round-robin, so no key decides a file's size.
        The old version is kept.  Returns the new version number.
        """
        return self.replace(self.read().repartition(files))

    def replace(self, df: DataFrame, keep_schema: bool = True) -> int:
        """Write ``df`` as the table's new complete version and return its number.

        Earlier versions stay where they are; readers see the new one once it
        is committed.  ``keep_schema=False`` lets the new version bring its own
        columns (a dataset rebuilt in full).
        """
        current = self.current_version()
        aligned = self._aligned(df) if self.exists() and keep_schema else df
        if not keep_schema:
            self._known_schema = None
        nxt = 1 if current is None else current + 1
        write_attempt(aligned, self._path(nxt), _BASE)
        if self._known_schema is None:
            self._known_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in aligned.schema.fields])
        return nxt
