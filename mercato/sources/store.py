"""A versioned Parquet table store with all-or-nothing visibility.

Each table lives in ``<root>/<namespace>/<table>/`` and every write goes to a
new version folder ``v=<run id>``.  Spark's output committer writes the
``_SUCCESS`` marker only after every task has committed, so a version without
it is incomplete and invisible: readers always get the newest complete
version, never a half-written table and never a mix of old and new rows.  A
rerun after a failure simply writes a fresh version.  Versions of a
whole-warehouse build stay invisible until the build has finished, so its
tables appear together.  Old versions are left in
place for readers that are still using them; retention is an operations task.

File system access goes through Hadoop's ``FileSystem`` so that the same code
works on local disk, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.runtime import COMPRESSION, join_path, new_run_id
from mercato.schemas import TableSpec

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v="
RUNS_DIR = "_runs"
ERASURE_SUFFIX = "-erasure"


class TableStore:
    """Tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -----------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file; an existing file is an error, never overwritten."""
        fs, p = self._fs_path(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def list_files(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())

    def read_text(self, path: str) -> str | None:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return None
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    # -- tables ----------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return join_path(self.root, *name.split("."))

    def versions(self, name: str) -> list[str]:
        """All version folders of a table, oldest first."""
        return [d for d in self._list_dirs(self.table_dir(name)) if d.startswith(VERSION_PREFIX)]

    def complete_versions(self, name: str) -> list[str]:
        base = self.table_dir(name)
        return [v for v in self.versions(name) if self.exists(join_path(base, v, SUCCESS_MARKER))]

    def incomplete_versions(self, name: str) -> list[str]:
        done = set(self.complete_versions(name))
        return [v for v in self.versions(name) if v not in done]

    def next_attempt(self, name: str, run_id: str | None) -> str | None:
        """``run_id`` for a first attempt to write a table, ``run_id-r<n>`` after others."""
        if run_id is None:
            return None
        attempts = [v for v in self.versions(name)
                    if v == VERSION_PREFIX + run_id or v.startswith(f"{VERSION_PREFIX}{run_id}-r")]
        return run_id if not attempts else f"{run_id}-r{len(attempts)}"

    def unfinished_runs(self) -> list[str]:
        """Whole-warehouse builds that began but have not finished, oldest first."""
        files = self.list_files(join_path(self.root, RUNS_DIR))
        started = {f[: -len(".started")] for f in files if f.endswith(".started")}
        return sorted(started - {f[: -len(".done")] for f in files if f.endswith(".done")})

    def current_path(self, name: str) -> str | None:
        pending = tuple(VERSION_PREFIX + run_id for run_id in self.unfinished_runs())
        done = [v for v in self.complete_versions(name) if not v.startswith(pending)]
        return join_path(self.table_dir(name), done[-1]) if done else None

    def is_complete(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, spec: TableSpec | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        reader = self.spark.read
        if spec is not None:
            reader = reader.schema(spec.schema)
        return reader.parquet(path)

    def write(self, df: DataFrame, name: str, run_id: str | None = None,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and return its path (visible once complete)."""
        path = join_path(self.table_dir(name), VERSION_PREFIX + (run_id or new_run_id()))
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def register(self, spec: TableSpec) -> None:
        """Point the catalog table ``spec.name`` at the current version."""
        path = self.current_path(spec.name)
        if path is None:
            return
        ns = spec.namespace
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{join_path(self.root, ns)}'"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {spec.name}")
        self.spark.catalog.createTable(spec.name, path=path, source="parquet", schema=spec.schema)


def cast_to_spec(df: DataFrame, spec: TableSpec, more: list[str] = ()) -> DataFrame:
    """Select a table's declared columns in order, cast to the declared types, and ``more`` as they are."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns], *more)
