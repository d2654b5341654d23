"""A folder of published tables where every publish is one atomic switch.

Parquet has no MERGE and a plan must not overwrite the files it reads. So each publish writes a
complete new version folder, and only after Spark's job commit has succeeded does it create a small
commit record. Readers take the newest committed version; a stopped or failed write leaves a version
folder without a commit record, which readers never see. Old versions stay readable by readers that
already resolved them.

Paths go through Hadoop's FileSystem API, so the store works on any shared file system Spark can
write to. The commit record also carries the table's high watermark, so an incremental run reads it
without scanning the table.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMITS = "_commits"
_DATA = "data"
PARTITIONS = "partitions"


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``, which must be set there. A local session without
    one uses a folder under its warehouse, registered as the checkpoint folder as well.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        d = f"{warehouse}/_stagemart_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder name under the shared work folder for one run."""
    return f"{shared_work_dir(spark)}/{prefix}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


@dataclass
class Version:
    table: str
    version: str
    path: str
    meta: dict = field(default_factory=dict)

    @property
    def watermark(self) -> str | None:
        return self.meta.get("watermark")


class TableStore:
    """Versioned tables under ``root``: ``root/<table>/data/<version>`` plus commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------------------------
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def _write_text(self, p: str, text: str) -> None:
        """Create a file that appears under its name only when it is complete."""
        fs, part = self._fs(p), self._path(p + ".part")
        out = fs.create(part, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(part, self._path(p)):
            raise OSError(f"cannot create {p}")

    def _read_text(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _list(self, p: str) -> list[str]:
        fs = self._fs(p)
        path = self._path(p)
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path))

    # -- versions ------------------------------------------------------------------------------
    def current(self, table: str) -> Version | None:
        """The newest committed version of ``table``, or None if it was never published."""
        commits = [n for n in self._list(f"{self.root}/{table}/{_COMMITS}") if n.endswith(".json")]
        if not commits:
            return None
        name = commits[-1]
        meta = json.loads(self._read_text(f"{self.root}/{table}/{_COMMITS}/{name}"))
        return Version(table, name[: -len(".json")], meta["path"], meta)

    def history(self, table: str) -> list[Version]:
        """Every committed version of ``table``, oldest first."""
        out = []
        for name in self.versions(table):
            meta = json.loads(self._read_text(f"{self.root}/{table}/{_COMMITS}/{name}.json"))
            out.append(Version(table, name, meta["path"], meta))
        return out

    def latest_before(self, table: str, batch_id: int) -> Version | None:
        """The newest version not written by stream batch ``batch_id`` or a later one."""
        found = None
        for v in self.history(table):
            b = v.meta.get("batch_id")
            if b is None or b < batch_id:
                found = v
        return found

    def has_batch(self, table: str, batch_id: int) -> bool:
        return any(v.meta.get("batch_id") == batch_id for v in self.history(table))

    def read_all(self, table: str) -> DataFrame | None:
        """All committed versions of an append-only table, one per batch, as one DataFrame."""
        versions = self.history(table)
        if not versions:
            return None
        return self.spark.read.schema(self.read_version(versions[0]).schema).parquet(*[v.path for v in versions])

    def layers(self, table: str, before: int | None = None) -> list[Version]:
        """The last whole version of ``table`` and the versions that only add rows to it, oldest first.

        With ``before``, versions of that stream batch and later ones are left out.
        """
        found = [v for v in self.history(table) if before is None or v.meta.get("batch_id") is None or v.meta["batch_id"] < before]
        whole = max((i for i, v in enumerate(found) if not v.meta.get("adds")), default=0)
        return found[whole:]

    def read_layers(self, table: str, before: int | None = None) -> DataFrame | None:
        """All rows of ``layers``, those that later ones supersede included."""
        layers = self.layers(table, before)
        if not layers:
            return None
        rows = self.read_version(layers[0])
        if len(layers) > 1:
            schema = self.read_version(layers[1]).schema
            rows = rows.unionByName(self.spark.read.schema(schema).parquet(*[v.path for v in layers[1:]]), allowMissingColumns=True)
        return rows

    def versions(self, table: str) -> list[str]:
        return [n[: -len(".json")] for n in self._list(f"{self.root}/{table}/{_COMMITS}") if n.endswith(".json")]

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str) -> DataFrame | None:
        v = self.current(table)
        return None if v is None else self.read_version(v)

    def read_version(self, v: Version) -> DataFrame:
        """The rows of one version: its folder, or the partition folders it lists."""
        if PARTITIONS not in v.meta:
            return self.spark.read.parquet(v.path)
        folders = sorted(v.meta[PARTITIONS].values())
        schema = T.StructType.fromJson(json.loads(v.meta["schema"]))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)

    @staticmethod
    def _new_version() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, table: str, version: str, meta: dict) -> Version:
        self._write_text(f"{self.root}/{table}/{_COMMITS}/{version}.json", json.dumps(meta, sort_keys=True))
        return Version(table, version, meta["path"], meta)

    def adopt(self, table: str, location: str, **meta) -> Version:
        """Register an existing table folder as the current version, without copying it."""
        version = self._new_version()
        return self._commit(table, version, {"path": location, **meta})

    def begin(self, table: str) -> tuple[str, str]:
        """Reserve a new version: returns (version id, folder to write it to)."""
        version = self._new_version()
        return version, f"{self.root}/{table}/{_DATA}/{version}"

    def publish(self, table: str, df: DataFrame, watermark: str | None = None, **meta) -> Version:
        """Write ``df`` as a new version and switch readers to it in one step."""
        version, path = self.begin(table)
        df.write.mode("errorifexists").parquet(path)
        return self._commit(table, version, {"path": path, "watermark": watermark, **meta})
