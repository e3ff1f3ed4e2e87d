"""Numbered, append-only snapshots of the ledger.

Layout under a store root (any Hadoop-compatible file system)::

    <root>/data/v<N>-<attempt>/table/     rows of version N (Parquet or CSV)
    <root>/data/v<N>-<attempt>/lineage/   inputs that produced it
    <root>/data/v<N>-<attempt>/counts/    row counts of the build steps (optional)
    <root>/_versions/<N>.json             commit record naming the attempt

A version can share rows with the one before it. Its record then lists ``parts``: the folders
that hold its rows, of which only the new ones are in its own attempt. ``append`` adds one
folder; ``write_buckets`` keeps one per hash bucket of a key and replaces those that changed.

A version exists only once its commit record is in place. The record is written
to a temporary name and renamed, so readers never see a half-written version:
an attempt that stopped before its commit is simply never listed or read, and a
rerun writes a fresh attempt. Committed versions are never overwritten. A run
identifier stored in the record makes a rerun of a finished run a no-op. The
store assumes a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ledgerline.revision import code_reference
from ledgerline.schema import LEDGER_SCHEMA, UNSCORED_ASSESSMENTS

LEGACY_NAMES = {"event_timestamp_x": "event_timestamp"}  # older snapshots' column names
_CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Nulls are written as \N so that empty text survives a CSV round trip as empty text. Text that
# starts with a backslash gets another one, so that none reads as a null.
_CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _CSV_TIME_FORMAT,
}


#: Versions are kept, so they are written in the smaller form.
_PARQUET_CODEC = "zstd"

#: Parts of an appended table from which on the next version is written as one again.
MOST_PARTS = 64


_LONGEST = 2**31 - 1


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with every text column changed."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[change(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns])


def bucket_of(key: Column, buckets: int) -> Column:
    """The hash bucket of a key, the same in every run."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class SnapshotStore:
    """Numbered versions of one table under ``root``, committed through a small log.

    Listing and commit records go through the Hadoop file system Spark is configured
    with, so the store works on any shared file system the cluster can write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._io = jvm.org.apache.commons.io.IOUtils

    # -- commit log -------------------------------------------------------------
    def _log_dir(self):
        return self._Path(f"{self.root}/_versions")

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        log = self._log_dir()
        if not self._fs.exists(log):
            return []
        found = []
        for status in self._fs.listStatus(log):
            name = status.getPath().getName()
            if name.endswith(".json") and not name.startswith("."):
                found.append(int(name[: -len(".json")]))
        return sorted(found)

    def latest_version(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def record(self, version: int) -> dict:
        stream = self._fs.open(self._Path(f"{self.root}/_versions/{version:020d}.json"))
        try:
            return json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def version_of_run(self, run_id: str) -> int | None:
        for v in self.versions():
            if self.record(v).get("run_id") == run_id:
                return v
        return None

    def _commit(self, version: int, record: dict) -> None:
        log = self._log_dir()
        self._fs.mkdirs(log)
        tmp = self._Path(f"{self.root}/_versions/.pending-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(record, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{self.root}/_versions/{version:020d}.json")
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            raise RuntimeError(f"version {version} of {self.root} is already committed")

    # -- writing ----------------------------------------------------------------
    def stage(
        self,
        df: DataFrame,
        version: int,
        fmt: str = "parquet",
        lineage: DataFrame | None = None,
        counts: Callable[[DataFrame], DataFrame] | None = None,
    ) -> dict:
        """Write the rows (and lineage) of ``version`` into a fresh attempt folder.

        ``counts`` makes the row counts to store beside them from the written rows. Nothing becomes
        visible until ``commit``; the returned record describes the attempt.
        """
        attempt = f"data/v{version}-{uuid.uuid4().hex}"
        observed = Observation(f"rows_v{version}_{uuid.uuid4().hex[:8]}")
        counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        if fmt == "csv":
            counted = _text_columns(counted, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
        writer = counted.write.mode("errorifexists")
        target = f"{self.root}/{attempt}/table"
        if fmt == "csv":
            writer.options(**_CSV_OPTIONS).csv(target)
        elif fmt == "parquet":
            writer.parquet(target, compression=_PARQUET_CODEC)
        else:
            raise ValueError(f"unknown snapshot format {fmt!r}")
        record = {
            "version": version,
            "attempt": attempt,
            "format": fmt,
            "rows": int(observed.get["rows"]),
            "columns": df.columns,
            "lineage": False,
            "escaped": fmt == "csv",
        }
        if lineage is not None:
            lineage.write.mode("errorifexists").parquet(f"{self.root}/{attempt}/lineage")
            record["lineage"] = True
        if counts is not None:
            counts(self._rows(record, df.schema)).write.mode("errorifexists").parquet(f"{self.root}/{attempt}/counts")
            record["counts"] = True
        return record

    def commit(self, record: dict, run_id: str | None = None) -> int:
        record = dict(record, run_id=run_id, code=code_reference())
        self._commit(record["version"], record)
        return record["version"]

    def write(
        self,
        df: DataFrame,
        *,
        run_id: str | None = None,
        fmt: str = "parquet",
        lineage: DataFrame | None = None,
        version: int | None = None,
        counts: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Store ``df`` as the next version (or ``version``, which must be newer) and return it.

        With ``run_id``, a run that already committed returns its version unchanged.
        """
        if run_id is not None:
            done = self.version_of_run(run_id)
            if done is not None:
                return done
        latest = self.latest_version() or 0
        if version is None:
            version = latest + 1
        elif version <= latest:
            raise ValueError(f"version {version} is not newer than {latest}")
        return self.commit(self.stage(df, version, fmt, lineage, counts), run_id)

    def _parts(self) -> dict[str, str]:
        """The folders that hold the latest version's rows, by name."""
        latest = self.latest_version()
        if latest is None:
            return {}
        record = self.record(latest)
        return record.get("parts", {record["attempt"]: f"{record['attempt']}/table"})

    def _commit_parts(self, df: DataFrame, attempt: str, version: int, parts: dict[str, str], run_id: str | None) -> int:
        record = {
            "version": version, "attempt": attempt, "format": "parquet", "columns": df.columns,
            "schema": df.schema.json(), "parts": parts, "lineage": False,
        }
        return self.commit(record, run_id)

    def append(self, df: DataFrame, run_id: str | None = None) -> int:
        """Store the latest version's rows and those of ``df`` as the next version, writing only the latter.

        Once there are many parts, all rows are written together.
        """
        done = self.version_of_run(run_id) if run_id is not None else None
        if done is not None:
            return done
        parts, version = self._parts(), (self.latest_version() or 0) + 1
        if len(parts) >= MOST_PARTS:
            df, parts = self.read_stored(schema=df.schema).unionByName(df), {}
        attempt = f"data/v{version}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{attempt}/table", compression=_PARQUET_CODEC)
        return self._commit_parts(df, attempt, version, parts | {attempt: f"{attempt}/table"}, run_id)

    def write_buckets(
        self, df: DataFrame, key: Column, buckets: int, changed: list[int] | None = None, run_id: str | None = None
    ) -> int:
        """Store a version whose ``changed`` hash buckets of ``key`` hold ``df``, the others as they were.

        Without ``changed`` the version holds ``df`` alone. All versions of a store need the same
        number of buckets.
        """
        done = self.version_of_run(run_id) if run_id is not None else None
        if done is not None:
            return done
        version = (self.latest_version() or 0) + 1
        attempt = f"data/v{version}-{uuid.uuid4().hex}"
        table = f"{attempt}/table"
        # Rebalancing splits a large bucket over several tasks and puts small ones together.
        spread = df.withColumn("bucket_", bucket_of(key, buckets)).hint("rebalance", "bucket_")
        spread.write.mode("errorifexists").partitionBy("bucket_").parquet(f"{self.root}/{table}", compression=_PARQUET_CODEC)
        names = [status.getPath().getName() for status in self._fs.listStatus(self._Path(f"{self.root}/{table}"))]
        written = {name.partition("=")[2]: f"{table}/{name}" for name in names if name.startswith("bucket_=")}
        kept = {} if changed is None else {b: folder for b, folder in self._parts().items() if int(b) not in set(changed)}
        return self._commit_parts(df, attempt, version, kept | written, run_id)

    # -- reading ----------------------------------------------------------------
    def _resolve(self, version: int | None) -> dict:
        if version is None:
            version = self.latest_version()
            if version is None:
                raise FileNotFoundError(f"no committed snapshot in {self.root}")
        return self.record(version)

    def read_stored(
        self, version: int | None = None, schema: StructType | None = None, buckets: list[int] | None = None
    ) -> DataFrame:
        """Rows of a committed version with their stored column names.

        With ``buckets``, only the rows in those hash buckets of a version written by bucket.
        """
        rec = self._resolve(version)
        if "parts" in rec:
            schema = schema or StructType.fromJson(json.loads(rec["schema"]))
            chosen = [folder for name, folder in rec["parts"].items() if buckets is None or int(name) in set(buckets)]
            if not chosen:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(*[f"{self.root}/{folder}" for folder in chosen])
        return self._rows(rec, schema)

    def _rows(self, rec: dict, schema: StructType | None) -> DataFrame:
        """The rows of an attempt written as one table."""
        path = f"{self.root}/{rec['attempt']}/table"
        if rec["format"] == "csv":
            reader = self.spark.read.options(**_CSV_OPTIONS)
            if schema is not None:
                reader = reader.schema(schema)
            rows = reader.csv(path)
            if not rec.get("escaped"):
                return rows
            return _text_columns(rows, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, _LONGEST)).otherwise(c))
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_counts(self, version: int | None = None) -> DataFrame:
        rec = self._resolve(version)
        if not rec.get("counts"):
            raise FileNotFoundError(f"version {rec['version']} has no row counts")
        return self.spark.read.parquet(f"{self.root}/{rec['attempt']}/counts")

    def read_lineage(self, version: int | None = None) -> DataFrame:
        rec = self._resolve(version)
        if not rec.get("lineage"):
            raise FileNotFoundError(f"version {rec['version']} has no lineage")
        return self.spark.read.parquet(f"{self.root}/{rec['attempt']}/lineage")


def _stored_schema(columns: list[str]) -> StructType:
    """Declared types of the stored columns, legacy names typed like their current ones."""
    by_name = {f.name: f.dataType for f in LEDGER_SCHEMA.fields}
    return StructType(
        [StructField(c, by_name.get(LEGACY_NAMES.get(c, c), StringType()), True) for c in columns]
    )


@dataclass(frozen=True)
class StoredLedger:
    """A folder of input tables together with a stored version of their ledger (the latest by default)."""

    store: SnapshotStore
    folder: str
    version: int | None = None

    def __fspath__(self) -> str:
        return self.folder


def read_ledger_snapshot(
    store: SnapshotStore,
    version: int | None = None,
    excluded: tuple[str, ...] = UNSCORED_ASSESSMENTS,
    buckets: list[int] | None = None,
) -> DataFrame:
    """A stored ledger version (the latest by default) in the current ledger layout.

    Older column names are mapped to current ones, time columns are UTC timestamps,
    and rows of the unscored assessments are removed (rows without an id stay). ``buckets``
    limits the rows to some hash buckets of a version written by bucket.
    """
    rec = store._resolve(version)
    stored = store.read_stored(rec["version"], _stored_schema(rec["columns"]), buckets)
    renamed = stored.withColumnsRenamed({old: new for old, new in LEGACY_NAMES.items() if old in stored.columns})
    cols = []
    for field in LEDGER_SCHEMA.fields:
        if field.name in renamed.columns:
            col = F.col(field.name)
            if isinstance(field.dataType, TimestampType):
                col = col.cast("timestamp")
            cols.append(col.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    typed = renamed.select(*cols)
    aid = F.col("assessment_id")
    return typed.where(aid.isNull() | ~aid.isin(*excluded))


def read_ledger_history(store: SnapshotStore, floor: int = 7) -> DataFrame:
    """Every committed version from ``floor`` to the newest, stacked by name with ``version``."""
    frames = [
        read_ledger_snapshot(store, v).select(F.lit(v).cast("int").alias("version"), "*")
        for v in store.versions()
        if v >= floor
    ]
    if not frames:
        raise FileNotFoundError(f"no committed version >= {floor} in {store.root}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
