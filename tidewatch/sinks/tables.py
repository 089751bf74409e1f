"""Versioned Parquet tables.

Each version is a directory committed by a rename, so an interrupted write leaves the last
committed snapshot readable. Writing an existing version is a no-op, which makes retries idempotent.
Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.folders import Folder
from tidewatch.operators.joins import join_on_keys

VERSION_COL = "table_version"
DELETED_COL = "row_deleted"


class _VersionedTable:
    keys: list[str] | None = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def versions(self, before: int | None = None) -> list[int]:
        """List the committed versions in order, optionally only those below ``before``."""
        parsed_names = (name.partition("=") for name in self.folder.names())
        versions = sorted(
            int(value) for column, _, value in parsed_names if column == VERSION_COL
        )
        return [version for version in versions if before is None or version < before]

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest of ``versions``, skipping the listing if ``before - 1`` exists."""
        if before and self._version(before - 1).exists():
            return before - 1
        return max(self.versions(before), default=None)

    def _version(self, version: int) -> Folder:
        return self.folder / f"{VERSION_COL}={version:010d}"

    def _layout(self) -> dict:
        layout = self.folder.read_note("layout")
        if layout is None:
            raise FileNotFoundError(f"no table has been written at {self.folder.path}")
        return layout

    def _scan(self, versions: Sequence[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(self._layout()["schema"]).add(VERSION_COL, "long")
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        if versions:
            return reader.parquet(
                *(self._version(version).path for version in versions)
            )
        return reader.parquet(self.folder.path).filter(F.lit(versions is None))

    def _publish(
        self, df: DataFrame, version: int, manifest: dict | None = None
    ) -> None:
        self.folder.write_note(
            "layout", {"schema": df.schema.jsonValue(), "keys": self.keys}
        )
        with self._version(version).staged() as staging:
            df.write.mode("append").parquet(staging.path)
            if manifest:
                staging.write_note("manifest", manifest)


class AppendTable(_VersionedTable):
    """An append-only table whose directory can be read by any Parquet reader."""

    def append(self, df: DataFrame, version: int) -> bool:
        """Append ``df`` as ``version``. Return False if that version already exists."""
        if self._version(version).exists():
            return False
        self._publish(df, version)
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, optionally only from versions below ``before``."""
        df = self._scan()
        return (df if before is None else df.filter(F.col(VERSION_COL) < before)).drop(
            VERSION_COL
        )


class KeyedTable(_VersionedTable):
    """A merge-on-read table: versions store only changed rows and reads return the latest per key.

    To limit read amplification, ``fan_in`` versions in one tier are compacted into one version in
    the next. Each row is therefore rewritten O(log n) times rather than once per version. Each
    version's manifest lists the versions that make up its snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] | None = None,
        fan_in: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(self._layout()["keys"] if keys is None else keys)
        self.fan_in = fan_in

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the latest snapshot prior to version ``before``.

        ``matching`` contains some or all key columns and filters the scan before any shuffle.
        """
        live_versions = self._live(before)
        df = self._scan(live_versions)
        if matching is not None:
            df = join_on_keys(df, matching.distinct(), matching.columns, "left_semi")
        latest_df = self._newest(df) if len(live_versions) > 1 else df.drop(VERSION_COL)
        return latest_df.filter(~F.col(DELETED_COL)).drop(DELETED_COL)

    def upsert(
        self,
        df: DataFrame,
        version: int,
        *,
        delete: Column | None = None,
        delivery: str | None = None,
    ) -> bool:
        """Upsert ``df`` (one row per key) as ``version``, deleting keys where ``delete`` is true.

        Return False if that version already exists.
        """
        if self._version(version).exists():
            return False
        df = df.withColumn(DELETED_COL, F.lit(False) if delete is None else delete)
        manifest = self._manifest(version)
        live_entries, versions_to_compact, tier = manifest["live"], [], 0
        while sum(entry["tier"] == tier for entry in live_entries) >= self.fan_in - 1:
            versions_to_compact += [
                entry["version"] for entry in live_entries if entry["tier"] == tier
            ]
            live_entries, tier = [
                entry for entry in live_entries if entry["tier"] != tier
            ], tier + 1
        if versions_to_compact:
            self._discard_superseded()
            incoming_df = df.withColumn(VERSION_COL, F.lit(version))
            df = self._newest(self._scan(versions_to_compact).unionByName(incoming_df))
        manifest["live"] = [*live_entries, {"version": version, "tier": tier}]
        manifest["deliveries"] += [] if delivery is None else [delivery]
        self._publish(
            df if live_entries else df.filter(~F.col(DELETED_COL)), version, manifest
        )
        return True

    def add(self, df: DataFrame, delivery: str) -> bool:
        """Deduplicate ``df`` and upsert it as the next version.

        ``delivery`` is an idempotency key: if it was already applied, return False without writing.
        """
        if delivery in self._manifest()["deliveries"]:
            return False
        return self.upsert(
            df.distinct(), max(self.versions(), default=-1) + 1, delivery=delivery
        )

    def merge(self, changes: DataFrame, delivery: str, *agg_exprs: Column) -> bool:
        """Aggregate ``changes`` and the matching stored rows by key, then ``add`` the result."""
        if self._live():
            changes = changes.unionByName(
                self.read(matching=changes.select(*self.keys))
            )
        return self.add(changes.groupBy(*self.keys).agg(*agg_exprs), delivery)

    def superseded(self) -> list[str]:
        """List version directories that new reads no longer need.

        The table owner is responsible for expiring those written by earlier runs.
        """
        live_versions = set(self._live())
        return [
            self._version(version).path
            for version in self.versions()
            if version not in live_versions
        ]

    def _discard_superseded(self) -> None:
        """Discard superseded versions. Deferred to the next compaction so readers can finish."""
        for path in self.superseded():
            Folder(self.spark, path).discard()

    def _manifest(self, before: int | None = None) -> dict:
        latest_version = self.latest(before)
        if latest_version is None:
            return {"live": [], "deliveries": []}
        return self._version(latest_version).read_note("manifest")

    def _live(self, before: int | None = None) -> list[int]:
        return [entry["version"] for entry in self._manifest(before)["live"]]

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != VERSION_COL]
        latest_values = [
            F.max_by(name, VERSION_COL).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_values).select(*columns)
