"""Keyed tables published as whole versions under one root folder.

Each attempt to write a version goes to its own new folder
``<root>/v=<number>.<token>``, so nothing is ever written over or deleted.
A version counts as published only once its ``_meta.json`` exists; that
small file is written after the data, to a temporary name and then renamed,
so readers see a version whole or not at all, and a failed attempt is simply
an unpublished folder that readers ignore. Paths go through the Hadoop
FileSystem API, so the same code works on a local disk, HDFS or an object
store.

A large table that changes a little at a time is kept in buckets by id. A
version then writes only the buckets that changed and names the folders of
earlier versions for all others.

A table that grows with each version can be published as additions. A version
then writes only new rows, and which earlier ones no longer count.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

META = "_meta.json"


def id_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(count))


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._io = jvm.org.apache.commons.io.IOUtils

    def _path(self, *parts: str):
        return self._Path("/".join([self.root, *parts]))

    def _published(self) -> dict[int, str]:
        """Version number -> folder name of its published attempt (the first by name if several)."""
        root = self._path()
        if not self._fs.exists(root):
            return {}
        out: dict[int, str] = {}
        for st in sorted(self._fs.listStatus(root), key=lambda s: s.getPath().getName()):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v=") and self._fs.exists(self._path(name, META)):
                out.setdefault(int(name[2:].split(".")[0]), name)
        return out

    def version_dir(self, version: int) -> str:
        return f"{self.root}/{self._published()[version]}"

    def versions(self) -> list[int]:
        """Published versions, ascending."""
        return sorted(self._published())

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def meta(self, version: int) -> dict:
        stream = self._fs.open(self._path(self._published()[version], META))
        try:
            return json.loads(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        meta = self.meta(version)
        if "added" in meta:
            rows, gone = (self.spark.read.parquet(*(f"{self.root}/{folder}/{kind}" for folder in meta["added"])) for kind in ("rows", "gone"))
            return rows.join(gone, gone.columns, "left_anti").drop("part")
        parts = meta.get("buckets")
        return self.spark.read.parquet(self.version_dir(version)) if parts is None else self.read_buckets(version, list(parts))

    def read_buckets(self, version: int, buckets: list[str]) -> DataFrame:
        """The rows of some buckets of a version that ``publish_buckets`` wrote; all of its columns, whatever buckets there are."""
        meta = self.meta(version)
        schema = T.StructType.fromJson(meta["schema"])
        paths = [f"{self.root}/{meta['buckets'][b]}" for b in buckets if b in meta["buckets"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish(self, df: DataFrame, version: int, meta: dict) -> bool:
        """Write ``df`` as ``version``; returns False when that version is already published."""
        if version in self.versions():
            return False
        folder = self._new_folder(version)
        df.write.parquet(f"{self.root}/{folder}")
        return self._finish(folder, version, meta)

    def publish_added(self, df: DataFrame, gone: DataFrame, version: int, meta: dict, based_on: int | None = None) -> bool:
        """Publish the rows of ``based_on`` and those of ``df`` as ``version``, writing only the latter.

        ``gone`` names earlier rows that no longer count, by key columns of ``df`` and ``part``, the version that added them.
        """
        if version in self.versions():
            return False
        folder = self._new_folder(version)
        df.withColumn("part", F.lit(version)).write.parquet(f"{self.root}/{folder}/rows")
        gone.write.parquet(f"{self.root}/{folder}/gone")
        before = [] if based_on is None else self.meta(based_on)["added"]
        return self._finish(folder, version, {**meta, "added": [*before, folder]})

    def publish_buckets(self, df: DataFrame, version: int, meta: dict, count: int, based_on: int | None = None) -> bool:
        """Write ``df`` as ``version`` in ``count`` buckets by ``id``; buckets without rows in it stay as in ``based_on``."""
        if version in self.versions():
            return False
        folder = self._new_folder(version)
        df.withColumn("bucket", id_bucket(count)).repartitionById(count, F.col("bucket").cast("int")).write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        names = [st.getPath().getName() for st in self._fs.listStatus(self._path(folder))]
        written = {n.removeprefix("bucket="): f"{folder}/{n}" for n in names if n.startswith("bucket=")}
        before = {} if based_on is None else self.meta(based_on)["buckets"]
        return self._finish(folder, version, {**meta, "buckets": before | written, "count": count, "schema": df.schema.jsonValue()})

    @staticmethod
    def _new_folder(version: int) -> str:
        return f"v={version:012d}.{uuid.uuid4().hex}"

    def _finish(self, folder: str, version: int, meta: dict) -> bool:
        tmp = self._path(folder, f"{META}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps({**meta, "version": version}).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._path(folder, META)):
            raise OSError(f"could not publish version {version} under {self.root}")
        return True
