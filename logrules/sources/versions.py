"""Versioned tables: each write goes to a new folder; readers take the newest complete one.

A job never overwrites what it reads. Version ``n`` lives in ``<root>/v=<n>``
and is complete once Spark's ``_SUCCESS`` marker exists, so a run that dies
mid-write leaves the previous version readable, and rewriting version ``n``
(a replay) replaces only that folder. A job that keeps one object per table can
drop the versions it wrote itself once newer ones made them useless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a new table at ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A Parquet table kept as numbered, immutable versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[int] = set()

    def path(self, version: int) -> str:
        return f"{self.root}/v={int(version)}"

    def write(self, df: DataFrame, version: int) -> str:
        """Write ``df`` as ``version``; a repeated write of the same version replaces it."""
        target = self.path(version)
        if not self._complete(version):
            self._made.add(int(version))
        df.write.mode("overwrite").parquet(target)
        return target

    def _complete(self, version: int) -> bool:
        fs, marker = _fs(self.spark, f"{self.path(version)}/_SUCCESS")
        return fs.exists(marker)

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        fs, root = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
        return sorted(v for v in (int(n[2:]) for n in names if n.startswith("v=")) if self._complete(v))

    def latest(self, before: int | None = None) -> int | None:
        """Newest complete version, or the newest older than ``before``."""
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def drop_before(self, version: int) -> None:
        """Remove versions older than ``version`` that this object wrote; others stay."""
        for old in sorted(v for v in self._made if v < version):
            fs, path = _fs(self.spark, self.path(old))
            fs.delete(path, True)
            self._made.discard(old)


class BucketedTable:
    """A table unique on its key, in hash buckets, of which a new version rewrites only some.

    Version ``n`` is a list that names, for every bucket, the version whose folder holds its rows.
    Writing a version stores the buckets given and takes the others over from the version before, so
    the cost follows what a micro-batch touches and not the size of the table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "id", buckets: int = 64):
        self.spark, self.schema, self.key, self.buckets = spark, schema, key, buckets
        self.root = f"{root.rstrip('/')}/data"
        self.lists = VersionedTable(spark, f"{root.rstrip('/')}/buckets")
        self._made: set[tuple[int, int]] = set()

    def bucket(self) -> Column:
        """The bucket of a row, by its key."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """Buckets that hold the keys of ``rows``; at most as many as the table has."""
        return sorted(r[0] for r in rows.select(self.bucket().alias("bucket")).distinct().collect())

    def latest(self, before: int | None = None) -> int | None:
        return self.lists.latest(before)

    def places(self, version: int) -> dict[int, int]:
        """For every bucket with rows, the version that wrote it."""
        return {r.bucket: r.version for r in self.lists.read(version).collect()}

    def _path(self, version: int, bucket: int) -> str:
        return f"{self.root}/v={version}/bucket={bucket}"

    def read(self, version: int, buckets: list[int] | None = None) -> DataFrame:
        """Rows of ``version``, all or those of some buckets."""
        paths = [self._path(v, b) for b, v in self.places(version).items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, version: int, buckets: list[int] | None = None, base: int | None = None) -> None:
        """Make ``version`` from ``base``: ``rows`` replace the contents of ``buckets`` (of all, if none are given)."""
        spread = rows.withColumn("bucket", self.bucket()).repartition("bucket")
        spread.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/v={version}")
        fs, folder = _fs(self.spark, f"{self.root}/v={version}")
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        stored = {int(n[7:]): int(version) for n in names if n.startswith("bucket=")}
        self._made |= {(v, b) for b, v in stored.items()}
        kept = {} if base is None or buckets is None else {b: v for b, v in self.places(base).items() if b not in buckets}
        self.lists.write(self.spark.createDataFrame(sorted((kept | stored).items()), "bucket int, version long").coalesce(1), version)

    def drop_before(self, version: int) -> None:
        """Remove the buckets this object wrote that neither ``version`` nor a later one uses."""
        self.lists.drop_before(version)
        used = {(v, b) for n in self.lists.versions() for b, v in self.places(n).items()}
        for v, b in sorted(pair for pair in self._made - used if pair[0] <= version):
            fs, path = _fs(self.spark, self._path(v, b))
            fs.delete(path, True)
            self._made.discard((v, b))
