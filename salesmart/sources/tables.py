"""Table storage: layer tables addressed by root URI, layer and name.

Tables are stored by path, never through a catalog.  The default format is
Parquet; Delta can be chosen where its package is installed.  A Parquet
overwrite replaces data and schema but is not atomic and keeps no history:
readers that run during an overwrite can fail, and a stopped overwrite leaves
the table to be rebuilt by the next run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, uri: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write ``df`` to the table at ``uri``.

    ``overwrite`` replaces the rows and the schema; ``append`` adds rows and
    leaves the existing ones untouched.
    """
    writer = df.write.format(fmt).mode(mode)
    if fmt == "delta" and mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    writer.save(uri)


def read_table(spark: SparkSession, uri: str, fmt: str = "parquet", merge_schema: bool = False) -> DataFrame:
    """Read the current contents of the table at ``uri``.

    ``merge_schema`` reconciles Parquet files written with different schemas,
    as appends of a widened table produce.
    """
    reader = spark.read.format(fmt)
    if fmt == "parquet" and merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(uri)


def stamp_load(df: DataFrame, load_time: dt.datetime | None = None, column: str = "ingestion_timestamp") -> DataFrame:
    """Add the load time to every row of one table write.

    With ``load_time`` every row takes that instant (a naive datetime is read as
    UTC).  Without it the stamp is ``current_timestamp()``, which Spark fixes
    once per query, so all rows of the write still share one value.
    """
    if load_time is None:
        stamp = F.current_timestamp()
    else:
        if load_time.tzinfo is None:
            load_time = load_time.replace(tzinfo=dt.timezone.utc)
        micros = int(load_time.timestamp()) * 1_000_000 + load_time.microsecond
        stamp = F.timestamp_micros(F.lit(micros))
    return df.withColumn(column, stamp)


@dataclass(frozen=True)
class TableStore:
    """Addresses layer tables as ``<root>/<layer>/<name>``."""

    root: str
    fmt: str = "parquet"

    def uri(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite") -> str:
        uri = self.uri(layer, name)
        write_table(df, uri, mode=mode, fmt=self.fmt)
        return uri

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return read_table(spark, self.uri(layer, name), fmt=self.fmt)


_made: list[str] = []


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for tables written by one run, under the shared checkpoint folder.

    The folder is ``<checkpoint_dir>/salesmart/<purpose>-<random>``, so it
    sits on the storage the cluster shares.  ``clear_work`` removes the folders
    that this process has made.
    """
    base = checkpoint_dir(spark)
    folder = f"{base.rstrip('/')}/salesmart/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.append(folder)
    return folder


def clear_work(spark: SparkSession) -> None:
    """Remove the work folders made by this process, once their results are no longer read."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(conf).delete(path, True)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or its warehouse folder where none is set.

    Both lie on storage that every executor reaches.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return found or spark.conf.get("spark.sql.warehouse.dir")


def materialize(df: DataFrame, purpose: str = "stored") -> DataFrame:
    """Store ``df`` once as a Parquet table in a work folder and return the stored copy.

    This runs ``df``'s plan once and cuts its lineage, so a plan that reads the
    result several times, or recovers a lost executor, does not recompute it.
    Joins on the stored copy shuffle both sides, which lets adaptive execution
    split a skewed key.
    """
    uri = work_root(df.sparkSession, purpose)
    write_table(df, uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)
