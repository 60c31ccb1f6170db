"""Stream sources, event-time conversion and an idempotent upsert sink.

The tables store wall-clock timestamps without time zone; watermarks need
instants. The wall clock is read as UTC through epoch microseconds, which
does not depend on the session time zone, and converted back on output.

Jobs that count exact repeats once keep their rows in a ``RowLog``: they are looked up
on disk by day, so neither memory nor the time of a batch grows with all rows ever seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.functions.ranges import part_count
from prodlens.session import path_exists, versions
from prodlens.sources.tables import SCHEMAS, table_path

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_to_instant(c) -> Column:
    """Wall-clock TIMESTAMP_NTZ read as a UTC instant (TIMESTAMP)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), c))


def instant_to_ntz(c) -> Column:
    """UTC instant back to its wall clock as TIMESTAMP_NTZ."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH_NTZ))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None, path: str | None = None,
                ts: str = "ts") -> DataFrame:
    """Stream of table ``name`` (its files in order) with an ``event_time`` column made of ``ts``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = (path or table_path(data_dir, name)).rstrip("/")
    if not _is_dir(spark, path):
        # A table stored as one file: stream its folder, restricted to that file name.
        folder, _, fname = path.rpartition("/")
        reader = reader.option("pathGlobFilter", fname)
        path = folder
    df = reader.parquet(path)
    return df.withColumn("event_time", ntz_to_instant(ts))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def activity_rows(feed: DataFrame, chat: DataFrame) -> DataFrame:
    """Feed and chat rows in one stream, with their ``day`` and their table as ``src``."""
    rows = feed.withColumn("src", F.lit("feed")).unionByName(chat.withColumn("src", F.lit("chat")), allowMissingColumns=True)
    return rows.drop("event_time").withColumn("day", F.to_date("ts"))


class RowLog:
    """The rows of a stream, kept by batch, with a ``day`` by which later batches find them.

    It is the state that belongs to the stream's checkpoint: a batch repeated after a stop
    writes the same rows again.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        batch.sortWithinPartitions("day").write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def added(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.path}/batch_id={int(batch_id)}")

    def rows(self, spark: SparkSession, where: Column) -> DataFrame:
        """Rows of all batches; exact repeats count once, however far apart they came."""
        found = spark.read.parquet(self.path).where(where).drop("batch_id")
        return found.repartition(part_count(found), "user_id", "ts").distinct()

    def same_days(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All rows of the days that a batch has rows of."""
        days = {r.day for r in self.added(spark, batch_id).select("day").distinct().collect()}
        known = F.col("day").isin([day for day in days if day is not None])
        return self.rows(spark, known | F.col("day").isNull() if None in days else known)


#: Batches after which an upsert table is compacted.
COMPACT_EVERY = 16


class UpsertTable:
    """A keyed table kept current by a stream's update-mode output.

    Each micro-batch's changed rows are written under ``batch_id=<n>``
    (overwriting that folder, so a replayed batch writes the same files);
    reading the table keeps, per key, the row of the latest batch. This is a
    merge-on-read upsert: it needs no table format beyond Parquet and is
    safe under at-least-once batch delivery. Every ``COMPACT_EVERY`` batches the
    current rows are written as one state, so reads never go through all batches.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.compacted = f"{self.path}_compacted"
        self.keys = keys

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.compact(df.sparkSession)

    def written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch, read back instead of computed again."""
        return spark.read.parquet(f"{self.path}/batch_id={int(batch_id)}")

    def latest(self, spark: SparkSession, *together: str) -> DataFrame:
        """Each key's latest row with its ``batch_id``: the last compacted state and newer batches.

        Rows equal in ``together``, some of the keys, come in one partition for the steps that follow.
        """
        if not path_exists(spark, self.path):
            raise FileNotFoundError(self.path)
        rows = spark.read.parquet(self.path)
        done = versions(spark, self.compacted, "v")
        if done:
            state = spark.read.parquet(f"{self.compacted}/v{done[-1]}")
            upto = state.agg(F.max("batch_id")).first()[0]
            if upto is not None:
                rows = state.unionByName(rows.where(F.col("batch_id") > upto))
        if together:
            rows = rows.repartition(part_count(rows), *together)
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")

    def read(self, spark: SparkSession, *together: str) -> DataFrame:
        return self.latest(spark, *together).drop("batch_id")

    def compact(self, spark: SparkSession) -> None:
        """Write the current state as a new version, which later reads start from."""
        begun = versions(spark, self.compacted, "v", complete=False)
        self.latest(spark).write.parquet(f"{self.compacted}/v{max(begun, default=0) + 1}")
