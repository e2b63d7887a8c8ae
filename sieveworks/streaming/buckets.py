"""Keyed tables that a stream rewrites in parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

BUCKETS = 64


class BucketTable:
    """A table whose rows are hashed to buckets by their key.

    A batch rewrites only the buckets it touches, as new versions under its own
    ``batch_id``, and the table reads as the newest version of each bucket: no key is ever
    seen twice, and a batch that stops midway harms no earlier version.  A bucket once
    written must not become empty.
    """

    def __init__(self, path: str, schema: str, key: list[str], buckets: int = BUCKETS):
        self.path, self.schema, self.key, self.buckets = path, schema, key, buckets

    def placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the bucket each belongs to."""
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))

    def read(self, session: SparkSession, before: int | None = None) -> DataFrame:
        """The table with its buckets, now or as it was before a batch."""
        versions = session.read.schema(f"{self.schema}, batch_id bigint, bucket int").parquet(self.path)
        if before is not None:
            versions = versions.where(F.col("batch_id") < before)
        newest = versions.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
        return versions.join(F.broadcast(newest), ["bucket", "batch_id"]).drop("batch_id")

    def touched(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The table's rows before a batch, in the buckets that ``rows`` fall into."""
        session = rows.sparkSession
        if not batch_id:
            return session.createDataFrame([], f"{self.schema}, bucket int")
        return self.read(session, batch_id).join(F.broadcast(rows.select("bucket").distinct()), "bucket", "left_semi")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the new versions of the buckets in ``rows``."""
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/batch_id={batch_id}")
