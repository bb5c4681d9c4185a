"""What each customer uses, kept as bitmaps of meters per month so that no report needs to read the log.

Meters are numbered as they first appear. A customer's meters of a month are the set bits of a bitmap; the
bitmaps of months, or of parts of the log, merge by OR, and their set bits count distinct meters exactly.
New events rewrite only the months they occurred in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.part_table import MonthTable
from ledgerloom.session import join_path, materialize

SCHEMA = "customer_id string, month timestamp, bucket bigint, meters binary, last_received_at timestamp"


class CustomerMonths(MonthTable):
    """Per customer and month the bitmap of meters (in buckets of 32,768) and the latest arrival."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SCHEMA, "month")

    def numbers(self, version: int) -> DataFrame:
        """``meter, number`` of every meter seen up to a version: one row per meter."""
        if not version:
            return self.spark.createDataFrame([], "meter string, number bigint")
        return self.spark.read.parquet(join_path(self.root, "numbers", f"v={version}"))

    def add(self, events: DataFrame) -> None:
        """Take in events; taking the same ones in again changes nothing."""
        last = self.version()[0]
        version, known = last + 1, self.numbers(last)
        used = materialize(events.groupBy("customer_id", F.date_trunc("month", "occurred_at").alias("month"), "meter").agg(
            F.max("received_at").alias("last_received_at")), join_path(self.root, "used"), f"v={version}")
        new = used.select("meter").distinct().join(known, "meter", "left_anti")
        after = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
        numbered = new.select("meter", (F.row_number().over(Window.orderBy("meter")) + after).cast("bigint").alias("number"))
        numbers = materialize(known.unionByName(numbered), join_path(self.root, "numbers"), f"v={version}")
        key = ["customer_id", "month", "bucket"]
        marked = used.join(numbers, "meter").groupBy("customer_id", "month", F.expr("bitmap_bucket_number(number)").alias("bucket")).agg(
            F.expr("bitmap_construct_agg(bitmap_bit_position(number))").alias("meters"), F.max("last_received_at").alias("last_received_at"))
        months = self.parts_of(used)
        merged = self.read(months).unionByName(marked).groupBy(*key).agg(
            F.expr("bitmap_or_agg(meters)").alias("meters"), F.max("last_received_at").alias("last_received_at"))
        self.write(version, merged, months)
        self.commit(version, months)

    def usage(self) -> DataFrame:
        """``customer_id, meters, last_received_at`` over all months: how many distinct meters, exactly."""
        buckets = self.read().groupBy("customer_id", "bucket").agg(F.expr("bitmap_count(bitmap_or_agg(meters))").alias("meters"), F.max("last_received_at").alias("last"))
        return buckets.groupBy("customer_id").agg(F.sum("meters").cast("bigint").alias("meters"), F.max("last").alias("last_received_at"))
