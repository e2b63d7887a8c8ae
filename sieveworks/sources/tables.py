"""Declared schemas of the input tables and readers for them.

Tables are read with their schema declared, never inferred, so a job's
plan and column types do not depend on what a file happens to hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

SCHEMAS = {
    "titles": ("title_id string, title_type string, primary_title string, original_title string, "
               "is_adult boolean, start_year int, end_year int, runtime_minutes int, genres array<string>"),
    "rating_lines": "file_name string, line_no bigint, line string",
    "title_ratings": "title_id string, average_rating double, num_votes bigint, updated_at timestamp",
    "rating_updates": ("update_id bigint, title_id string, average_rating double, num_votes bigint, "
                       "event_time timestamp, ingest_time timestamp, source string"),
    "bank_params": "cls int, n bigint, p double, m bigint, k int, hash_family string",
    "bank_words": "cls int, word_idx bigint, word bigint",
    "orders": ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
               "o_orderdate timestamp, o_orderpriority string"),
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def orders_as_ratings(orders: DataFrame) -> DataFrame:
    """Read orders as rated titles: key 'tt' + order key padded to 7 digits, rating 1.0..10.0.

    rating = (10 + floor(o_totalprice) mod 91) / 10 with one decimal, so keys
    are unique and ratings include .5 ties.
    """
    rating = ((F.lit(10) + F.pmod(F.floor("o_totalprice").cast("bigint"), F.lit(91))) / 10.0).cast("decimal(3,1)")
    number = F.col("o_orderkey").cast("string")
    padded = F.when(F.length(number) < 7, F.lpad(number, 7, "0")).otherwise(number)  # lpad alone would cut longer keys
    return orders.select(F.concat(F.lit("tt"), padded).alias("key"),
                         rating.alias("rating"))
