"""Inputs and output folders shared by the jobs in :mod:`sieveworks.plans`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sieveworks.operators.bank import Bank
from sieveworks.session import job_dir, spread
from sieveworks.sources.bank_store import bank_from_tables
from sieveworks.sources.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """An input table, spread over the cluster if it is stored in too few pieces."""
    return spread(read_table(spark, base, name))


def lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "rating_lines")


def snapshot(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "title_ratings")


def feed(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "rating_updates")


def titles(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "titles")


def delivered_bank(spark: SparkSession, base: str) -> Bank:
    """The bank delivered by another system, made canonical for probing."""
    return bank_from_tables(read_table(spark, base, "bank_params"), read_table(spark, base, "bank_words"))


def out_dir(spark: SparkSession, job: str, base: str) -> str:
    return job_dir(spark, job, base)
