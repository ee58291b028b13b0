"""A table of the current version of every record that remembers the others.

Deliveries are merged as they come, in any order. Each merge adds a folder and
rewrites nothing; readers take the greatest version of each record. Versions that
were replaced stay in the table, so it can be read as of any past instant, and a
file found faulty can be withdrawn again.

    <table>/delta=<name>      the rows of one merge, under a name that no other writer uses
    <table>/withdrawn=<name>  files withdrawn in one call
    <table>/base=<n>          a compaction; current versions and replaced ones in folders of their own
    <table>/covers=<n>        the deltas and withdrawals in that base; written last, it makes the base count
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.operators.quality import RECORD, activity_latest, by_record, delivered_versions, version_periods
from gridpulse.plans.storage import committed, committed_versions, list_names
from gridpulse.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA

BASE_SCHEMA = T.StructType([*ACTIVITY_SCHEMA, T.StructField("replaced", T.BooleanType())])


class Parts(NamedTuple):
    """What makes up the table: the base (0 for none), what it covers, and what came since."""

    base: int
    covered: list[str]
    deltas: list[str]
    withdrawals: list[str]
    all_withdrawals: list[str]


def _parts(spark: SparkSession, table: str) -> Parts:
    deltas, withdrawals = committed(spark, table, "delta="), committed(spark, table, "withdrawn=")
    bases = committed_versions(spark, table, "covers=")
    base, covered = 0, set()
    if bases:
        base = bases[-1]
        covered = {row.part for row in spark.read.parquet(f"{table}/covers={base}").collect()}
    new = [[name for name in names if name not in covered] for names in (deltas, withdrawals)]
    return Parts(base, sorted(covered), *new, withdrawals)


def _rows(spark: SparkSession, table: str, parts: Parts, replaced: bool) -> DataFrame:
    """Rows of the base and the deltas, but those of withdrawn files; with replaced versions if asked for."""
    rows = spark.createDataFrame([], ACTIVITY_SCHEMA)
    if parts.base:
        base = spark.read.schema(BASE_SCHEMA).parquet(f"{table}/base={parts.base}")
        rows = (base if replaced else base.where(~F.col("replaced"))).select(*ACTIVITY_COLUMNS)
    if parts.deltas:
        deltas = spark.read.schema(ACTIVITY_SCHEMA).parquet(*[f"{table}/{name}" for name in parts.deltas])
        rows = rows.unionByName(deltas) if parts.base else deltas
    if parts.all_withdrawals:
        files = spark.read.parquet(*[f"{table}/{name}" for name in parts.all_withdrawals]).distinct()
        rows = rows.join(files, "file_name", "left_anti").select(*ACTIVITY_COLUMNS)
    return rows


def _current(spark: SparkSession, table: str, parts: Parts) -> DataFrame:
    if not parts.deltas and not parts.withdrawals:
        return _rows(spark, table, parts._replace(all_withdrawals=[]), replaced=False)
    # Only a withdrawal can bring a replaced version back.
    return activity_latest(_rows(spark, table, parts, replaced=bool(parts.withdrawals)))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current version of every record."""
    return _current(spark, table, _parts(spark, table))


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version of every record with the period in which it was current."""
    return version_periods(_rows(spark, table, _parts(spark, table), replaced=True))


def read_as_of(spark: SparkSession, table: str, instant: dt.datetime) -> DataFrame:
    """The current versions as they were at an instant: files that came later do not count."""
    rows = _rows(spark, table, _parts(spark, table), replaced=True)
    return activity_latest(rows.where(F.col("received_at") <= F.lit(instant)))


def merge_latest(spark: SparkSession, new_rows: DataFrame, table: str, name: str | None = None) -> None:
    """Upsert ``new_rows`` into the table.

    They are written as a new delta, one row for each record and file. Taking a
    maximum is idempotent and order-free, so merging the same files again, or in
    another order, leaves the same table. A writer that may repeat a merge gives
    it a ``name`` of its own, and the repeat rewrites the delta; other merges get
    a new unique name, so no writer ever replaces another's rows.
    """
    delivered_versions(new_rows).write.mode("overwrite").parquet(f"{table}/delta={name or uuid.uuid4().hex}")


def withdraw_files(spark: SparkSession, table: str, files: Iterable[str]) -> None:
    """Take files out of the table: the versions that their rows had replaced are current again.

    A withdrawn file stays out, also if it is merged once more.
    """
    names = spark.createDataFrame([(name,) for name in files], "file_name string")
    names.write.parquet(f"{table}/withdrawn={uuid.uuid4().hex}")


def _digest(rows: DataFrame) -> tuple:
    """Number of rows and an order-free checksum over all columns."""
    value = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(value)).first())


def compact_latest(spark: SparkSession, table: str) -> None:
    """Fold all committed deltas and withdrawals into a new base, so that reads stay fast.

    The base counts only once it reads the same as the table before and the list
    of its parts is written; what is merged meanwhile stays outside and visible.
    """
    parts = _parts(spark, table)
    if not parts.deltas and not parts.withdrawals:
        return
    numbers = [name.removeprefix("base=") for name in list_names(spark, table) if name.startswith("base=")]
    new = max([parts.base, *(int(n) for n in numbers if n.isdigit())]) + 1
    newest = Window.partitionBy(*RECORD).orderBy(F.desc("received_at"), F.desc("file_name"))
    versions = delivered_versions(by_record(_rows(spark, table, parts, replaced=True)))
    versions = versions.withColumn("replaced", F.row_number().over(newest) > 1)
    versions.write.partitionBy("replaced").parquet(f"{table}/base={new}")
    covered = parts.covered + parts.deltas + parts.withdrawals
    folded = Parts(new, covered, [], [], parts.all_withdrawals)
    if _digest(_current(spark, table, folded)) != _digest(_current(spark, table, parts)):
        raise RuntimeError(f"compaction {new} of {table} would change the table")
    spark.createDataFrame([(name,) for name in covered], "part string").write.parquet(f"{table}/covers={new}")
