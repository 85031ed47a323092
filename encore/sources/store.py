"""Loading the store tables and the views every report starts from.

``StoreTables`` holds one lazily planned DataFrame per table. Reports take a
``StoreTables`` and return a DataFrame; nothing here runs a job.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.sources.schemas import STORE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of one table under a folder: ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one store table with its declared schema (no inference)."""
    return spark.read.schema(STORE_SCHEMAS[name]).parquet(table_path(base, name))


def dedupe_lines(invoice_line: DataFrame) -> DataFrame:
    """Keep each invoice line once per ``invoice_line_id``.

    Re-delivered copies are identical rows, so they also share ``invoice_id``.
    The de-duplication is an aggregation, so every map task collapses the
    copies it holds before the shuffle: even a single line re-delivered
    millions of times sends at most one row per map task to its reducer.
    """
    return invoice_line.dropDuplicates(["invoice_line_id", "invoice_id"])


def fill_customer_defaults(customer: DataFrame) -> DataFrame:
    """Missing company, state, phone and fax get the store's chosen defaults."""
    return customer.fillna(
        {"company": C.UNKNOWN_COMPANY, "state": C.NO_STATE, "phone": C.NO_PHONE, "fax": C.NO_PHONE}
    )


def fill_track_defaults(track: DataFrame) -> DataFrame:
    """Missing composers become ``'Unknown'``."""
    return track.fillna({"composer": C.UNKNOWN_COMPOSER})


def fill_employee_defaults(employee: DataFrame) -> DataFrame:
    """A missing manager reference becomes 0, which names no employee."""
    return employee.fillna({"reports_to": C.NO_MANAGER})


@dataclass(frozen=True)
class StoreTables:
    """The eight store tables as DataFrames."""

    store_customer: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    track: DataFrame
    album: DataFrame
    artist: DataFrame
    genre: DataFrame
    employee: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "StoreTables":
        """Plan reads of every table under ``base`` with the declared schemas."""
        return cls(**{f.name: read_table(spark, base, f.name) for f in fields(cls)})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "StoreTables":
        return cls(**{f.name: frames[f.name] for f in fields(cls)})

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def cleaned(self) -> "StoreTables":
        """The tables as the cleaning run leaves them: defaults filled, nothing else."""
        return replace(
            self,
            store_customer=fill_customer_defaults(self.store_customer),
            track=fill_track_defaults(self.track),
            employee=fill_employee_defaults(self.employee),
        )

    @property
    def lines(self) -> DataFrame:
        """Invoice lines, each ``invoice_line_id`` once, with ``amount``."""
        return dedupe_lines(self.invoice_line).withColumn("amount", C.amount())


@dataclass(frozen=True)
class SingleLineTables(StoreTables):
    """Store tables whose invoice lines hold no re-delivered copies."""

    @property
    def lines(self) -> DataFrame:
        return self.invoice_line.withColumn("amount", C.amount())


# Tables that the cleaning run rewrites; the others stay as they were delivered.
CLEANED_TABLES = ("store_customer", "track", "employee")


@dataclass(frozen=True)
class CleanedStore:
    """The store after a cleaning run: the tables it wrote to ``cleaned``, and the others in ``raw``.

    Reports take it in place of a folder. Those on cleaned data then read the stored
    tables; those that audit the delivery still read ``raw``. With ``single_lines``,
    ``cleaned`` also holds the invoice lines, each once.
    """

    raw: str
    cleaned: str
    single_lines: bool = False

    def load(self, spark: SparkSession) -> StoreTables:
        stored = (*CLEANED_TABLES, "invoice_line") if self.single_lines else CLEANED_TABLES
        tables = SingleLineTables if self.single_lines else StoreTables
        return tables(**{f.name: read_table(spark, self.cleaned if f.name in stored else self.raw, f.name) for f in fields(tables)})
