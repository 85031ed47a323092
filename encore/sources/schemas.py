"""Declared schemas of the eight store tables.

Column names and types as the store's jobs receive them: ids are 64-bit,
money is ``decimal(10,2)`` and timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_MONEY = DecimalType(10, 2)
_TS = TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


STORE_SCHEMAS: dict[str, StructType] = {
    "store_customer": _schema(
        ("customer_id", _ID),
        ("first_name", _TEXT),
        ("last_name", _TEXT),
        ("company", _TEXT),
        ("address", _TEXT),
        ("city", _TEXT),
        ("state", _TEXT),
        ("country", _TEXT),
        ("postal_code", _TEXT),
        ("phone", _TEXT),
        ("fax", _TEXT),
        ("email", _TEXT),
        ("support_rep_id", _ID),
    ),
    "invoice": _schema(
        ("invoice_id", _ID),
        ("customer_id", _ID),
        ("invoice_date", _TS),
        ("billing_address", _TEXT),
        ("billing_city", _TEXT),
        ("billing_state", _TEXT),
        ("billing_country", _TEXT),
        ("billing_postal_code", _TEXT),
        ("total", _MONEY),
    ),
    "invoice_line": _schema(
        ("invoice_line_id", _ID),
        ("invoice_id", _ID),
        ("track_id", _ID),
        ("unit_price", _MONEY),
        ("quantity", IntegerType()),
    ),
    "track": _schema(
        ("track_id", _ID),
        ("name", _TEXT),
        ("album_id", _ID),
        ("genre_id", _ID),
        ("composer", _TEXT),
        ("milliseconds", IntegerType()),
        ("bytes", _ID),
        ("unit_price", _MONEY),
    ),
    "album": _schema(("album_id", _ID), ("title", _TEXT), ("artist_id", _ID)),
    "artist": _schema(("artist_id", _ID), ("name", _TEXT)),
    "genre": _schema(("genre_id", _ID), ("name", _TEXT)),
    "employee": _schema(
        ("employee_id", _ID),
        ("last_name", _TEXT),
        ("first_name", _TEXT),
        ("title", _TEXT),
        ("reports_to", _ID),
        ("birth_date", _TS),
        ("hire_date", _TS),
        ("address", _TEXT),
        ("city", _TEXT),
        ("state", _TEXT),
        ("country", _TEXT),
        ("postal_code", _TEXT),
        ("phone", _TEXT),
        ("fax", _TEXT),
        ("email", _TEXT),
    ),
}

STORE_TABLES: tuple[str, ...] = tuple(STORE_SCHEMAS)

# Key column of each table (the first column).
TABLE_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in STORE_SCHEMAS.items()}
