"""Primary keys, foreign keys and archived schemas of the shop tables."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowcask.archive.compressed import CompressedBackups
from rowcask.archive.tuples import Archive
from rowcask.catalog.selection import TableSelection
from rowcask.functions.parsing import STRICT
from rowcask.restore.integrity import ForeignKey
from rowcask.sources.parquet import ParquetSource, read_table, read_tables

SCHEMA = "shop"

# As-of timestamp of the live tables.
STATE_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# The two archived backups, and when the newer one was taken.
OLDER_BACKUP = "2024-09-30"
NEWER_BACKUP = "2024-11-30"
NEWER_BACKUP_TIME = datetime(2024, 11, 30, 2, tzinfo=UTC)

# Chunk key per table. The junction table has none because its primary key is composite.
PRIMARY_KEYS = {
    "rentals": "rental_id",
    "payments": "payment_id",
    "inventory": "inventory_id",
    "films": "film_id",
    "film_actors": None,
    "actors": "actor_id",
    "renters": "customer_id",
    "addresses": "address_id",
    "staff": "staff_id",
}
TABLES = tuple(PRIMARY_KEYS)

FOREIGN_KEYS = (
    ForeignKey("rentals", "inventory_id", "inventory", "inventory_id"),
    ForeignKey("rentals", "customer_id", "renters", "customer_id"),
    ForeignKey("rentals", "staff_id", "staff", "staff_id"),
    ForeignKey("payments", "customer_id", "renters", "customer_id"),
    ForeignKey("payments", "staff_id", "staff", "staff_id"),
    ForeignKey("payments", "rental_id", "rentals", "rental_id"),
    ForeignKey("inventory", "film_id", "films", "film_id"),
    ForeignKey("film_actors", "actor_id", "actors", "actor_id"),
    ForeignKey("film_actors", "film_id", "films", "film_id"),
    ForeignKey("renters", "address_id", "addresses", "address_id"),
    ForeignKey("staff", "address_id", "addresses", "address_id"),
    ForeignKey("staff", "store_address_id", "addresses", "address_id"),
)


def _columns(**types: DataType) -> StructType:
    """Build a schema in which only the first column, the key, is non-nullable."""
    return StructType(
        [StructField(*column, i > 0) for i, column in enumerate(types.items())]
    )


# Table schemas at the time the older backups were taken.
ARCHIVED_TABLES = {
    "shop.renters": _columns(
        customer_id=LongType(),
        store_id=LongType(),
        first_name=StringType(),
        last_name=StringType(),
        email=StringType(),
        address_id=LongType(),
        active=BooleanType(),
        create_date=TimestampNTZType(),
        last_update=TimestampType(),
    ),
    "shop.films": _columns(
        film_id=LongType(),
        title=StringType(),
        description=StringType(),
        release_year=IntegerType(),
        language_id=LongType(),
        original_language_id=LongType(),
        rental_duration=ShortType(),
        rental_rate=DecimalType(4, 2),
        length=IntegerType(),
        replacement_cost=DecimalType(5, 2),
        rating=StringType(),
        special_features=StringType(),
        last_update=TimestampType(),
    ),
    "shop.payments_2022": _columns(
        payment_id=LongType(),
        customer_id=LongType(),
        staff_id=LongType(),
        rental_id=LongType(),
        amount=DecimalType(5, 2),
        payment_date=TimestampNTZType(),
        last_update=TimestampType(),
    ),
}

# The till server's gift card table, which now exists only in its compressed backups.
GIFT_CARDS = "till.gift_cards"
GIFT_CARD_COLUMNS = _columns(
    card_id=LongType(),
    customer_id=LongType(),
    balance=DecimalType(5, 2),
    greeting=StringType(),
    last_update=TimestampType(),
)


def open_shop_source(spark: SparkSession, folder: str) -> ParquetSource:
    """Return a dump source for the shop tables in ``folder``."""
    return ParquetSource(spark, folder, SCHEMA, PRIMARY_KEYS)


def select_shop_tables(*names: str) -> TableSelection:
    """Return a selection of the named shop tables."""
    return TableSelection(tables=tuple((SCHEMA, name) for name in names))


def read_shop_archive(spark: SparkSession, folder: str) -> Archive:
    """Read the server's archived backups from the ``backup_lines`` table in ``folder``."""
    return Archive(read_table(spark, folder, "backup_lines"), ARCHIVED_TABLES, STRICT)


def read_till_backups(spark: SparkSession, folder: str) -> CompressedBackups:
    """Read the till server's gzip backups from ``gzip_files`` and ``gzip_manifest``."""
    return CompressedBackups(
        *read_tables(spark, folder, ["gzip_files", "gzip_manifest"]).values()
    )
