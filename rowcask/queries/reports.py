"""Jobs that implement the shop's views, stored routines and triggers on its live tables."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rowcask.functions.ordinals import instant
from rowcask.shop import film_text, listings, sales, stock
from rowcask.shop.tables import OLDER_BACKUP, STATE_TIME, read_shop_archive
from rowcask.sources.parquet import read_tables
from rowcask.storage.stored_table import StoredTable
from rowcask.storage.workspace import new_output_path

_FILM_CAST_TABLES = ["films", "film_actors", "actors"]
_STOCK_TABLES = ["inventory", "rentals"]
_SALES_TABLES = ["payments", "rentals", "inventory"]


def customer_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List customers with their full name, postal address and status."""
    return listings.list_customers(
        **read_tables(spark, sf_dir, ["renters", "addresses"])
    )


def staff_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List employees with their full name, postal address and store."""
    return listings.list_employees(**read_tables(spark, sf_dir, ["staff", "addresses"]))


def film_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per film and category, with the film's price and full cast."""
    return listings.list_films_with_cast(
        **read_tables(spark, sf_dir, _FILM_CAST_TABLES)
    )


def film_list_recased(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the film list with actor names capitalized and sorted for display."""
    tables = read_tables(spark, sf_dir, _FILM_CAST_TABLES)
    return listings.list_films_with_cast(**tables, recase=True).drop("n_actors")


def actor_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each actor's filmography, grouped by category."""
    return listings.list_filmographies(**read_tables(spark, sf_dir, _FILM_CAST_TABLES))


def sales_by_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total sales per store, with its location and manager."""
    return sales.get_store_sales(
        **read_tables(spark, sf_dir, [*_SALES_TABLES, "staff", "addresses"])
    )


def sales_by_film_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank film categories by total sales in descending order."""
    return sales.get_category_sales(
        **read_tables(spark, sf_dir, [*_SALES_TABLES, "films"])
    )


def sales_history_from_backup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue per store, including 2022 payments found only in the older backup."""
    restored_df = read_shop_archive(spark, sf_dir).rows(
        OLDER_BACKUP, "shop.payments_2022"
    )
    live_tables = read_tables(spark, sf_dir, ["payments", "staff"])
    return sales.get_monthly_revenue(**live_tables, restored=restored_df)


def rewards_report(
    spark: SparkSession,
    sf_dir: str,
    report_date: date = date(2024, 12, 15),
    min_payments: int = 2,
    min_amount: Decimal = Decimal("10.00"),
) -> DataFrame:
    """Return customers whose prior-month payment count and total exceed the reward thresholds."""
    payments, renters = read_tables(spark, sf_dir, ["payments", "renters"]).values()
    return sales.get_rewarded_customers(
        payments, renters, report_date, min_payments, min_amount
    )


def customer_balance(
    spark: SparkSession, sf_dir: str, as_of: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Compute each customer's balance at ``as_of``: rental fees plus late fees minus payments."""
    return sales.get_customer_balances(
        **read_tables(spark, sf_dir, [*_SALES_TABLES, "renters", "films"]), as_of=as_of
    )


def inventory_in_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each inventory item is in stock."""
    return stock.get_copy_status(**read_tables(spark, sf_dir, _STOCK_TABLES))


def inventory_held_by_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer renting each copy, flagging copies with multiple open rentals."""
    return stock.get_copy_holders(**read_tables(spark, sf_dir, _STOCK_TABLES))


def film_in_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the available copies per film and store."""
    return stock.get_available_copies(**read_tables(spark, sf_dir, _STOCK_TABLES))


def film_not_in_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the currently rented copies, with their count per film and store."""
    return stock.get_rented_copies(**read_tables(spark, sf_dir, _STOCK_TABLES))


def film_text_sync(
    spark: SparkSession, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Create the film search table and sync it from the change log."""
    films, changes = read_tables(spark, sf_dir, ["films", "film_changes"]).values()
    search_table = StoredTable(
        spark, destination or new_output_path(spark, "film-text")
    )
    film_text.create_copy(search_table, films)
    return film_text.sync_copy(
        search_table, changes.where(f"changed_at >= {instant(STATE_TIME)}")
    )
