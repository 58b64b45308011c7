"""Inventory availability reports.

A copy is rented out if any of its rentals has no return date, even if a later one was returned.
Rentals are aggregated to one row per copy before joining the inventory, so no join has a hot key.
"""

from pyspark.sql import DataFrame

from rowcask.operators.frames import aggregate
from rowcask.operators.keyed import lookup_join

_FILM_STORE_KEY = ["film_id", "store_id"]


def get_copy_status(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return each copy's ``in_stock`` flag and its total (``n_rentals``) and open (``n_open``) rentals."""
    counts = aggregate(
        rentals,
        ["inventory_id"],
        "count(*) AS n_all",
        "count_if(return_date IS NULL) AS n_out",
    )
    return inventory.join(counts, "inventory_id", "left").selectExpr(
        "inventory_id",
        "coalesce(n_out, 0) = 0 AS in_stock",
        "coalesce(n_all, 0) AS n_rentals",
        "coalesce(n_out, 0) AS n_open",
    )


def get_copy_holders(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return each copy's ``status`` and the ``customer_id`` of its current renter.

    The status is ``free`` with no open rental, ``held`` with one and ``conflict`` with several.
    ``customer_id`` is null unless the copy is ``held``.
    """
    return inventory.join(
        _count_open_rentals(rentals), "inventory_id", "left"
    ).selectExpr(
        "inventory_id",
        """CASE WHEN n_open = 1 THEN 'held'
                WHEN n_open > 1 THEN 'conflict'
                ELSE 'free' END AS status""",
        "IF(n_open = 1, customer_id, NULL) AS customer_id",
    )


def get_available_copies(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return the sorted in-stock ``inventory_ids`` and their count per film and store carrying it."""
    return aggregate(
        inventory.join(_count_open_rentals(rentals), "inventory_id", "left"),
        _FILM_STORE_KEY,
        "count_if(n_open IS NULL) AS film_count",
        "sort_array(collect_list(inventory_id) FILTER (WHERE n_open IS NULL)) AS inventory_ids",
    )


def get_rented_copies(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return rented-out copies with ``film_count``, the number rented out for that film and store."""
    rented = inventory.join(_count_open_rentals(rentals), "inventory_id", "semi")
    counts = aggregate(rented, _FILM_STORE_KEY, "count(*) AS film_count")
    joined = lookup_join(
        rented,
        counts,
        on=_FILM_STORE_KEY,
        spread_by=["inventory_id"],
        keys_like=inventory,
    )
    return joined.select("inventory_id", *_FILM_STORE_KEY, "film_count")


def _count_open_rentals(rentals: DataFrame) -> DataFrame:
    return aggregate(
        rentals.where("return_date IS NULL"),
        ["inventory_id"],
        "count(*) AS n_open",
        "min(customer_id) AS customer_id",
    )
