"""Listings of people and films. Names and categories compare and sort by code point, untrimmed."""

from pyspark.sql import DataFrame

from rowcask.operators.frames import aggregate
from rowcask.operators.keyed import lookup_join

FULL_NAME = "concat(first_name, ' ', last_name)"
EXPLODE_CATEGORIES = (
    "explode(array_except(categories, array(string(NULL)))) AS category"
)

_ADDRESS_COLUMNS = ("address", "postal_code AS zip_code", "phone", "city", "country")


def list_customers(renters: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the full name, postal address and status of each customer with a known address."""
    return lookup_join(
        renters, addresses, on=["address_id"], spread_by=["customer_id"]
    ).selectExpr(
        "customer_id",
        f"{FULL_NAME} AS name",
        *_ADDRESS_COLUMNS,
        "IF(active, 'active', '') AS notes",
        "store_id",
    )


def list_employees(staff: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the full name, postal address and store of each employee whose own address is known."""
    return staff.join(addresses, "address_id").selectExpr(
        "staff_id", f"{FULL_NAME} AS name", *_ADDRESS_COLUMNS, "store_id"
    )


def list_films_with_cast(
    films: DataFrame, film_actors: DataFrame, actors: DataFrame, recase: bool = False
) -> DataFrame:
    """Return one row per film and category, excluding films without a cast.

    The ``actors`` column is the sorted, comma-separated cast and ``n_actors`` is its size. With
    ``recase``, the first letter of the first and last name is uppercased and the rest lowercased.
    Actor names are aggregated once per film, before descriptions and categories are joined.
    """
    capitalized_name = (
        f"concat({_capitalize('first_name')}, ' ', {_capitalize('last_name')})"
    )
    actor_names = actors.selectExpr(
        "actor_id", f"{capitalized_name if recase else FULL_NAME} AS name"
    )
    film_casts = aggregate(
        lookup_join(film_actors, actor_names, on=["actor_id"], spread_by=["film_id"]),
        ["film_id"],
        f"{_sorted_string_agg('name', ', ')} AS actors",
        "count(*) AS n_actors",
    )
    return films.join(film_casts, "film_id").selectExpr(
        "film_id",
        EXPLODE_CATEGORIES,
        "title",
        "description",
        "rental_rate AS price",
        "length",
        "rating",
        "actors",
        "n_actors",
    )


def list_filmographies(
    actors: DataFrame, film_actors: DataFrame, films: DataFrame
) -> DataFrame:
    """Return every actor with ``film_info``: ``category: title, title; category: title``, or null.

    Titles are sorted and concatenated per category first to reduce skew from actors with many films.
    """
    titles = films.select("film_id", "title", "categories")
    actor_films = lookup_join(
        film_actors, titles, on=["film_id"], spread_by=["actor_id"]
    )
    category_entries = aggregate(
        actor_films.selectExpr("actor_id", "title", EXPLODE_CATEGORIES),
        ["actor_id", "category"],
        f"concat(category, ': ', {_sorted_string_agg('title', ', ')}) AS entry",
    )
    filmographies = aggregate(
        category_entries,
        ["actor_id"],
        "array_join(sort_array(collect_list(struct(category, entry))).entry, '; ') AS film_info",
    )
    return actors.select("actor_id", "first_name", "last_name").join(
        filmographies, "actor_id", "left"
    )


def _capitalize(column: str) -> str:
    return f"concat(upper(left({column}, 1)), lower(substring({column}, 2)))"


def _sorted_string_agg(column: str, separator: str) -> str:
    return f"array_join(sort_array(collect_list({column})), '{separator}')"
