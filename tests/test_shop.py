"""Edge-case tests for the shop reports."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rowcask.restore.integrity import ForeignKey, count_orphans
from rowcask.shop import listings, sales, stock
from tests.support import assert_rows, create_df

RATE = Decimal("2.50")


def day(day_of_month, hour=0):
    return datetime(2024, 3, day_of_month, hour)


@pytest.fixture(scope="module")
def shop(spark):
    """Build the shop tables. Film, actor, inventory and rental ID 9 are referenced but missing."""
    films = [
        (1, "b", ["A", "A b", "A", None]),
        (2, "B", ["A"]),
        (3, "b", ["A"]),
        (4, "c", None),
    ]
    rentals = [
        (1, 1, 7, day(1, 23), day(12, 1)),
        (2, 1, 7, day(10), None),
        (3, 2, 8, day(11), None),
        (4, 2, 8, day(12), None),
        (5, 9, 7, day(1), None),
    ]
    payments = [(1, 7, "4.00"), (1, 7, "-1.00"), (None, 7, "9.00"), (9, 5, "9.00")]
    return {
        "films": create_df(
            spark,
            [(*film, None, RATE, 3, None, None) for film in films],
            "film_id bigint, title string, categories array<string>, description string, "
            "rental_rate decimal(4,2), rental_duration smallint, length int, rating string",
        ),
        "actors": create_df(
            spark,
            [(1, "o'VAL KOR", "éA "), (2, "😀AB", ""), (3, "no", "film")],
            "actor_id bigint, first_name string, last_name string",
        ),
        "film_actors": create_df(
            spark,
            [(1, 1), (2, 1), (9, 1), (1, 2), (1, 3), (3, 4), (3, 9)],
            "actor_id bigint, film_id bigint",
        ),
        "inventory": create_df(
            spark,
            [(1, 1, 1), (2, 1, 1), (4, 2, 1), (3, 2, 1)],
            "inventory_id bigint, film_id bigint, store_id bigint",
        ),
        "rentals": create_df(
            spark,
            rentals,
            "rental_id bigint, inventory_id bigint, customer_id bigint, "
            "rental_date timestamp_ntz, return_date timestamp_ntz",
        ),
        "payments": create_df(
            spark,
            [
                (rental, customer, Decimal(amount), day(10))
                for rental, customer, amount in payments
            ],
            "rental_id bigint, customer_id bigint, amount decimal(5,2), payment_date timestamp_ntz",
        ),
        "renters": create_df(spark, [(7,), (8,)], "customer_id bigint"),
        "addresses": create_df(
            spark,
            [
                (1, "1 Way", "007", "", "Ulm", "DE"),
                (2, "2 Way", None, "5", "Pau", "FR"),
            ],
            "address_id bigint, address string, postal_code string, phone string, city string, "
            "country string",
        ),
        "staff": create_df(
            spark,
            [
                (3, "late", "x", 1, 1, 1),
                (2, "Al ", "", 1, 1, 2),
                (1, "no", "home", 9, 1, None),
            ],
            "staff_id bigint, first_name string, last_name string, address_id bigint, "
            "store_id bigint, store_address_id bigint",
        ),
    }


def tables(shop, names):
    return {name: shop[name] for name in names.split()}


def test_film_list_capitalizes_full_names_and_deduplicates_categories(shop):
    films_df = listings.list_films_with_cast(
        **tables(shop, "films film_actors actors"), recase=True
    )
    one_actor = "O'val kor Éa "
    both_actors = "O'val kor Éa , 😀ab "
    expected = [
        (1, "A", both_actors),
        (1, "A b", both_actors),
        (2, "A", one_actor),
        (3, "A", one_actor),
    ]
    assert_rows(films_df, expected, "film_id", "category", "actors")


def test_filmography_sorts_by_category_name_and_keeps_duplicate_titles(shop):
    filmographies_df = listings.list_filmographies(
        **tables(shop, "films film_actors actors")
    )
    expected = [(1, "A: B, b, b; A b: b"), (2, "A: b; A b: b"), (3, None)]
    assert_rows(filmographies_df, expected, "actor_id", "film_info")


def test_stock_reports_show_holders_and_availability(shop):
    inputs = tables(shop, "inventory rentals")
    expected_holders = [
        (1, "held", 7),
        (2, "conflict", None),
        (3, "free", None),
        (4, "free", None),
    ]
    assert_rows(stock.get_copy_holders(**inputs), expected_holders)
    expected_statuses = [
        (1, False, 2, 1),
        (2, False, 2, 2),
        (3, True, 0, 0),
        (4, True, 0, 0),
    ]
    assert_rows(stock.get_copy_status(**inputs), expected_statuses)
    assert_rows(
        stock.get_available_copies(**inputs), [(1, 1, 0, []), (2, 1, 2, [3, 4])]
    )
    assert_rows(stock.get_rented_copies(**inputs), [(1, 1, 1, 2), (2, 1, 1, 2)])


def test_balance_counts_calendar_days_and_as_of_is_inclusive(shop):
    inputs = tables(shop, "renters rentals inventory films payments")
    assert_rows(
        sales.get_customer_balances(**inputs, as_of=day(10)),
        [(7, 5, 8, 12, 1), (8, 0, 0, 0, 0)],
    )


def test_category_ranking_breaks_ties_by_name(shop):
    totals_df = sales.get_category_sales(
        **tables(shop, "payments rentals inventory films")
    )
    assert_rows(totals_df, [("A", 3, 1), ("A b", 3, 2)])


def test_null_foreign_key_is_not_counted_as_orphan(shop):
    foreign_key = ForeignKey("payments", "rental_id", "rentals", "rental_id")
    assert_rows(
        count_orphans(shop, [foreign_key]),
        [("payments", "rental_id", "rentals", 4, 1, 1, 1, 9)],
    )


def test_listings_exclude_employees_and_customers_without_matching_address(shop):
    address = ("1 Way", "007", "", "Ulm", "DE")
    employees_df = listings.list_employees(**tables(shop, "staff addresses"))
    assert_rows(employees_df, [(3, "late x", *address, 1), (2, "Al  ", *address, 1)])
    renters_df = shop["staff"].selectExpr(
        "*", "staff_id AS customer_id", "staff_id = 3 AS active"
    )
    expected = [(3, "late x", *address, "active", 1), (2, "Al  ", *address, "", 1)]
    assert_rows(listings.list_customers(renters_df, shop["addresses"]), expected)


def test_store_sales_deduplicate_managers_and_include_refunds(shop):
    store_sales_df = sales.get_store_sales(
        **tables(shop, "payments rentals inventory staff addresses")
    )
    assert_rows(store_sales_df, [(1, "Pau,FR", "Al  ", 3, 1)])


def test_monthly_revenue_keeps_payments_with_unmatched_staff_or_null_date(spark, shop):
    schema = "staff_id bigint, payment_date timestamp_ntz, amount decimal(5,2)"
    live_df = create_df(spark, [(1, day(31, 23), RATE), (9, day(1), RATE)], schema)
    restored_df = create_df(spark, [(2, day(1), -RATE), (2, None, RATE)], schema)
    march = date(2024, 3, 1)
    expected = [(1, march, 2, 1, 0), (None, march, 1, 0, RATE), (1, None, 1, 1, RATE)]
    assert_rows(
        sales.get_monthly_revenue(live_df, restored_df, shop["staff"]), expected
    )


@pytest.mark.parametrize(
    ("month", "payments", "amount", "rewarded"),
    [
        (4, 2, "11.99", [(7, 1)]),
        (4, 3, "11.99", []),
        (4, 2, "12.00", []),
        (3, 2, "11.99", []),
    ],
)
def test_reward_requires_exceeding_both_thresholds_last_month(
    shop, month, payments, amount, rewarded
):
    args = (
        shop["payments"],
        shop["renters"],
        date(2024, month, 1),
        payments,
        Decimal(amount),
    )
    assert_rows(sales.get_rewarded_customers(*args), rewarded)
