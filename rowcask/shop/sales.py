"""Revenue reports and customer balances.

To avoid join skew, amounts are re-aggregated before every join, so join keys are unique and a
customer, copy or film with a large share of the payments is reduced to one row. Refunds, zero
amounts and duplicate payments are all included.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from rowcask.errors import OptionError
from rowcask.functions.ordinals import timestamp_ntz_literal
from rowcask.operators.frames import aggregate
from rowcask.operators.keyed import lookup_join
from rowcask.operators.ordered import with_rank
from rowcask.shop.listings import EXPLODE_CATEGORIES, FULL_NAME
from rowcask.storage.workspace import materialize

_LATE_FEE_PER_DAY = "1.00"
_SUM_AMOUNT = "sum(amount) AS amount"


def get_store_sales(
    payments: DataFrame,
    rentals: DataFrame,
    inventory: DataFrame,
    staff: DataFrame,
    addresses: DataFrame,
) -> DataFrame:
    """Return the revenue from each store's copies, with location and manager, numbered by location.

    The manager is the employee with a ``store_address_id``. Ties are broken by lowest ``staff_id``.
    """
    totals = aggregate(
        _get_revenue_per_copy(payments, rentals, inventory), ["store_id"], _SUM_AMOUNT
    )
    managers = aggregate(
        staff.where("store_address_id IS NOT NULL"),
        ["store_id"],
        f"min_by({FULL_NAME}, staff_id) AS manager",
        "min_by(store_address_id, staff_id) AS address_id",
    )
    stores = managers.join(addresses, "address_id").join(totals, "store_id")
    order_by = ["country", "city", "store_id"]
    return _with_position(
        stores.select(*order_by, "manager", "amount"), order_by
    ).selectExpr(
        "store_id",
        "concat(city, ',', country) AS store",
        "manager",
        f"{_cast_money('amount')} AS total_sales",
        "position",
    )


def get_category_sales(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame
) -> DataFrame:
    """Return total sales per film category, ranked from highest to lowest.

    A payment counts in full under each category of its film, so the sum may exceed total revenue.
    """
    per_film = aggregate(
        _get_revenue_per_copy(payments, rentals, inventory), ["film_id"], _SUM_AMOUNT
    )
    category_amounts = per_film.join(films, "film_id").selectExpr(
        EXPLODE_CATEGORIES, "amount"
    )
    totals = aggregate(
        category_amounts,
        ["category"],
        f"-{_cast_money('sum(amount)')} AS negated_total",
    )
    return _with_position(totals, ["negated_total", "category"]).selectExpr(
        "category", "-negated_total AS total_sales", "position"
    )


def get_monthly_revenue(
    payments: DataFrame, restored: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return revenue per store and month across live payments and those restored from a backup.

    A payment is attributed to the store of the employee who processed it. Unknown stores and months
    are null.

    Returns:
        ``store_id``, ``month``, ``n_payments``, ``n_restored`` and ``total_amount``.
    """
    columns = ["staff_id", "trunc(date(payment_date), 'MONTH') AS month", "amount"]
    per_employee = aggregate(
        payments.selectExpr(*columns, "0 AS is_restored").union(
            restored.selectExpr(*columns, "1")
        ),
        ["staff_id", "month"],
        "count(*) AS n_payments",
        "sum(is_restored) AS n_restored",
        _SUM_AMOUNT,
    )
    return aggregate(
        per_employee.join(staff, "staff_id", "left"),
        ["store_id", "month"],
        "sum(n_payments) AS n_payments",
        "sum(n_restored) AS n_restored",
        f"{_cast_money('sum(amount)')} AS total_amount",
    )


def get_rewarded_customers(
    payments: DataFrame,
    renters: DataFrame,
    report_date: date,
    min_payments: int,
    min_amount: Decimal,
) -> DataFrame:
    """Return the customers who exceeded both thresholds in the month before ``report_date``.

    Returns:
        The matching rows of ``renters`` with ``count_rewardees``, the total number of qualifying
        customers, including purged ones.
    """
    if min_payments <= 0 or min_amount <= 0:
        raise OptionError(
            "the minimum number of payments and the minimum amount must be above 0"
        )
    end = datetime.combine(report_date.replace(day=1), time())
    start = (end - timedelta(days=1)).replace(day=1)
    in_month = f"payment_date >= {timestamp_ntz_literal(start)} AND payment_date < {timestamp_ntz_literal(end)}"
    totals = aggregate(
        payments.where(in_month), ["customer_id"], "count(*) AS n_payments", _SUM_AMOUNT
    )
    qualifying = totals.where(
        f"n_payments > {min_payments} AND amount > {min_amount:f}"
    )
    count = qualifying.selectExpr("count(*)").scalar()
    return renters.join(qualifying, "customer_id", "semi").withColumn(
        "count_rewardees", count
    )


def get_customer_balances(
    renters: DataFrame,
    rentals: DataFrame,
    inventory: DataFrame,
    films: DataFrame,
    payments: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each customer's charges for rentals started minus payments made, up to ``as_of``.

    A rental costs its film's rate, plus a late fee for each calendar day past the rental duration.
    A return after ``as_of`` still incurs its full late fee, and an open rental has no late fee yet.

    Returns:
        ``customer_id``, ``rent_fees``, ``late_fees``, ``paid`` and ``balance``.
    """
    cutoff = timestamp_ntz_literal(as_of)
    rental_terms = lookup_join(
        inventory.select("inventory_id", "film_id"),
        films.select("film_id", "rental_rate", "rental_duration"),
        on=["film_id"],
        spread_by=["inventory_id"],
    )
    rentals_to_date = rentals.where(f"rental_date <= {cutoff}")
    days_late = (
        "greatest(datediff(date(return_date), date(rental_date)) - rental_duration, 0)"
    )
    charges = lookup_join(
        rentals_to_date, rental_terms, on=["inventory_id"], spread_by=["rental_id"]
    ).selectExpr(
        "customer_id", "rental_rate", f"{days_late} AS days_late", "NULL AS amount"
    )
    payments_to_date = payments.where(f"payment_date <= {cutoff}")
    customer_totals = aggregate(
        charges.union(
            payments_to_date.selectExpr("customer_id", "NULL", "NULL", "amount")
        ),
        ["customer_id"],
        "sum(rental_rate) AS rates",
        "sum(days_late) AS days_late",
        _SUM_AMOUNT,
    )
    return (
        renters.join(customer_totals, "customer_id", "left")
        .selectExpr(
            "customer_id",
            f"{_cast_money('rates')} AS rent_fees",
            f"{_cast_money(f'days_late * {_LATE_FEE_PER_DAY}')} AS late_fees",
            f"{_cast_money('amount')} AS paid",
        )
        .selectExpr("*", f"{_cast_money('rent_fees + late_fees - paid')} AS balance")
    )


def _get_revenue_per_copy(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return inventory with each copy's ``amount``, excluding payments with null or unmatched keys."""
    per_rental = aggregate(payments, ["rental_id"], _SUM_AMOUNT)
    per_copy = aggregate(
        per_rental.join(rentals, "rental_id"), ["inventory_id"], _SUM_AMOUNT
    )
    return per_copy.join(inventory, "inventory_id")


def _with_position(report: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return with_rank(materialize(report), order_by).selectExpr(
        "*", "rank + 1 AS position"
    )


def _cast_money(amount: str) -> str:
    return f"CAST(coalesce({amount}, 0) AS decimal(18, 2))"
