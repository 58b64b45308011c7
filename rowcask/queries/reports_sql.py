"""DuckDB reference queries for the jobs in :mod:`rowcask.queries.reports`."""

from rowcask.queries.common_sql import FILM_UPSERTS_AND_DELETES, archived_rows_sql

_CATEGORIES = """(
SELECT DISTINCT * FROM (SELECT film_id, unnest(categories) AS category FROM films)
WHERE category IS NOT NULL)"""

_ROLES = f"""films JOIN {_CATEGORIES} USING (film_id) JOIN film_actors USING (film_id)
JOIN actors USING (actor_id)"""

_PAID_COPIES = (
    "payments JOIN rentals USING (rental_id) JOIN inventory USING (inventory_id)"
)

_COPIES = """(
SELECT inventory_id, film_id, store_id, count(rental_id) AS n_rentals,
       count(rental_id) FILTER (return_date IS NULL) AS n_open,
       any_value(customer_id) FILTER (return_date IS NULL) AS holder
FROM inventory LEFT JOIN rentals USING (inventory_id) GROUP BY ALL)"""

CUSTOMER_LIST = """
SELECT customer_id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code,
       phone, city, country, CASE WHEN active THEN 'active' ELSE '' END AS notes, store_id
FROM renters JOIN addresses USING (address_id)
"""

STAFF_LIST = """
SELECT staff_id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code,
       phone, city, country, store_id
FROM staff JOIN addresses USING (address_id)
"""

FILM_LIST = f"""
SELECT film_id, category, title, description, rental_rate AS price, length, rating,
       array_to_string(list_sort(list(first_name || ' ' || last_name)), ', ') AS actors,
       count(*) AS n_actors
FROM {_ROLES}
GROUP BY film_id, category, title, description, rental_rate, length, rating
"""

FILM_LIST_RECASED = f"""
SELECT film_id, category, title, description, rental_rate AS price, length, rating,
       array_to_string(list_sort(list(
           upper(first_name[1]) || lower(first_name[2:]) || ' '
           || upper(last_name[1]) || lower(last_name[2:]))), ', ') AS actors
FROM {_ROLES}
GROUP BY film_id, category, title, description, rental_rate, length, rating
"""

ACTOR_INFO = f"""
SELECT actor_id, first_name, last_name, string_agg(entry, '; ' ORDER BY category) AS film_info
FROM actors
LEFT JOIN (SELECT actor_id, category,
                  category || ': ' || string_agg(title, ', ' ORDER BY title) AS entry
           FROM {_ROLES} GROUP BY actor_id, category) USING (actor_id)
GROUP BY actor_id, first_name, last_name
"""

SALES_BY_STORE = f"""
SELECT store_id, city || ',' || country AS store, first_name || ' ' || last_name AS manager,
       total_sales, row_number() OVER (ORDER BY country, city, store_id) AS position
FROM (SELECT store_id, sum(amount)::DECIMAL(18, 2) AS total_sales
      FROM {_PAID_COPIES} GROUP BY store_id)
JOIN (FROM staff WHERE store_address_id IS NOT NULL
      QUALIFY staff_id = min(staff_id) OVER (PARTITION BY store_id)) USING (store_id)
JOIN addresses ON addresses.address_id = store_address_id
"""

SALES_BY_FILM_CATEGORY = f"""
SELECT category, sum(amount)::DECIMAL(18, 2) AS total_sales,
       row_number() OVER (ORDER BY sum(amount) DESC, category) AS position
FROM {_PAID_COPIES} JOIN {_CATEGORIES} USING (film_id)
GROUP BY category
"""

SALES_HISTORY_FROM_BACKUP = f"""
SELECT store_id, date_trunc('month', payment_date)::DATE AS month, count(*) AS n_payments,
       count(*) FILTER (restored) AS n_restored,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount
FROM (SELECT *, false AS restored FROM payments
      UNION ALL
      SELECT *, true FROM ({archived_rows_sql("2024-09-30", "shop.payments_2022")}))
LEFT JOIN staff USING (staff_id)
GROUP BY ALL
"""

REWARDS_REPORT = """
WITH qualifying AS (
    SELECT customer_id FROM payments
    WHERE payment_date::DATE BETWEEN '2024-11-01' AND '2024-11-30'
    GROUP BY customer_id HAVING count(*) > 2 AND sum(amount) > 10.00)
SELECT renters.*, (SELECT count(*) FROM qualifying) AS count_rewardees
FROM renters JOIN qualifying USING (customer_id)
"""

CUSTOMER_BALANCE = """
SELECT customer_id, coalesce(rates, 0)::DECIMAL(18, 2) AS rent_fees,
       coalesce(days_late, 0)::DECIMAL(18, 2) AS late_fees,
       coalesce(amounts, 0)::DECIMAL(18, 2) AS paid,
       (rent_fees + late_fees - paid)::DECIMAL(18, 2) AS balance
FROM renters
LEFT JOIN (SELECT customer_id, sum(rental_rate) AS rates,
                  sum(greatest(return_date::DATE - rental_date::DATE - rental_duration, 0))
                      AS days_late
           FROM rentals JOIN inventory USING (inventory_id) JOIN films USING (film_id)
           WHERE rental_date <= '2024-10-01' GROUP BY customer_id) USING (customer_id)
LEFT JOIN (SELECT customer_id, sum(amount) AS amounts FROM payments
           WHERE payment_date <= '2024-10-01' GROUP BY customer_id) USING (customer_id)
"""

INVENTORY_IN_STOCK = f"""
SELECT inventory_id, n_open = 0 AS in_stock, n_rentals, n_open FROM {_COPIES}
"""

INVENTORY_HELD_BY_CUSTOMER = f"""
SELECT inventory_id,
       CASE n_open WHEN 0 THEN 'free' WHEN 1 THEN 'held' ELSE 'conflict' END AS status,
       CASE n_open WHEN 1 THEN holder END AS customer_id
FROM {_COPIES}
"""

FILM_IN_STOCK = f"""
SELECT film_id, store_id, count(*) FILTER (n_open = 0) AS film_count,
       coalesce(list(inventory_id ORDER BY inventory_id) FILTER (n_open = 0), []) AS inventory_ids
FROM {_COPIES} GROUP BY film_id, store_id
"""

FILM_NOT_IN_STOCK = f"""
SELECT inventory_id, film_id, store_id, count(*) OVER (PARTITION BY film_id, store_id) AS film_count
FROM {_COPIES} WHERE n_open > 0
"""

FILM_TEXT_SYNC = f"""
WITH last_effects AS (
    FROM ({FILM_UPSERTS_AND_DELETES})
    WHERE changed_at >= '2025-01-01 00:00:00+00'
      AND (op <> 'update' OR old_film_id <> new_film_id OR old_title <> new_title
           OR old_description <> new_description)
    QUALIFY row_number() OVER (PARTITION BY film_id
                               ORDER BY log_file DESC, log_pos DESC, deleted) = 1)
SELECT film_id, title, description FROM films ANTI JOIN last_effects USING (film_id)
UNION ALL
SELECT film_id, title, description FROM last_effects WHERE NOT deleted
"""
