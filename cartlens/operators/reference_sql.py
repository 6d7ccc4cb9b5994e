"""Reference SQL for the reports, written independently of the Spark code.

Each statement reads the delivered tables as SQL views under their own names (basket_orders,
order_lines_prior, order_lines_train, products, aisles, departments, run_log) and states what the
report returns. The test-suite runs them in DuckDB over the same Parquet files and compares the
results with the Spark jobs. Rounded ratios use the same exact integer rule as the jobs:
``(2·k·num + den) div (2·den)``. Ties at a top-n cut are broken by the group key, ascending,
NULL first; quartiles break ties by customer id, NULL last.
"""

from __future__ import annotations


def _r(num: str, den: str, digits: int, scale: int = 1) -> str:
    """Exact ``scale*num/den`` rounded half up to ``digits`` decimals (integer operands)."""
    k = scale * 10**digits
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST((2 * {k} * CAST({num} AS HUGEINT) + ({den})) "
            f"// (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / {float(10**digits)} END)")


def _rd(x: str, digits: int) -> str:
    """Round a double half up to ``digits`` decimals."""
    p = float(10**digits)
    return f"(floor(({x}) * {p} + 0.5) / {p})"


MODEL = """
WITH dim_product AS (
    SELECT p.product_id, p.product_name, a.aisle, d.department, p.aisle_id, p.department_id
    FROM products p
    JOIN aisles a ON p.aisle_id = a.aisle_id
    JOIN departments d ON p.department_id = d.department_id
),
lines AS (
    SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS eval_set FROM order_lines_prior
    UNION ALL
    SELECT order_id, product_id, add_to_cart_order, reordered, 'train' AS eval_set FROM order_lines_train
),
fact AS (
    SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, l.eval_set,
           o.user_id, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order,
           p.product_name, p.aisle, p.department, p.aisle_id, p.department_id
    FROM lines l
    JOIN basket_orders o ON l.order_id = o.order_id
    JOIN dim_product p ON l.product_id = p.product_id
),
basket AS (SELECT order_id, count(*) AS s FROM fact GROUP BY order_id),
dim_customer AS (
    SELECT f.user_id,
           count(DISTINCT f.order_id) AS total_orders,
           count(*) AS total_items,
           avg(b.s) AS avg_basket_size,
           max(f.order_number) AS max_order_number,
           avg(f.days_since_prior_order) AS avg_days_between_orders,
           avg(f.reordered) AS reorder_rate,
           count(DISTINCT f.department_id) AS distinct_departments
    FROM fact f JOIN basket b ON f.order_id = b.order_id
    GROUP BY f.user_id
),
dim_time AS (
    SELECT order_dow, order_hour_of_day,
           CASE order_dow WHEN 0 THEN 'Dimanche' WHEN 1 THEN 'Lundi' WHEN 2 THEN 'Mardi'
                WHEN 3 THEN 'Mercredi' WHEN 4 THEN 'Jeudi' WHEN 5 THEN 'Vendredi' ELSE 'Samedi' END AS day_name,
           CASE WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'Matin'
                WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'Apres-midi'
                WHEN order_hour_of_day BETWEEN 18 AND 21 THEN 'Soir' ELSE 'Nuit' END AS time_slot
    FROM (SELECT DISTINCT order_dow, order_hour_of_day FROM basket_orders)
),
scores AS (
    SELECT *,
           ntile(4) OVER (ORDER BY total_orders DESC NULLS LAST, user_id ASC NULLS LAST) AS f_score,
           ntile(4) OVER (ORDER BY reorder_rate DESC NULLS LAST, user_id ASC NULLS LAST) AS m_score,
           ntile(4) OVER (ORDER BY avg_days_between_orders ASC NULLS LAST, user_id ASC NULLS LAST) AS r_score
    FROM dim_customer
),
dept_sets AS (
    SELECT DISTINCT order_id, department AS name FROM fact WHERE department IS NOT NULL
),
dept_pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS co_orders
    FROM dept_sets a JOIN dept_sets b ON a.order_id = b.order_id AND a.name < b.name
    GROUP BY 1, 2
),
aisle_sets AS (
    SELECT DISTINCT order_id, aisle AS name FROM fact WHERE aisle IS NOT NULL
),
aisle_pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS co_orders
    FROM aisle_sets a JOIN aisle_sets b ON a.order_id = b.order_id AND a.name < b.name
    GROUP BY 1, 2
),
product_orders AS (
    SELECT product_id, count(DISTINCT order_id) AS orders FROM fact GROUP BY product_id
)
"""

_SEGMENT = """CASE WHEN f_score = 1 AND m_score = 1 THEN '{0}'
     WHEN f_score <= 2 AND m_score <= 2 AND r_score <= 2 THEN '{1}'
     WHEN f_score = 1 AND m_score >= 3 THEN '{2}'
     WHEN f_score >= 3 AND m_score = 1 THEN '{3}'
     WHEN f_score >= 3 AND r_score >= 3 THEN '{4}'
     ELSE '{5}' END"""

_ACCENTED = _SEGMENT.format("Champions", "Clients fidèles", "Acheteurs fréquents peu engagés",
                            "Gros paniers occasionnels", "Clients à risque", "Clients réguliers")
_PLAIN = _SEGMENT.format("Champions", "Clients fideles", "Acheteurs frequents peu engages",
                         "Gros paniers occasionnels", "Clients a risque", "Clients reguliers")

_CHECKS = {
    "chk_orders_grain_unique":
        "SELECT CAST(count(*) - count(DISTINCT order_id) AS BIGINT) AS violations FROM basket_orders",
    "chk_fact_lines_no_orphan_orders":
        "SELECT CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS violations FROM fact",
    "chk_fact_lines_no_orphan_products":
        "SELECT CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS violations FROM fact",
    "chk_add_to_cart_order_positive":
        "SELECT CAST(count(*) FILTER (WHERE add_to_cart_order <= 0) AS BIGINT) AS violations FROM fact",
    "chk_reordered_binary":
        "SELECT CAST(count(*) FILTER (WHERE reordered NOT IN (0, 1)) AS BIGINT) AS violations FROM fact",
    "chk_order_hour_range":
        "SELECT CAST(count(*) FILTER (WHERE order_hour_of_day NOT BETWEEN 0 AND 23) AS BIGINT) AS violations FROM basket_orders",
    "chk_order_dow_range":
        "SELECT CAST(count(*) FILTER (WHERE order_dow NOT BETWEEN 0 AND 6) AS BIGINT) AS violations FROM basket_orders",
    "chk_products_no_orphan_aisle":
        "SELECT CAST(count(*) AS BIGINT) AS violations FROM products p "
        "WHERE NOT EXISTS (SELECT 1 FROM aisles a WHERE a.aisle_id = p.aisle_id)",
    "chk_products_no_orphan_dept":
        "SELECT CAST(count(*) AS BIGINT) AS violations FROM products p "
        "WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = p.department_id)",
}

_BODIES = {
    "dim_product": "SELECT * FROM dim_product",
    "dim_time": "SELECT * FROM dim_time",
    "order_lines_union": "SELECT * FROM lines",
    "fact_order_lines": "SELECT * FROM fact",
    "dim_customer": """SELECT user_id, CAST(total_orders AS BIGINT) AS total_orders,
        CAST(total_items AS BIGINT) AS total_items, avg_basket_size, max_order_number,
        avg_days_between_orders, reorder_rate, CAST(distinct_departments AS BIGINT) AS distinct_departments
        FROM dim_customer""",
    **_CHECKS,
    "chk_fact_grain_unique": """SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id, eval_set
        FROM fact WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND eval_set IS NOT NULL)) AS BIGINT) AS violations
        FROM fact""",
    "quality_report": " UNION ALL ".join(
        f"SELECT '{name}' AS \"check\", violations, CASE WHEN violations = 0 THEN 'OK' ELSE 'ECHEC' END AS status "
        f"FROM ({sql})" for name, sql in _CHECKS.items()),
    "cloud_quality_checks": " UNION ALL ".join(
        f"SELECT '{label}' AS controle, violations FROM ({_CHECKS[name]})" for label, name in (
            ("chk_orders_grain_unique", "chk_orders_grain_unique"),
            ("chk_no_orphan_products", "chk_fact_lines_no_orphan_products"),
            ("chk_reordered_binary", "chk_reordered_binary"),
            ("chk_hour_range", "chk_order_hour_range"),
            ("chk_dow_range", "chk_order_dow_range"),
            ("chk_products_no_orphan_aisle", "chk_products_no_orphan_aisle"))) + " ORDER BY controle",
    "orphan_lines": """SELECT 'missing_order' AS reason, CAST(count(*) AS BIGINT) AS lines FROM lines l
            WHERE NOT EXISTS (SELECT 1 FROM basket_orders o WHERE o.order_id = l.order_id)
        UNION ALL
        SELECT 'missing_product', CAST(count(*) AS BIGINT) FROM lines l
            WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = l.product_id)""",
    "info_dataset_summary": """SELECT entity, CAST(n AS BIGINT) AS n FROM (
        SELECT 'orders' AS entity, count(*) AS n FROM basket_orders
        UNION ALL SELECT 'users', count(DISTINCT user_id) FROM basket_orders
        UNION ALL SELECT 'products', count(*) FROM products
        UNION ALL SELECT 'order_lines', count(*) FROM fact
        UNION ALL SELECT 'departments', count(*) FROM departments
        UNION ALL SELECT 'aisles', count(*) FROM aisles) ORDER BY entity""",
    "table_row_counts": """SELECT tbl, CAST(n AS BIGINT) AS n FROM (
        SELECT 'STG_ORDERS' AS tbl, count(*) AS n FROM basket_orders
        UNION ALL SELECT 'STG_ORDER_PRODUCTS_PRIOR', count(*) FROM order_lines_prior
        UNION ALL SELECT 'STG_ORDER_PRODUCTS_TRAIN', count(*) FROM order_lines_train
        UNION ALL SELECT 'STG_PRODUCTS', count(*) FROM products
        UNION ALL SELECT 'STG_AISLES', count(*) FROM aisles
        UNION ALL SELECT 'STG_DEPARTMENTS', count(*) FROM departments
        UNION ALL SELECT 'FACT_ORDER_LINES', count(*) FROM fact
        UNION ALL SELECT 'DIM_PRODUCT', count(*) FROM dim_product
        UNION ALL SELECT 'DIM_CUSTOMER', count(*) FROM dim_customer
        UNION ALL SELECT 'DIM_TIME', count(*) FROM dim_time) ORDER BY tbl""",
    "kpi_global": f"""SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS total_users,
        CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
        CAST(count(*) AS BIGINT) AS total_lines,
        {_r('count(*)', 'count(DISTINCT order_id)', 1)} AS avg_basket_size,
        {_r('sum(reordered)', 'count(reordered)', 1, 100)} AS global_reorder_rate_pct,
        {_r('CAST(2 * sum(days_since_prior_order) AS BIGINT)', '2 * count(days_since_prior_order)', 1)} AS avg_days_between_orders
        FROM fact""",
    "kpi_by_department": f"""SELECT department, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
        CAST(count(*) AS BIGINT) AS items_sold,
        {_r('count(*)', 'sum(count(*)) OVER ()', 2, 100)} AS share_of_items_pct,
        {_r('sum(reordered)', 'count(reordered)', 1, 100)} AS reorder_rate_pct,
        CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products,
        {_r('count(*)', 'count(DISTINCT product_id)', 1)} AS items_per_product
        FROM fact GROUP BY department ORDER BY items_sold DESC, department NULLS FIRST""",
    "kpi_by_aisle": f"""SELECT department, aisle, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
        CAST(count(*) AS BIGINT) AS items_sold,
        {_r('sum(reordered)', 'count(reordered)', 1, 100)} AS reorder_rate_pct,
        CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products
        FROM fact GROUP BY department, aisle ORDER BY items_sold DESC, department NULLS FIRST, aisle NULLS FIRST""",
    "kpi_top_products": f"""SELECT product_name, department, aisle, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
        CAST(count(*) AS BIGINT) AS items_sold,
        {_r('sum(reordered)', 'count(reordered)', 1, 100)} AS reorder_rate_pct,
        CAST(count(DISTINCT user_id) AS BIGINT) AS unique_buyers
        FROM fact GROUP BY product_name, department, aisle
        ORDER BY items_sold DESC, product_name NULLS FIRST, department NULLS FIRST, aisle NULLS FIRST LIMIT 30""",
    "kpi_by_dow": f"""SELECT f.order_dow, t.day_name, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
        CAST(count(*) AS BIGINT) AS items, {_r('count(*)', 'count(DISTINCT f.order_id)', 1)} AS avg_basket_size
        FROM fact f JOIN dim_time t ON f.order_dow = t.order_dow AND f.order_hour_of_day = t.order_hour_of_day
        GROUP BY f.order_dow, t.day_name ORDER BY f.order_dow""",
    "kpi_by_hour": f"""SELECT f.order_hour_of_day, t.time_slot, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
        CAST(count(*) AS BIGINT) AS items, {_r('count(*)', 'count(DISTINCT f.order_id)', 1)} AS avg_basket_size
        FROM fact f JOIN dim_time t ON f.order_dow = t.order_dow AND f.order_hour_of_day = t.order_hour_of_day
        GROUP BY f.order_hour_of_day, t.time_slot ORDER BY f.order_hour_of_day""",
    "kpi_basket_distribution": f"""SELECT CAST(s AS BIGINT) AS basket_size, CAST(count(*) AS BIGINT) AS nb_orders,
        {_r('count(*)', 'sum(count(*)) OVER ()', 2, 100)} AS pct_orders
        FROM basket GROUP BY s ORDER BY s""",
    "reorder_by_department": f"""SELECT department, CAST(count(*) AS BIGINT) AS items,
        {_r('sum(reordered)', 'count(*)', 1, 100)} AS reorder_rate_pct,
        CASE WHEN count(*) FILTER (WHERE reordered = 1) > 0
             THEN {_r('count(*) FILTER (WHERE reordered = 1)', 'count(*)', 1, 100)} END AS loyal_items_pct
        FROM fact GROUP BY department ORDER BY reorder_rate_pct DESC NULLS LAST, department NULLS FIRST""",
    "reorder_top_products": f"""SELECT product_name, department, aisle, CAST(count(*) AS BIGINT) AS nb_appearances,
        CAST(sum(reordered) AS BIGINT) AS nb_reorders,
        {_r('sum(reordered)', 'count(*)', 1, 100)} AS reorder_rate_pct,
        CAST(count(DISTINCT user_id) AS BIGINT) AS unique_buyers
        FROM fact GROUP BY product_name, department, aisle HAVING count(*) >= 50
        ORDER BY reorder_rate_pct DESC NULLS LAST, product_name NULLS FIRST, department NULLS FIRST, aisle NULLS FIRST
        LIMIT 20""",
    "reorder_new_vs_loyal_customers": f"""SELECT segment, CAST(count(*) AS BIGINT) AS nb_users,
        {_rd('avg(avg_basket_size)', 1)} AS avg_basket,
        {_rd('avg(reorder_rate * 100)', 1)} AS avg_reorder_rate_pct,
        {_rd('avg(avg_days_between_orders)', 1)} AS avg_days_between_orders
        FROM (SELECT *, CASE WHEN total_orders = 1 THEN '1 commande'
                             WHEN total_orders BETWEEN 2 AND 5 THEN '2-5 commandes'
                             WHEN total_orders BETWEEN 6 AND 10 THEN '6-10 commandes'
                             ELSE '10+ commandes' END AS segment FROM dim_customer)
        GROUP BY segment ORDER BY min(total_orders)""",
    "reorder_interval_distribution": f"""SELECT interval_bucket, CAST(nb AS BIGINT) AS nb_orders,
        {_r('nb', 'sum(nb) OVER ()', 1, 100)} AS pct FROM (
          SELECT interval_bucket, pos, count(DISTINCT order_id) AS nb FROM (
            SELECT order_id,
              CASE WHEN g <= 3 THEN '0-3 jours' WHEN g <= 7 THEN '4-7 jours' WHEN g <= 14 THEN '8-14 jours'
                   WHEN g <= 21 THEN '15-21 jours' WHEN g <= 30 THEN '22-30 jours' ELSE '30+ jours' END AS interval_bucket,
              CASE WHEN g <= 3 THEN 0 WHEN g <= 7 THEN 1 WHEN g <= 14 THEN 2
                   WHEN g <= 21 THEN 3 WHEN g <= 30 THEN 4 ELSE 5 END AS pos
            FROM (SELECT order_id, days_since_prior_order AS g FROM basket_orders WHERE days_since_prior_order IS NOT NULL))
          GROUP BY interval_bucket, pos) ORDER BY pos""",
    "assortment_product_performance": f"""SELECT product_name, department, aisle,
        CAST(count(DISTINCT user_id) AS BIGINT) AS unique_buyers,
        CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
        CAST(count(*) AS BIGINT) AS total_items,
        {_r('sum(reordered)', 'count(reordered)', 1, 100)} AS reorder_rate_pct,
        {_r('count(DISTINCT user_id)', '(SELECT count(DISTINCT user_id) FROM fact)', 2, 100)} AS penetration_pct,
        {_r('count(DISTINCT order_id)', 'count(DISTINCT user_id)', 2)} AS orders_per_buyer
        FROM fact GROUP BY product_name, department, aisle HAVING count(DISTINCT order_id) >= 20
        ORDER BY unique_buyers DESC""",
    "assortment_long_tail": f"""SELECT segment, CAST(count(*) AS BIGINT) AS nb_products,
        CAST(sum(orders) AS BIGINT) AS total_orders,
        {_r('sum(orders)', 'max(all_orders)', 1, 100)} AS pct_orders FROM (
          SELECT orders, sum(orders) OVER () AS all_orders,
            CASE WHEN 10 * rk <= n THEN 'Top 10% produits' WHEN 10 * rk <= 3 * n THEN 'Top 10-30% produits'
                 WHEN 2 * rk <= n THEN 'Top 30-50% produits' ELSE 'Longue traîne (50%+)' END AS segment,
            CASE WHEN 10 * rk <= n THEN 0 WHEN 10 * rk <= 3 * n THEN 1 WHEN 2 * rk <= n THEN 2 ELSE 3 END AS pos
          FROM (SELECT orders, row_number() OVER (ORDER BY orders DESC, product_id) AS rk, count(*) OVER () AS n
                FROM product_orders))
        GROUP BY segment, pos ORDER BY pos""",
    "product_pareto_ranks": """SELECT product_id, CAST(orders AS BIGINT) AS orders, CAST(rk AS BIGINT) AS rk,
        CAST(count(*) OVER () AS BIGINT) AS total_products, CAST(sum(orders) OVER () AS BIGINT) AS total_orders,
        CAST(sum(orders) OVER (ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_orders
        FROM (SELECT product_id, orders, row_number() OVER (ORDER BY orders DESC, product_id) AS rk FROM product_orders)""",
    "assortment_by_department_depth": f"""SELECT c.department, c.nb_products, c.nb_aisles,
        {_r('c.nb_products', 'c.nb_aisles', 1)} AS products_per_aisle, s.total_items,
        {_r('s.total_items', 'c.nb_products', 1)} AS items_per_product
        FROM (SELECT department, CAST(count(DISTINCT product_id) AS BIGINT) AS nb_products,
                     CAST(count(DISTINCT aisle_id) AS BIGINT) AS nb_aisles FROM dim_product GROUP BY department) c
        JOIN (SELECT department, CAST(count(*) AS BIGINT) AS total_items FROM fact GROUP BY department) s
          ON c.department IS NOT DISTINCT FROM s.department
        ORDER BY s.total_items DESC, c.department""",
    "assortment_cross_selling": f"""SELECT name_a AS dept_a, name_b AS dept_b, CAST(co_orders AS BIGINT) AS co_orders,
        {_r('co_orders', '(SELECT count(DISTINCT order_id) FROM fact)', 2, 100)} AS pct_baskets
        FROM dept_pairs WHERE co_orders >= 100 ORDER BY co_orders DESC, dept_a, dept_b LIMIT 15""",
    "aisle_cross_selling": f"""SELECT name_a AS aisle_a, name_b AS aisle_b, CAST(co_orders AS BIGINT) AS co_orders,
        {_r('co_orders', '(SELECT count(DISTINCT order_id) FROM fact)', 2, 100)} AS pct_baskets
        FROM aisle_pairs WHERE co_orders >= 100 ORDER BY co_orders DESC, aisle_a, aisle_b LIMIT 15""",
    "cross_selling_pair_share": f"""SELECT dept_a, dept_b, co_orders, pct_paniers FROM (
        SELECT name_a AS dept_a, name_b AS dept_b, CAST(co_orders AS BIGINT) AS co_orders,
        {_r('co_orders', 'sum(co_orders) OVER ()', 2, 100)} AS pct_paniers
        FROM dept_pairs WHERE co_orders >= 1000) ORDER BY co_orders DESC, dept_a, dept_b LIMIT 20""",
    "co_purchase_matrix": """SELECT a.name AS dept_row, b.name AS dept_col, CAST(coalesce(p.co_orders, 0) AS BIGINT) AS co_orders
        FROM (SELECT DISTINCT name FROM dept_sets) a JOIN (SELECT DISTINCT name FROM dept_sets) b ON a.name <> b.name
        LEFT JOIN dept_pairs p ON p.name_a = least(a.name, b.name) AND p.name_b = greatest(a.name, b.name)""",
    "customer_segments_rfm_proxy": f"""SELECT user_id, CAST(total_orders AS BIGINT) AS total_orders, avg_basket_size,
        reorder_rate, avg_days_between_orders, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
        CAST(r_score AS INTEGER) AS r_score, {_ACCENTED} AS segment FROM scores""",
    "customer_segment_summary": f"""SELECT segment, CAST(count(*) AS BIGINT) AS nb_clients,
        {_r('count(*)', 'sum(count(*)) OVER ()', 1, 100)} AS pct_clients,
        {_rd('avg(total_orders)', 1)} AS avg_orders,
        {_rd('avg(avg_basket_size)', 1)} AS avg_basket,
        {_rd('avg(reorder_rate * 100)', 1)} AS avg_reorder_rate_pct,
        {_rd('avg(avg_days_between_orders)', 1)} AS avg_days_between_orders,
        {_rd('avg(distinct_departments)', 1)} AS avg_departments
        FROM (SELECT *, {_PLAIN} AS segment FROM scores) GROUP BY segment ORDER BY nb_clients DESC, segment""",
    "customer_order_offsets": """SELECT o.order_id, o.user_id, CAST(o.order_number - m.first_number AS INTEGER) AS order_since_first,
        CASE WHEN m.first_number = 1 THEN 'Nouveau' ELSE 'Existant' END AS cohort
        FROM basket_orders o JOIN (SELECT user_id, min(order_number) AS first_number FROM basket_orders
                                   WHERE user_id IS NOT NULL GROUP BY user_id) m ON o.user_id = m.user_id""",
    "customer_cohort_retention": f"""SELECT CAST(k AS INTEGER) AS commande_n, CAST(nb AS BIGINT) AS nb_users,
        {_r('nb', 'coalesce(max(CASE WHEN k = 0 THEN nb END) OVER (), 0)', 1, 100)} AS retention_pct
        FROM (SELECT o.order_number - m.first_number AS k, count(DISTINCT o.user_id) AS nb
              FROM basket_orders o JOIN (SELECT user_id, min(order_number) AS first_number FROM basket_orders
                                         WHERE user_id IS NOT NULL GROUP BY user_id) m ON o.user_id = m.user_id
              WHERE o.order_number - m.first_number BETWEEN 0 AND 10 GROUP BY 1)
        ORDER BY commande_n""",
    "volume_measures": """SELECT department, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
        CAST(count(product_id) AS BIGINT) AS items,
        CAST(count(product_id) AS DOUBLE) / CAST(count(DISTINCT order_id) AS DOUBLE) AS avg_basket_size,
        CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS active_customers,
        CAST(count(DISTINCT product_id) AS BIGINT) AS active_products
        FROM fact GROUP BY department""",
    "reorder_rate_measure": f"""SELECT department,
        CAST(count(*) FILTER (WHERE reordered = 1) AS DOUBLE) / CAST(nullif(count(reordered), 0) AS DOUBLE) AS reorder_rate,
        CASE WHEN count(reordered) > 0 THEN
             printf('%.1f%%', {_r('count(*) FILTER (WHERE reordered = 1)', 'count(reordered)', 1, 100)}) END AS reorder_rate_text
        FROM fact GROUP BY department""",
    "products_per_aisle_measure": """SELECT g.department, g.aisle, a.products_in_aisle
        FROM (SELECT DISTINCT department, aisle FROM fact) g
        LEFT JOIN (SELECT aisle, CAST(count(DISTINCT product_id) AS BIGINT) AS products_in_aisle FROM fact GROUP BY aisle) a
          ON g.aisle IS NOT DISTINCT FROM a.aisle""",
    "order_share_measure": """SELECT department,
        CAST(count(DISTINCT order_id) AS DOUBLE) / CAST((SELECT count(DISTINCT order_id) FROM fact) AS DOUBLE) AS order_share
        FROM fact GROUP BY department""",
    "orders_per_customer_measure": """SELECT department, avg(n) AS orders_per_customer FROM (
        SELECT department, user_id, count(DISTINCT order_id) AS n FROM fact GROUP BY department, user_id)
        GROUP BY department""",
    "slice_fact": "SELECT * FROM fact",
    "department_day_matrix": """SELECT department,
        """ + ",\n        ".join(
            f"CAST(count(*) FILTER (WHERE day_name = '{d}' AND reordered = 1) AS DOUBLE) / "
            f"CAST(nullif(count(reordered) FILTER (WHERE day_name = '{d}'), 0) AS DOUBLE) AS {d.lower()}"
            for d in ("Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi")) + """
        FROM fact f JOIN dim_time t ON f.order_dow = t.order_dow AND f.order_hour_of_day = t.order_hour_of_day
        GROUP BY department""",
    "recent_successful_runs": """SELECT run_id, query_text, status AS execution_status, elapsed_ms / 1000 AS duree_secondes,
        bytes_scanned / 1e6 AS mb_scannes, credits FROM run_log
        WHERE status = 'SUCCESS'
          AND start_time BETWEEN (SELECT max(start_time) FROM run_log) - INTERVAL 1 HOUR AND (SELECT max(start_time) FROM run_log)
        ORDER BY start_time DESC, run_id LIMIT 10""",
}

_BODIES["weekday_orders_monday_first"] = _BODIES["kpi_by_dow"]
_BODIES["basket_size_head"] = _BODIES["kpi_basket_distribution"] + " LIMIT 20"
_BODIES["top_products_bi"] = _BODIES["kpi_top_products"].replace("LIMIT 30", "LIMIT 20")
_BODIES["cross_selling_pair_labels"] = (
    "SELECT dept_a || ' + ' || dept_b AS pair, co_orders, pct_baskets FROM ("
    + _BODIES["assortment_cross_selling"].replace("LIMIT 15", "LIMIT 10") + ")")
_BODIES["second_order_rate"] = """SELECT CAST(count(*) FILTER (WHERE k = 0) AS BIGINT) AS customers,
    CAST(count(*) FILTER (WHERE k = 1) AS BIGINT) AS second_order_customers,
    CAST(count(*) FILTER (WHERE k = 1) AS DOUBLE) / CAST(nullif(count(*) FILTER (WHERE k = 0), 0) AS DOUBLE) AS second_order_rate
    FROM (SELECT DISTINCT o.user_id, o.order_number - m.first_number AS k
          FROM basket_orders o JOIN (SELECT user_id, min(order_number) AS first_number FROM basket_orders
                                     WHERE user_id IS NOT NULL GROUP BY user_id) m ON o.user_id = m.user_id)"""

# Reports whose SQL reads the model views defined above.
REFERENCE_SQL: dict[str, str] = {
    name: (body if name.startswith("recent_") else MODEL + body) for name, body in _BODIES.items()
}
