"""The order-line model and the loyalty metrics, as views in the harmonized and analytics zones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwind.sources.warehouse import Warehouse

ORDER_LINES = "harmonized.orders_v"
ORDER_SALES = "harmonized.order_sales_v"
DATED_ORDER_LINES = "analytics.orders_v"
LOYALTY_METRICS = "harmonized.customer_loyalty_metrics_v"
ANALYTICS_LOYALTY_METRICS = "analytics.customer_loyalty_metrics_v"

ORDER_SOURCES = (
    "order_detail",
    "order_header",
    "truck",
    "menu",
    "franchise",
    "truck_location",
    "customer_loyalty",
)

# Output columns of the order-line view, in published order.
_LINE_COLUMNS = """
    order_id, truck_id, order_ts, order_detail_id, line_number, truck_brand_name, menu_type,
    primary_city, region, country, franchise_flag, franchise_id, franchisee_first_name,
    franchisee_last_name, location_id, customer_id, first_name, last_name, e_mail, phone_number,
    children_count, gender, marital_status, menu_item_id, menu_item_name, quantity, unit_price,
    price, order_amount, order_tax_amount, order_discount_amount, order_total"""

# Join headers to truck, location and customer before the order lines, so filters on those
# dimensions apply early and the largest table is shuffled once, not again by customer. Small tables
# are joined one at a time so Spark knows each one's size and can broadcast it if it fits.
_PLACED_ORDERS_CTE = """
    owners AS (
        SELECT franchise_id, first_name AS franchisee_first_name, last_name AS franchisee_last_name
        FROM {raw_pos}.franchise
    ),
    spots AS (SELECT location_id, double(location_id) AS spot_key FROM {raw_pos}.location),
    members AS (
        SELECT * EXCEPT (country), customer_id AS card_key FROM {raw_customer}.customer_loyalty
    ),
    headers AS (
        SELECT * EXCEPT (location_id, customer_id), location_id AS spot_key, customer_id AS card_key
        FROM {raw_pos}.order_header
    ),
    placed AS (
        SELECT * FROM headers
        JOIN {raw_pos}.truck USING (truck_id)
        JOIN owners USING (franchise_id)
        JOIN spots USING (spot_key)
    )"""

# Guest orders bypass the member join to avoid null-key skew. Joining them to an empty relation adds
# the member columns and is optimized away. Adaptive query execution handles skewed customer ids.
_ORDERS_CTE = f"""{_PLACED_ORDERS_CTE},
    orders AS (
        SELECT * FROM placed LEFT JOIN members USING (card_key) WHERE card_key IS NOT NULL
        UNION ALL
        SELECT * FROM placed LEFT JOIN (SELECT * FROM members LIMIT 0) USING (card_key)
        WHERE card_key IS NULL
    )"""

_ORDER_LINES_QUERY = f"""
    WITH {_ORDERS_CTE}
    SELECT {_LINE_COLUMNS}
    FROM orders
    JOIN {{raw_pos}}.order_detail USING (order_id)
    JOIN {{raw_pos}}.menu USING (menu_item_id)"""

# Narrow subquery of the order-line model, for reports with selective filters. Splitting out guest
# orders would cost a second scan of the headers, so `lane` salts their null key in the member join.
LINE_SALES = f"""(
    WITH {_PLACED_ORDERS_CTE}
    SELECT order_id, order_ts, primary_city, country, price
    FROM (SELECT *, ifnull(card_key, order_id) AS lane FROM placed)
    LEFT JOIN (SELECT card_key, card_key AS lane FROM members) USING (card_key, lane)
    JOIN {{raw_pos}}.order_detail USING (order_id)
    JOIN {{raw_pos}}.menu USING (menu_item_id))"""

# The hash in the join condition lets Spark split skewed order ids, as in `skew_join`.
_ORDER_SALES_QUERY = f"""
    WITH {_ORDERS_CTE},
    bills AS (
        SELECT order_id AS billed, count(*) AS lines, sum(price) AS sales
        FROM {{raw_pos}}.order_detail JOIN {{raw_pos}}.menu USING (menu_item_id)
        GROUP BY ALL
    )
    SELECT order_id, order_ts, truck_id, primary_city, country, customer_id, lines, sales
    FROM orders JOIN bills ON order_id = billed AND xxhash64(order_id) = xxhash64(billed)"""

# Aggregate orders per customer before the join to avoid skew. Multiplying by `copies` matches the
# result of joining first: a member row that appears twice has its sales counted twice.
_LOYALTY_METRICS_QUERY = """
    WITH spending AS (
        SELECT customer_id, sum(order_total) AS spend, collect_set(location_id) AS spots
        FROM {raw_pos}.order_header
        GROUP BY customer_id
    ),
    cards AS (
        SELECT customer_id, city, country, first_name, last_name, phone_number, e_mail,
               count(*) AS copies
        FROM {raw_customer}.customer_loyalty
        GROUP BY ALL
    )
    SELECT * EXCEPT (copies, spend, spots),
           spend * copies AS total_sales,
           sort_array(array_distinct(spots)) AS visited_location_ids_array
    FROM cards JOIN spending USING (customer_id)"""


def publish_order_lines(warehouse: Warehouse) -> None:
    """Publish order lines joined to header, truck, menu item, franchisee, location and member.

    City and country come from the truck. The first five joins are inner joins and drop unmatched
    lines. Member columns are null for guests. A duplicate key in any table duplicates the line.
    """
    comment = "Order lines with their order, truck, item, franchisee, spot and member"
    warehouse.publish_view(ORDER_LINES, comment, _ORDER_LINES_QUERY)


def publish_order_sales(warehouse: Warehouse) -> None:
    """Publish the order-line model aggregated per order, for reports across all cities.

    Totals match the order-line view, but lines are aggregated before the shuffle. Single-city
    reports should query the lines directly, since they filter out most of them.
    """
    comment = (
        "Orders with their city and member, and the number and price of their lines"
    )
    warehouse.publish_view(ORDER_SALES, comment, _ORDER_SALES_QUERY)


def order_period_predicate(start: date, end: date) -> str:
    """Build a `Warehouse.sql` predicate for orders from `start` (inclusive) to `end` (exclusive).

    Stored lines have no timestamp, so a date filter alone would still scan all of them. Adding the
    period's min and max order id as bounds does not change the result, but enables file skipping
    wherever ids increase over time.
    """
    date_filter = f"order_ts >= DATE '{start}' AND order_ts < DATE '{end}'"
    from_clause = f"FROM {{raw_pos}}.order_header WHERE {date_filter}"
    return f"""{date_filter}
        AND order_id >= (SELECT min(order_id) {from_clause})
        AND order_id <= (SELECT max(order_id) {from_clause})"""


def publish_dated_order_lines(warehouse: Warehouse) -> None:
    """Publish the analytics order-line view, with the order date as its first column."""
    query = f"SELECT to_date(order_ts) AS date, * FROM {warehouse.name(ORDER_LINES)}"
    warehouse.publish_view(
        DATED_ORDER_LINES, "Order lines with their order date", query
    )


def publish_loyalty_metrics(warehouse: Warehouse) -> None:
    """Publish total sales and visited locations for each member with orders, in both zones."""
    comment = "Total sales and visited selling spots of each loyalty member"
    warehouse.publish_view(LOYALTY_METRICS, comment, _LOYALTY_METRICS_QUERY)
    passthrough_query = f"SELECT * FROM {warehouse.name(LOYALTY_METRICS)}"
    warehouse.publish_view(ANALYTICS_LOYALTY_METRICS, comment, passthrough_query)


def create_order_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse over `data_dir` with the order-line view."""
    warehouse = Warehouse.scratch(spark).link(data_dir, *ORDER_SOURCES)
    publish_order_lines(warehouse)
    return warehouse


def harmonized_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines joined to header, truck, menu item, franchisee, location and member."""
    return create_order_warehouse(spark, data_dir).read(ORDER_LINES)


def analytics_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics order-line view, with the order date as its first column."""
    warehouse = create_order_warehouse(spark, data_dir)
    publish_dated_order_lines(warehouse)
    return warehouse.read(DATED_ORDER_LINES)


def create_loyalty_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse over `data_dir` with both loyalty views."""
    warehouse = Warehouse.scratch(spark).link(
        data_dir, "order_header", "customer_loyalty"
    )
    publish_loyalty_metrics(warehouse)
    return warehouse


def loyalty_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and visited locations for each loyalty member."""
    return create_loyalty_warehouse(spark, data_dir).read(LOYALTY_METRICS)


def analytics_loyalty_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loyalty metrics from the analytics zone."""
    return create_loyalty_warehouse(spark, data_dir).read(ANALYTICS_LOYALTY_METRICS)
