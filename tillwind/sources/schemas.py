"""Source table schemas. Columns are in load order and all nullable; keys are not enforced."""

from tillwind.sources.tables import TableSpec, by_id_block

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
SECOND_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIME_PATTERN = SECOND_PATTERN + "(?:[.][0-9]{1,9})?"

# Despite the name, the grain is one row per city served.
COUNTRY = TableSpec(
    "country",
    """country_id bigint, country string, iso_currency string, iso_country string,
    city_id bigint, city string, city_population string""",
    zone="raw_pos",
    lengths={"iso_currency": 3, "iso_country": 2},
)

FRANCHISE = TableSpec(
    "franchise",
    """franchise_id bigint, first_name string, last_name string, city string, country string,
    e_mail string, phone_number string""",
    zone="raw_pos",
)

LOCATION = TableSpec(
    "location",
    """location_id bigint, placekey string, location string, city string, region string,
    iso_country_code string, country string""",
    zone="raw_pos",
)

MENU = TableSpec(
    "menu",
    """menu_id bigint, menu_type_id bigint, menu_type string, truck_brand_name string,
    menu_item_id bigint, menu_item_name string, item_category string, item_subcategory string,
    cost_of_goods_usd decimal(38,4), sale_price_usd decimal(38,4),
    menu_item_health_metrics_obj variant""",
    zone="raw_pos",
)

MENU_JSON = "menu_item_health_metrics_obj"

TRUCK = TableSpec(
    "truck",
    """truck_id bigint, menu_type_id bigint, primary_city string, region string,
    iso_region string, country string, iso_country_code string, franchise_flag bigint,
    year bigint, make string, model string, ev_flag bigint, franchise_id bigint,
    truck_opening_date date""",
    zone="raw_pos",
)

# Shift times stay strings: they may have nanosecond precision, and Spark supports only microseconds.
ORDER_HEADER = TableSpec(
    "order_header",
    """order_id bigint, truck_id bigint, location_id double, customer_id bigint,
    discount_id string, shift_id bigint, shift_start_time string, shift_end_time string,
    order_channel string, order_ts timestamp_ntz, served_ts string, order_currency string,
    order_amount decimal(38,4), order_tax_amount string, order_discount_amount string,
    order_total decimal(38,4)""",
    zone="raw_pos",
    partition_by=by_id_block("order_id"),
    checks={
        "shift_start_time": rf"shift_start_time RLIKE r'\A{TIME_PATTERN}\z'",
        "shift_end_time": rf"shift_end_time RLIKE r'\A{TIME_PATTERN}\z'",
    },
    lengths={"order_currency": 3},
)

ORDER_DETAIL = TableSpec(
    "order_detail",
    """order_detail_id bigint, order_id bigint, menu_item_id bigint, discount_id string,
    line_number bigint, quantity bigint, unit_price decimal(38,4), price decimal(38,4),
    order_item_discount_amount string""",
    zone="raw_pos",
    partition_by=by_id_block("order_detail_id"),
    checks={"quantity": "quantity BETWEEN -99999 AND 99999"},
)

CUSTOMER_LOYALTY = TableSpec(
    "customer_loyalty",
    """customer_id bigint, first_name string, last_name string, city string, country string,
    postal_code string, preferred_language string, gender string, favourite_brand string,
    marital_status string, children_count string, sign_up_date date, birthday_date date,
    e_mail string, phone_number string""",
    zone="raw_customer",
    partition_by=by_id_block("customer_id"),
)

RAW_TABLES = (
    COUNTRY,
    FRANCHISE,
    LOCATION,
    MENU,
    TRUCK,
    ORDER_HEADER,
    ORDER_DETAIL,
    CUSTOMER_LOYALTY,
)

HISTORY_DAY = TableSpec(
    "history_day",
    """postal_code string, country string, city_name string, date_valid_std date,
    avg_temperature_air_2m_f decimal(5,1), tot_precipitation_in decimal(5,2),
    max_wind_speed_100m_mph decimal(5,1)""",
    zone="weather",
)

# Vendor weather records with their arrival timestamps, on the same clock as the order changes.
WEATHER_ARRIVALS = TableSpec(
    "weather_arrivals", f"arrival_id bigint, arrived_at timestamp, {HISTORY_DAY.ddl}"
)

# `rate_id` is assigned in publication order.
EXCHANGE_RATES = TableSpec(
    "exchange_rates",
    "rate_id bigint, currency string, rate_date date, usd_per_unit decimal(12,6)",
)

POSTAL_CODES = TableSpec(
    "postal_codes",
    "postal_code string, country string, city_name string",
    zone="weather",
)

# One CDC record for either order table, with the other table's columns set to null. An update is a
# DELETE of the old row plus an INSERT of the new row, both flagged with `is_update`.
ORDER_CHANGES = TableSpec(
    "order_changes",
    f"""change_id bigint, load_id bigint, ingested_at timestamp, source_table string,
    change_action string, is_update boolean, {ORDER_HEADER.ddl},
    order_detail_id bigint, menu_item_id bigint, line_number bigint, quantity bigint,
    unit_price decimal(38,4), price decimal(38,4), order_item_discount_amount string""",
)

# A delivery of CSV files stored as a single table, with one row per CSV record.
STAGE_RECORDS = TableSpec(
    "stage_records",
    "file_path string, record_no bigint, staged_at timestamp, record_text string",
)
