"""Parsing, imputation and enrichment of the order export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    lower,
    month,
    nvl2,
    regexp_replace,
    weekday,
    year,
    zeroifnull,
)

from martwright.functions.dates import SLASHED_DATE, parse_date
from martwright.functions.numbers import parse_decimal
from martwright.functions.text import split_part, sentence_case, strip
from martwright.operators.cleaning import compute_medians

PLACEHOLDER_EMAIL = "unknown@example.com"


def parse_orders(raw_orders: DataFrame) -> DataFrame:
    """Drop duplicate rows, normalize text, and parse numbers and dates. Unparseable values become null."""
    return raw_orders.distinct().withColumns(
        {
            "customer_name": sentence_case(strip("customer_name")),
            "city": lower(strip("city")),
            "channel": lower(strip("channel")),
            "age": expr("double(age)"),
            "amount": parse_decimal(regexp_replace("amount", r"(?U)[,$\s]+", "")),
            "signup_date": parse_date(strip("signup_date"), SLASHED_DATE),
            "order_date": parse_date(strip("order_date")),
        }
    )


def impute_and_enrich_orders(typed_orders: DataFrame) -> DataFrame:
    """Impute missing ages and amounts with their medians, and derive name, email and calendar columns."""
    medians = compute_medians(typed_orders, ["age", "amount"])
    imputed = typed_orders.withColumns(
        {column: coalesce(column, lit(median)) for column, median in medians.items()}
    )
    return imputed.select(
        "order_id",
        "customer_name",
        split_part("customer_name", " ", 0).alias("first_name"),
        split_part("customer_name", " ", 1).alias("last_name"),
        coalesce("email", lit(PLACEHOLDER_EMAIL)).alias("email"),
        nvl2("email", split_part("email", "@", 1), lit("N/A")).alias("email_domain"),
        zeroifnull(length(split_part("email", "@", 0))).alias("email_id_len"),
        "age",
        "city",
        "channel",
        "status",
        "coupon_code",
        expr("try_cast(amount AS BIGINT) AS amount"),
        "signup_date",
        "order_date",
        year("signup_date").alias("signup_year"),
        month("signup_date").alias("signup_month"),
        expr(
            "lpad(string(year(order_date) * 100 + month(order_date)), 6, '0') AS order_yearmonth"
        ),
        weekday("order_date").alias("order_dayofweek"),
    )
