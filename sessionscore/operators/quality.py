"""Data quality checks for input problems that scoring silently ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.parsing import parse_event_time, parse_price
from sessionscore.operators.events import (
    drop_null_products,
    is_type,
    parse_lines,
    typed_events,
)
from sessionscore.operators.features import cart_value
from sessionscore.operators.skew import lookup_join


def _vocabulary_membership(vectors: DataFrame, flag_col: str) -> DataFrame:
    return vectors.select(
        F.col("word").alias("product_id"), F.lit(True).alias(flag_col)
    )


def check_lines(
    lines: DataFrame, vectors: DataFrame, column: str = "payload"
) -> DataFrame:
    """Parse non-blank JSON lines and list failed checks in ``faults`` (empty for valid events)."""
    events = lookup_join(
        parse_lines(lines, column),
        _vocabulary_membership(vectors, "known"),
        ["product_id"],
        "left",
    )
    price = parse_price("price")
    checks = {
        "bad_time": F.isnull(parse_event_time("event_time")),
        "no_type": F.isnull("event_type"),
        "no_product": F.isnull("product_id"),
        "unknown_product": F.isnotnull("product_id") & F.isnull("known"),
        "bad_price": F.isnull(price) | F.isnan(price),
        "no_session": F.isnull("user_session"),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    faults = F.when(F.col("broken"), F.lit(["broken_json"])).otherwise(failed_checks)
    return events.withColumn("faults", faults).drop("known", "broken")


def unknown_products(
    raw_events: DataFrame, vectors: DataFrame, candidate_vectors: DataFrame
) -> DataFrame:
    """Summarise dropped events per product without a vector, flagging candidate coverage."""
    known_products = _vocabulary_membership(vectors, "known")
    unmatched_events = lookup_join(
        drop_null_products(raw_events), known_products, ["product_id"], "left_anti"
    )
    product_stats = (
        typed_events(unmatched_events)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_session").alias("sessions"),
            F.count_if(is_type("cart")).alias("carts"),
            cart_value().alias("lost_cart_value"),
        )
    )
    coverage = product_stats.join(
        _vocabulary_membership(candidate_vectors, "in_candidate"), "product_id", "left"
    )
    return coverage.withColumn("in_candidate", F.isnotnull("in_candidate"))
