"""Parse raw events into typed events and enrich them with product vectors or energies."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.json_lines import is_blank, is_flat_object, parse_object
from sessionscore.functions.parsing import parse_event_time, parse_price, zero_fill
from sessionscore.operators.catalogue import (
    product_energies,
    with_array_vectors,
    with_energy,
)
from sessionscore.operators.skew import lookup_join, prune_dimension
from sessionscore.sources.schemas import EVENT_FIELDS


def is_type(*event_types: str) -> Column:
    """Return whether the event type exactly matches any given type, or null if it is null."""
    return F.col("event_type").isin(*event_types)


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimiser from inlining an expensive expression into downstream filters."""
    return F.explode(F.array(expr))


def parse_lines(lines: DataFrame, column: str) -> DataFrame:
    """Parse JSON lines into the five event fields and a ``broken`` flag, dropping blank lines."""
    flagged = lines.filter(~is_blank(column)).withColumn(
        "_plain", _prevent_inlining(is_flat_object(column))
    )
    event = _prevent_inlining(parse_object(column, "_plain", EVENT_FIELDS))
    return flagged.withColumn("_event", event).select(
        *lines.columns, "_event.*", F.isnull("_event").alias("broken")
    )


def project_events(df: DataFrame) -> DataFrame:
    """Select the five event fields."""
    return df.select(*EVENT_FIELDS)


def drop_null_products(events: DataFrame) -> DataFrame:
    return events.filter(F.isnotnull("product_id"))


def drop_null_sessions(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("user_session"))


def exclude_purchases(events: DataFrame) -> DataFrame:
    """Drop events whose type is null or ``purchase``, leaving those usable as predictors."""
    return events.filter(~is_type("purchase"))


def filter_by_dates(raw_events: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter raw events to the given UTC dates, or return all events if ``dates`` is empty.

    Valid timestamps start with the date, so a string prefix filter is used for predicate pushdown.
    """
    if not dates:
        return raw_events
    return raw_events.filter(
        reduce(or_, (F.col("event_time").startswith(f"{day} ") for day in dates))
    )


def _with_price(raw_events: DataFrame) -> DataFrame:
    return raw_events.withColumn("price_val", zero_fill(parse_price("price")))


def typed_events(raw_events: DataFrame) -> DataFrame:
    """Add the parsed ``event_ts`` (null if invalid) and ``price_val`` (0 if invalid).

    Already typed events, such as those in the silver layer, are returned unchanged. Any operator
    that accepts raw events therefore also accepts typed events.
    """
    if "event_ts" in raw_events.columns:
        return raw_events
    return _with_price(
        raw_events.withColumn("event_ts", parse_event_time("event_time"))
    )


def events_with_valid_time(events: DataFrame) -> DataFrame:
    """Return typed events with a valid timestamp."""
    if "event_ts" not in events.columns:
        event_ts = _prevent_inlining(parse_event_time("event_time"))
        events = _with_price(events.withColumn("event_ts", event_ts))
    return events.filter(F.isnotnull("event_ts"))


def complete_events(raw_events: DataFrame) -> DataFrame:
    """Return typed events with a non-null session, product and timestamp."""
    return events_with_valid_time(drop_null_sessions(drop_null_products(raw_events)))


def clean_history(raw_events: DataFrame) -> DataFrame:
    """Select the typed columns used for training, dropping events without a product."""
    typed = typed_events(drop_null_products(raw_events))
    return typed.select(
        "user_session", "event_ts", "event_type", "product_id", "price_val"
    )


def lookup_vectors(events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Prune the catalogue to the products in ``events`` to limit data movement in small batches."""
    return prune_dimension(vectors, events.select(F.col("product_id").alias("word")))


def lookup_energies(events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Prune the catalogue like `lookup_vectors`, returning energies instead of vectors."""
    return lookup_vectors(events, with_energy(vectors).select("word", "energy"))


def attach_vectors(
    events: DataFrame, vectors: DataFrame, by_product: bool = False
) -> DataFrame:
    """Add the product vector as ``prod_vec``, dropping events whose product has no vector.

    Set ``by_product`` when writing the result to storage. It sorts each partition by product
    before the join, so repeated vectors are adjacent and compress well.
    """
    lookup = (
        with_array_vectors(vectors)
        .select("word", "vector")
        .toDF("product_id", "prod_vec")
    )
    facts = events
    if by_product:
        # The optimiser eliminates a sort below a join unless there is a generator between them.
        product_id = _prevent_inlining(F.col("product_id"))
        facts = events.sortWithinPartitions("product_id").withColumn(
            "product_id", product_id
        )
    joined = lookup_join(facts, lookup, ["product_id"], counted_in=events)
    return joined.select(*events.columns, "prod_vec")


def attach_energy(
    events: DataFrame, vectors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``product_energy``. With ``how="left"``, unknown products are kept with a null energy."""
    return lookup_join(events, product_energies(vectors), ["product_id"], how)


def scorable_events(raw_events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return events with a valid timestamp and a known product, adding ``product_energy``."""
    return events_with_valid_time(attach_energy(raw_events, vectors))
