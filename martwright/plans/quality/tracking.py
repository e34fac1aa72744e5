"""Validation of the event log against its tracking plan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    nvl,
    struct,
    to_date,
)

from martwright.functions.json import parse_object
from martwright.operators.activity import deduplicate_events


@dataclass(frozen=True)
class TrackingPlan:
    """Required event attributes: ``always`` for all events, plus ``columns`` and ``props`` fields per event type."""

    always: Sequence[str]
    columns: Mapping[str, Sequence[str]]
    props: Mapping[str, Sequence[str]]


APP_TRACKING_PLAN = TrackingPlan(
    always=["user_id", "event_at"],
    columns={"play": ["song_id"], "favorite": ["song_id"]},
    props={
        "play": ["origin"],
        "impression": ["area", "index", "discount_pct"],
        "click": ["area", "index", "discount_pct"],
        "scroll": ["scroll_depth"],
        "landing": ["cost"],
        "purchase": ["amount"],
        "search": ["query"],
    },
)


def audit_tracking(
    events: DataFrame, plan: TrackingPlan = APP_TRACKING_PLAN
) -> DataFrame:
    """Count missing and unreadable values per received date, event type and required attribute.

    A column is missing if it is null. A field is unreadable if ``props`` is neither null nor a single JSON object;
    otherwise it is missing if it is absent, null or empty. Duplicate events are counted once.
    """
    required_columns = {
        name: lit(True) for name in plan.always
    } | _build_required_conditions(plan.columns, plan.always)
    required_fields = _build_required_conditions(plan.props)
    parsed = parse_object(
        "props", ", ".join(f"`{name}`: string" for name in required_fields or ["none"])
    )
    is_unreadable = col("props").isNotNull() & col("parsed").isNull()
    missing_conditions = [
        *map(isnull, required_columns),
        *(
            ~is_unreadable & (nvl(col("parsed")[name], lit("")) == "")
            for name in required_fields
        ),
    ]
    missing_flags = [
        condition.alias(f"lacks_{index}")
        for index, condition in enumerate(missing_conditions)
    ]

    # Reduce events to flags before deduplicating, so that large props payloads are never shuffled.
    group_columns = [to_date("received_at").alias("received_date"), "event_type"]
    flagged = deduplicate_events(
        events.withColumn("parsed", parsed),
        *group_columns,
        is_unreadable.alias("unreadable"),
        *missing_flags,
    )
    attribute_stats = (
        struct(
            lit(name).alias("attribute"),
            is_required.alias("is_needed"),
            count("*").alias("event_count"),
            count_if(f"lacks_{index}").alias("missing_count"),
            count_if(col("unreadable") & lit(index >= len(required_columns))).alias(
                "unreadable_count"
            ),
        )
        for index, (name, is_required) in enumerate(
            [*required_columns.items(), *required_fields.items()]
        )
    )
    return (
        flagged.groupBy("received_date", "event_type")
        .agg(array(*attribute_stats).alias("attributes"))
        .select("received_date", "event_type", inline("attributes"))
        .where("is_needed")
        .drop("is_needed")
        .withColumn(
            "present_share",
            expr("(event_count - missing_count - unreadable_count) / event_count"),
        )
    )


def _build_required_conditions(
    required_by_type: Mapping[str, Sequence[str]], exclude: Sequence[str] = ()
) -> dict[str, Column]:
    names = dict.fromkeys(
        name
        for attributes in required_by_type.values()
        for name in attributes
        if name not in exclude
    )
    return {
        name: col("event_type").isin(
            [
                event_type
                for event_type in required_by_type
                if name in required_by_type[event_type]
            ]
        )
        for name in names
    }
