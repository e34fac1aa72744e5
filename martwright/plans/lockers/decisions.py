"""Rule tables that map a district's quadrant and trend to a recommendation. The first matching rule applies."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, format_string, isnotnull, when

from martwright.functions.numbers import round_for_comparison, percent_change
from martwright.functions.rules import UNKNOWN, first_matching_rule, holds

BORDERLINE_PCT = 10


class DecisionRule(NamedTuple):
    """Assigns ``action`` to districts in a diagnostic ``group`` that meet ``condition``; lower ``rank`` is more urgent."""

    group: str
    condition: str
    action: str
    rank: int


_LONG_TERM_POSITIVE = "long_term_signal = 'positive'"
_LONG_TERM_NEGATIVE = "long_term_signal = 'negative'"
_RECENT_POSITIVE = "recent_signal = 'positive'"
_RECENT_NEGATIVE = "recent_signal = 'negative'"
_SMALL_PANEL = "trend_confidence = 'limited'"
_OTHERWISE = "true"

FIRST_PASS_RULES = [
    DecisionRule(
        "EXPANSION_CANDIDATE",
        f"NOT {_SMALL_PANEL} AND ({_LONG_TERM_POSITIVE} OR {_RECENT_POSITIVE})",
        "EXPAND_ACTIVELY",
        1,
    ),
    DecisionRule(
        "EXPANSION_CANDIDATE",
        f"{_LONG_TERM_NEGATIVE} AND {_RECENT_NEGATIVE}",
        "CHECK_DECLINE",
        3,
    ),
    DecisionRule("EXPANSION_CANDIDATE", _OTHERWISE, "EXPAND_CONDITIONALLY", 2),
    DecisionRule("HIGH_UTILIZATION", _LONG_TERM_NEGATIVE, "MAINTAIN_AND_RECOVER", 4),
    DecisionRule("HIGH_UTILIZATION", _OTHERWISE, "MAINTAIN_OPTIMIZE", 5),
    DecisionRule("LOCATION_REVIEW", _LONG_TERM_NEGATIVE, "REVIEW_OPERATION", 6),
    DecisionRule("LOCATION_REVIEW", _OTHERWISE, "CHECK_FIT", 7),
    DecisionRule("LOW_UTILIZATION", _LONG_TERM_NEGATIVE, "REVIEW_STRUCTURE", 9),
    DecisionRule(
        "LOW_UTILIZATION", f"{_LONG_TERM_POSITIVE} OR {_RECENT_POSITIVE}", "ACTIVATE", 8
    ),
    DecisionRule("LOW_UTILIZATION", _OTHERWISE, "REVIEW_LOW_USE", 10),
    DecisionRule("DATA_CHECK", _OTHERWISE, "DATA_REVIEW", 11),
]

# Stricter than the first pass: expansion priority requires recent usage growth and no long-term decline.
FINAL_RULES = [
    DecisionRule("EXPANSION_CANDIDATE", _SMALL_PANEL, "EXPANSION_AFTER_DATA_CHECK", 2),
    DecisionRule(
        "EXPANSION_CANDIDATE",
        f"{_LONG_TERM_NEGATIVE} AND {_RECENT_NEGATIVE}",
        "DEMAND_DECLINE_CHECK",
        2,
    ),
    DecisionRule(
        "EXPANSION_CANDIDATE",
        f"NOT {_LONG_TERM_NEGATIVE} AND {_RECENT_POSITIVE}",
        "EXPANSION_PRIORITY",
        1,
    ),
    DecisionRule("EXPANSION_CANDIDATE", _OTHERWISE, "EXPANSION_CONDITIONAL", 2),
    DecisionRule("HIGH_UTILIZATION", _LONG_TERM_NEGATIVE, "MAINTAIN_AND_RECOVER", 3),
    DecisionRule("HIGH_UTILIZATION", _OTHERWISE, "MAINTAIN_OPTIMIZE", 3),
    DecisionRule(
        "LOCATION_REVIEW", _LONG_TERM_NEGATIVE, "LOCATION_OPERATION_REVIEW", 3
    ),
    DecisionRule("LOCATION_REVIEW", _OTHERWISE, "LOCATION_FIT_CHECK", 3),
    DecisionRule(
        "LOW_UTILIZATION",
        f"{_LONG_TERM_POSITIVE} AND {_RECENT_NEGATIVE}",
        "ACTIVATE_AND_MONITOR",
        3,
    ),
    DecisionRule(
        "LOW_UTILIZATION",
        f"{_LONG_TERM_NEGATIVE} AND {_RECENT_POSITIVE}",
        "RECOVERY_POTENTIAL_CHECK",
        3,
    ),
    DecisionRule("LOW_UTILIZATION", _LONG_TERM_NEGATIVE, "LOW_UTILIZATION_REVIEW", 3),
    DecisionRule("LOW_UTILIZATION", _LONG_TERM_POSITIVE, "ACTIVATION_PRIORITY", 3),
    DecisionRule("LOW_UTILIZATION", _OTHERWISE, "LOW_UTILIZATION_IMPROVEMENT", 3),
    DecisionRule("DATA_CHECK", _OTHERWISE, "DATA_REVIEW", 4),
]

EVIDENCE_RULES = [
    (f"data_confidence = 'low' OR {_SMALL_PANEL}", "limited"),
    (
        "data_confidence = 'high' AND trend_confidence = 'high' AND status_conflict_count = 0",
        "high",
    ),
    (_OTHERWISE, "medium"),
]

CAUTION_RULES = [
    ("data_confidence = 'low'", "LOW_COVERAGE"),
    (_SMALL_PANEL, "SMALL_PANEL"),
    ("has_signal_conflict", "OPPOSITE_SIGNALS"),
    ("status_conflict_count > 0", "STATUS_CONFLICT"),
    ("is_pressure_borderline AND is_utilization_borderline", "BOTH_BORDERLINE"),
    ("is_pressure_borderline", "PRESSURE_BORDERLINE"),
    ("is_utilization_borderline", "UTILIZATION_BORDERLINE"),
    (_OTHERWISE, "NONE"),
]

WEAK_EVIDENCE_CONDITION = "(evidence_strength = 'limited' OR has_signal_conflict)"


def decide(
    diagnosis: DataFrame, trends: DataFrame, borderline_pct: float = BORDERLINE_PCT
) -> DataFrame:
    """Return one wide row per district with its first-pass recommendation, final action, evidence and cautions.

    Districts without a balanced panel default to stable signals and a null trend confidence.
    """
    signal_columns = ["long_term_signal", "recent_signal"]
    trend_signals = trends.select(
        "district",
        "long_term_change_pct",
        "recent_change_pct",
        *signal_columns,
        "trend_confidence",
    )
    axes = ("pressure", "utilization")
    distances = {
        f"{axis}_distance_pct": round_for_comparison(
            percent_change(f"{axis}_median", axis)
        )
        for axis in axes
    }
    borderline_flags = {
        f"is_{axis}_borderline": holds(f"abs({axis}_distance_pct) <= {borderline_pct}")
        for axis in axes
    }
    requires_extra_review = expr(
        f"diagnostic_group_code = 'EXPANSION_CANDIDATE' AND {WEAK_EVIDENCE_CONDITION}"
    )
    return (
        diagnosis.join(trend_signals, "district", "left")
        .fillna("stable", signal_columns)
        .withColumns(
            {
                **_apply_rules(FIRST_PASS_RULES, "recommended_action", "display_order"),
                **_apply_rules(FINAL_RULES, "final_action_code", "action_tier"),
                **distances,
                "evidence_strength": first_matching_rule(EVIDENCE_RULES),
                "has_signal_conflict": expr(
                    f"{_LONG_TERM_POSITIVE} AND {_RECENT_NEGATIVE} OR {_LONG_TERM_NEGATIVE} AND {_RECENT_POSITIVE}"
                ),
                "decision_rationale": _format_rationale(),
            }
        )
        .withColumns(
            {
                **borderline_flags,
                "expansion_requires_extra_review": requires_extra_review,
            }
        )
        .withColumn("primary_caution", first_matching_rule(CAUTION_RULES))
        .withColumn("requires_manual_review", expr("primary_caution != 'NONE'"))
    )


def _apply_rules(
    rules: list[DecisionRule], action: str, rank: str
) -> dict[str, Column]:
    conditions = [
        f"diagnostic_group_code = '{rule.group}' AND ({rule.condition})"
        for rule in rules
    ]
    return {
        action: first_matching_rule(
            zip(conditions, (rule.action for rule in rules), strict=True)
        ),
        rank: first_matching_rule(
            zip(conditions, (rule.rank for rule in rules), strict=True)
        ),
    }


def _format_rationale() -> Column:
    def format_or_unknown(column: str, fmt: str) -> Column:
        return when(isnotnull(column), format_string(fmt, column)).otherwise(UNKNOWN)

    return format_string(
        "Classed as %s; usage change was %s over the long term and %s recently, with usage coverage of %s.",
        "diagnostic_group_code",
        format_or_unknown("long_term_change_pct", "%+.1f%%"),
        format_or_unknown("recent_change_pct", "%+.1f%%"),
        format_or_unknown("usage_coverage_pct", "%.1f%%"),
    )
