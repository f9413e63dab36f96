"""Match events against the detection rules.

The rules are embedded in the query plan as one array literal and evaluated per row during the scan.
Text is read and lowercased once and never shuffled: only the keys of matching rows go downstream. With
one expression per rule, the generated code would exceed the JIT compiler's size limit at about twenty rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.literals import literal_array
from sector_uptake.functions.text import ascii_lower_str, is_ascii, translate_to_lower
from sector_uptake.sources.frames import union_all
from sector_uptake.sources.rules import Rule

Events = Mapping[str, DataFrame]
# The highest-cardinality column comes first because Spark sorts quickly only when the first key determines the order.
EVENT_KEY = ("event_id", "nwo", "kind")
DETECTION_KEY = (*EVENT_KEY, "agent")
DETECTION_COLUMNS = ("agent", "kind", "nwo", "event_id")
_COMPARISONS = {"contains": F.contains, "prefix": F.startswith, "equals": F.equal_null}
_RULE_TYPE = (
    "struct<rule_id: bigint, agent: string, signal: string, sets_first_use: boolean, "
    "pattern: string, is_ascii: boolean, field_number: int, comparison_number: int>"
)
_RULE_COLUMNS = ("rule.rule_id", "rule.agent", "rule.signal", "rule.sets_first_use")


def match_rules(events: Events, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per event row and matching rule. Also supports streaming DataFrames.

    ``events`` maps each kind to its DataFrame. The result has ``kind``, ``nwo``, ``event_id``, ``ts`` and
    ``collected_at``, and the rule's ``rule_id``, ``agent``, ``signal`` and ``sets_first_use``.
    """
    return union_all(
        with_matches(df, kind, rules).select(
            F.lit(kind).alias("kind"),
            "nwo",
            "event_id",
            "ts",
            "collected_at",
            *_RULE_COLUMNS,
        )
        for kind, df in events.items()
    )


def with_matches(
    df: DataFrame, kind: str, rules: Sequence[Rule], keep_all: bool = False
) -> DataFrame:
    """Return each input row once per matching rule, with an added ``rule`` struct column.

    With ``keep_all``, every input row is also emitted once with a null rule.
    """
    rule_array = (
        F.array_append(_build_rule_array(kind, rules), None)
        if keep_all
        else _build_rule_array(kind, rules)
    )
    rule = F.col("rule")
    candidates = _with_lowercase_fields(df, kind, rules).withColumn(
        "rule", F.explode(rule_array)
    )
    return candidates.filter(
        rule.isNull() | _matches(rule, _fields(kind, rules))
    ).select(*df.columns, "rule")


def with_matched_agents(df: DataFrame, kind: str, rules: Sequence[Rule]) -> DataFrame:
    """Add ``agents``, a possibly empty array of the distinct agents whose rules match the row."""
    matched_rules = F.filter(
        _build_rule_array(kind, rules),
        lambda rule: _matches(rule, _fields(kind, rules)),
    )
    return _with_lowercase_fields(df, kind, rules).select(
        *df.columns, F.array_distinct(matched_rules["agent"]).alias("agents")
    )


def _fields(kind: str, rules: Sequence[Rule]) -> list[str]:
    return sorted({rule.field for rule in rules if rule.kind == kind})


def _with_lowercase_fields(
    df: DataFrame, kind: str, rules: Sequence[Rule]
) -> DataFrame:
    return df.withColumns(
        {f"_lower_{field}": F.lower(field) for field in _fields(kind, rules)}
    )


def _build_rule_array(kind: str, rules: Sequence[Rule]) -> Column:
    fields = _fields(kind, rules)
    entries = [
        {
            **asdict(rule),
            "pattern": ascii_lower_str(rule.pattern),
            "is_ascii": rule.pattern.isascii(),
            "field_number": fields.index(rule.field),
            "comparison_number": list(_COMPARISONS).index(rule.match_type),
        }
        for rule in rules
        if rule.kind == kind
    ]
    return literal_array(entries, _RULE_TYPE)


def _matches(rule: Column, fields: Sequence[str]) -> Column:
    """Return whether the row matches ``rule``, ignoring ASCII case.

    ``lower`` is fast but also lowercases non-ASCII letters, so non-ASCII text is rechecked with ASCII-only lowercasing.
    """
    if not fields:
        return F.lit(False)

    def matches_pattern(text: Column) -> Column:
        return _select_by_index(
            rule["comparison_number"],
            [compare(text, rule["pattern"]) for compare in _COMPARISONS.values()],
        )

    text = _select_by_index(rule["field_number"], [F.col(field) for field in fields])
    lowercase_text = _select_by_index(
        rule["field_number"], [F.col(f"_lower_{field}") for field in fields]
    )
    is_confirmed = F.when(is_ascii(text), rule["is_ascii"]).otherwise(
        matches_pattern(translate_to_lower(text))
    )
    return (~rule["is_ascii"] | matches_pattern(lowercase_text)) & is_confirmed


def _select_by_index(index: Column, choices: Sequence[Column]) -> Column:
    result = choices[-1]
    for i in reversed(range(len(choices) - 1)):
        result = F.when(index == i, choices[i]).otherwise(result)
    return result
