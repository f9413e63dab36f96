"""Rule matching tests and a pure Python reference implementation, using random synthetic rules and text."""

import random
import re

import pytest
from sector_uptake.operators.matching import match_rules
from sector_uptake.session import materialize, session_settings
from sector_uptake.sources import schemas
from sector_uptake.sources.frames import create_local_df
from sector_uptake.sources.rules import MATCH_TYPES, PULL, TESTABLE_FIELDS, Rule
from tests.support import rows

# Case-folding edge cases and pattern metacharacters.
ALPHABET = 'kKiI\N{KELVIN SIGN}İéÉσΣ .%_\\"\n'


def generate_random_study(spark, rule_count):
    rng = random.Random(rule_count)

    def make_text(max_length):
        return "".join(rng.choices(ALPHABET, k=rng.randint(0, max_length)))

    fields = TESTABLE_FIELDS[PULL]
    rules = [
        Rule(
            i,
            f"agent{i % 80}",
            PULL,
            rng.choice(fields),
            rng.choice(MATCH_TYPES),
            make_text(3),
            "s",
            True,
        )
        for i in range(rule_count)
    ]
    pulls = {
        str(i): {
            field: rng.choice([make_text(2), make_text(8), None]) for field in fields
        }
        for i in range(300)
    }
    pull_rows = [
        (event_id, "o/a", None, *text_by_field.values(), None)
        for event_id, text_by_field in pulls.items()
    ]
    return (
        rules,
        pulls,
        materialize(create_local_df(spark, pull_rows, schemas.PULLS.schema)),
    )


def matches(rule, text):
    if text is None:
        return False
    text = text.encode().lower()
    pattern = rule.pattern.encode().lower()
    return {
        "contains": pattern in text,
        "prefix": text.startswith(pattern),
        "equals": text == pattern,
    }[rule.match_type]


def test_codegen_stays_within_jit_limit_for_many_rules(spark, capsys):
    rules, _, pulls_df = generate_random_study(spark, 400)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        match_rules({PULL: pulls_df}, rules).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
