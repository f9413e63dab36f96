import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from sector_uptake.functions import dates, formats, scores, text
from sector_uptake.session import session_settings
from sector_uptake.sources.frames import create_local_df
from tests.support import at, records


@pytest.fixture
def apply(spark):
    def apply_column_fn(column_fn, values, data_type="string"):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [
            record["result"]
            for record in records(df.select(column_fn(F.col("value")).alias("result")))
        ]

    return apply_column_fn


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_dates_are_parsed_and_bucketed_in_utc(spark, apply, zone):
    utc_by_input = {
        "2025-01-31T23:30:00-02:00": "2025-02-01T01:30:00",
        "2025-03-01 00:15:00+00:30": "2025-02-28T23:45:00",
        "2025-02-28T23:45:00-00:30": "2025-03-01T00:15:00",
        "  2025-03-09T02:30:00.5 ": "2025-03-09T02:30:00.500",
        "2024-02-29": "2024-02-29T00:00:00",
        "1969-12-31T23:59:59.999999Z": "1969-12-31T23:59:59.999999",
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply(dates.parse_instant, utc_by_input) == [
            at(timestamp) for timestamp in utc_by_input.values()
        ]
        months = apply(
            lambda value: dates.format_month(
                dates.utc_month(dates.parse_instant(value))
            ),
            utc_by_input,
        )
    assert months == [timestamp[:7] for timestamp in utc_by_input.values()]


def test_invalid_iso_dates_parse_to_null(apply):
    invalid_dates = [
        "2025",
        "2025-1-1",
        "2025-02-29",
        "0000-01-01",
        "2025-01-01T10:00",
        "2025-01-01T23:59:60",
    ]
    invalid_dates += [
        "2025-01-01Z",
        "2025-01-01T10:00:00+0100",
        "2025-01-01T10:00:00+01:60",
        "\t2025-01-01",
        "now",
        "",
        None,
    ]
    assert apply(dates.parse_instant, invalid_dates) == [None] * len(invalid_dates)


def test_month_period_ends_at_start_of_next_month():
    assert [dates.month_period(month) for month in ("2025-02", "2025-12")] == [
        dates.Period(date(2025, 2, 1), date(2025, 3, 1)),
        dates.Period(date(2025, 12, 1), date(2026, 1, 1)),
    ]


def test_period_requires_end_after_start():
    with pytest.raises(ValueError, match="must end after"):
        dates.Period(date(2025, 1, 1), date(2025, 1, 1))


def test_only_ascii_letters_are_lowercased(apply):
    values = ["Co-Authored", "ÉA\N{KELVIN SIGN}İ", ""]
    expected = ["co-authored", "Éa\N{KELVIN SIGN}İ", ""]
    assert apply(text.ascii_lower, [*values, None]) == [*expected, None]
    assert [text.ascii_lower_str(value) for value in values] == expected


def test_percent_text_matches_python_formatting(apply):
    values = [
        count / total * 100 for total in (16, 400, 2000) for count in range(total + 1)
    ]
    assert apply(formats.percent_text, values, "double") == [
        f"{value:.1f}%" for value in values
    ]


def test_compact_count_rounds_exact_ties_up(apply):
    def format_count(count):
        divisor, suffix = (10**6, "M") if count >= 10**6 else (1000, "K")
        rounded = Decimal(count / divisor).quantize(Decimal("0.1"), ROUND_HALF_UP)
        return f"{rounded}{suffix}" if count >= 1000 else str(count)

    counts = [
        0,
        999,
        *range(1000, 12_000, 25),
        999_950,
        999_999,
        10**6,
        1_250_000,
        1_150_000,
        2_345_250_000,
    ]
    assert apply(formats.compact_count, counts, "bigint") == [
        format_count(count) for count in counts
    ]
    assert (format_count(1150), format_count(1250)) == ("1.1K", "1.3K")


def test_only_complete_finite_logits_are_valid(apply):
    logits = [[1.0, 2.0], [1.0], [], None] + [
        [1.0, invalid] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    assert (
        apply(lambda value: scores.is_valid_logits(value, 2), logits, "array<double>")
        == [True] + [False] * 7
    )


def test_softmax_is_shift_invariant(apply):
    logits = [[shift, shift + math.log(3)] for shift in (0.0, 800.0, -800.0)]
    probs = apply(
        lambda value: scores.normalize_weights(scores.softmax_weights(value)),
        logits,
        "array<double>",
    )
    assert probs == [pytest.approx([0.25, 0.75])] * 3
