"""A small, seeded synthetic test dataset in which nearly every value is an edge case.

Values are sampled from short lists, so ties, duplicates and boundary timestamps are frequent.
"""

import math
import random
from datetime import timedelta

from tests.support import ALFA_TRAILER, SETTINGS, at

NAMES = [f"{owner}/r{number}" for owner in ("o", "O", "p-q") for number in range(8)] + [
    "o/r0 ",
    "no-slash",
    "a/b/c",
    "o/r1\n",
    "\N{ROCKET}/x",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}/x",
    "",
]
AGENT_NAMES = ["alfa", "alfa", "brio", "cato", "unlisted"]
CODES = [
    "54",
    "54",
    "51",
    "52",
    "31-33",
    "55",
    "11",
    "92",
    "81",
    "31",
    "311",
    "541511",
    "51.0",
    "31-32",
    "99",
    "Other",
]
CODES += [" 51", "52\t", "\N{NO-BREAK SPACE}54", "", None]
CONFIDENCES = [
    0.0,
    0.1,
    0.3,
    0.5,
    0.6,
    0.7,
    0.75,
    0.8,
    0.9,
    0.95,
    1.0,
    -0.2,
    1.5,
    math.nan,
    None,
]
INSTANTS = [
    at(text)
    for text in (
        "2024-12-31T23:59:59.999999",
        "2025-01-01T00:00:00",
        "2025-01-19T23:59:59",
        "2025-01-20T00:00:00",
        "2025-01-31T23:59:59",
        "2025-02-01T00:00:00",
        "2025-03-02T03:00:00",
        "2025-03-09T03:00:00",
        "2025-03-16T03:00:00",
        "2025-03-30T03:00:00.000001",
        "2025-09-30T23:00:00",
        "2025-10-01T01:00:00",
        "2026-02-28T23:59:59",
        "2026-03-01T00:00:00",
    )
]
EVENT_TIMES = [*INSTANTS, None, at("1969-12-31T23:59:59.5"), at("2037-06-01")]
DELAYS = [timedelta(hours=hours) for hours in (-1, 0, 2, 168, 169, 2000)]
MESSAGES = [
    f"Fix\n\n{ALFA_TRAILER}",
    f"Fix\r\n\r\n\t{ALFA_TRAILER.upper()} \r\n{ALFA_TRAILER}\r\nmade with [alfa] 100%_",
    f"Corrigé {'long ' * 3000}{ALFA_TRAILER.lower()}",
    ALFA_TRAILER.replace("k", "\N{KELVIN SIGN}"),
    ALFA_TRAILER.replace(" ", "  "),
    "Made with [Alfa] 100%_",
    "Made with A 100 percent",
    "IT'S \\AUTO.* again",
    "it's \\automatic",
    "x\rCo-authored-by: Not A Line\n co-authored-BY:\tÉva K <e@x.example>\r\n"
    "Co-authored-by: \nCo-authored-by: ÉVA k <e@x.example>",
    "",
    None,
]
TEXTS = [
    "Clinic booking",
    'Says "hi", twice\r\nand \\ more',
    " ",
    "\N{IDEOGRAPHIC SPACE}\t",
    "",
    None,
]
READMES = [
    *TEXTS,
    "a\N{NO-BREAK SPACE}b\N{LINE SEPARATOR}c\N{ZERO WIDTH SPACE}d",
    *(
        f"{padding}{' '.join(['w'] * count)}{padding}"
        for count in (511, 512, 513, 514)
        for padding in ("", "\n ")
    ),
]
TOPIC_LISTS = [
    ["api", "ML"],
    ["ML", "api", "api", None],
    [" api ", "", "É"],
    ["\tapi"],
    [None],
    [""],
    [],
    None,
]
LEGACY_DATES = [
    "2025-01-31T23:30:00-02:00",
    "2025-03-01 00:15:00+00:30",
    "2025-02-28T23:45:00-00:30",
    " 2025-03-09T02:30:00.5 ",
    "2025-11-02T01:30:00.123456Z",
    "2025-01-01",
    "2024-02-29",
    "2025-02-29",
    "2025-01-01T24:00:00",
    "2025-01-01T10:00",
    "2025-01-01T10:00:00.1234567",
    "2025-01-01Z",
    "2025-1-1",
    "2025-01-01\n",
    "\t",
    "now",
    "  ",
    "",
    None,
]


def generate_tables(seed=0):
    """Generate all twelve tables as rows for ``write_tables``."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_nwo():
        return "o/r0" if rng.random() < 1 / 3 else choice(NAMES)

    def make_nullable_nwo():
        return None if rng.random() < 0.06 else make_nwo()

    def make_event(*texts):
        ts = choice(EVENT_TIMES)
        collected_at = (ts if ts in INSTANTS else choice(INSTANTS)) + choice(DELAYS)
        nwo = make_nwo()
        event_id = (
            f"shared{rng.randrange(12)}"
            if rng.random() < 0.08
            else f"{nwo}#{rng.randrange(25)}"
        )
        return (
            event_id,
            nwo,
            ts,
            choice(["ann", "bo", "cy", "Brio[bot]", "brio[bot] ", "", None]),
            *texts,
            collected_at,
        )

    def make_repo():
        stars = choice([-1, 0, 1, 9, 10, 100, None])
        is_public = choice([True, True, True, False, None])
        metadata = (
            choice(TEXTS),
            choice(TOPIC_LISTS),
            choice(["Go", "", None]),
            choice([*INSTANTS, None]),
        )
        return (
            choice(NAMES[:-3]),
            *metadata,
            stars,
            choice(READMES),
            is_public,
            choice(INSTANTS),
        )

    def make_pull_request():
        title = choice(["[CATO] x", " [cato] x", None])
        branch = choice(["Brio/x", "fix/brio/", None])
        return make_event(
            title,
            choice(["Écrit PAR brio", "écrit par Brio", ALFA_TRAILER, None]),
            branch,
        )

    def make_logits():
        offset = choice([0, 800, -800])
        valid_logits = [offset + choice([0.0, 0.1, 1.0, 3.0]) for _ in range(20)]
        invalid_cases = [None, [], valid_logits[:19], [*valid_logits, 0.0]] + [
            [bad_value, *valid_logits[1:]]
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ]
        return choice(invalid_cases) if rng.random() < 0.3 else valid_logits

    def with_exact_duplicates(rows, key):
        unique_rows = list({key(row): row for row in rows}.values())
        return unique_rows + rng.sample(unique_rows, len(unique_rows) // 5)

    commits = with_exact_duplicates(
        [make_event(choice(MESSAGES)) for _ in range(400)],
        lambda row: (row[0], row[1], row[-1]),
    )
    pulls = with_exact_duplicates(
        [make_pull_request() for _ in range(150)], lambda row: (row[0], row[1], row[-1])
    )
    audited = [("alfa", "commit", nwo, event_id) for event_id, nwo, *_ in commits[:40]]
    audited += [("brio", "pull", nwo, event_id) for event_id, nwo, *_ in pulls[:20]]
    return {
        **SETTINGS,
        "repos": with_exact_duplicates(
            [make_repo() for _ in range(70)], lambda row: (row[0], row[-1])
        ),
        "repo_commits": commits,
        "pull_requests": pulls,
        "first_use": [
            (make_nullable_nwo(), choice(AGENT_NAMES), choice([*INSTANTS, None]))
            for _ in range(130)
        ],
        "legacy_first_use": [
            (make_nullable_nwo(), choice(AGENT_NAMES), text)
            for text in LEGACY_DATES * 5
        ],
        "predictions": [
            (
                make_nullable_nwo(),
                choice(AGENT_NAMES),
                choice(CODES),
                choice(CONFIDENCES),
                choice(TEXTS),
                choice(TOPIC_LISTS),
            )
            for _ in range(220)
        ],
        "sector_scores": [(nwo, make_logits()) for nwo in NAMES],
        "sector_labels": [
            (
                nwo,
                choice(["54", "51", "52", None]),
                choice(["train", "validation", "test"]),
            )
            for nwo in NAMES
        ],
        "detection_audits": [
            (audit_id, *choice(audited), choice([True, False, None]))
            for audit_id in range(90)
        ],
    }
