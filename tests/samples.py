"""Input tables for the tests. All IDs, labels, amounts and responses are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pathcredit import schemas
from tests.helpers import create_arrow_table

SPECS = (
    *schemas.INPUT_TABLES,
    schemas.CREDIT,
    schemas.UPLOADS,
    schemas.CALL_LOG,
    schemas.SESSION_FEED,
    schemas.CONVERSION_FEED,
    schemas.COST_FEED,
    schemas.SCORE_FEED,
    schemas.ERASURE_REQUESTS,
)
BASE_TIMESTAMP = datetime(2024, 4, 1, tzinfo=UTC)

Tables = dict[str, list[tuple]]


def write_tables(directory: Path, tables: Tables) -> str:
    """Write each input table to ``directory`` as Parquet. Omitted tables are written empty."""
    for spec in SPECS:
        rows = tables.get(spec.name, [])
        pq.write_table(
            create_arrow_table(spec.schema, rows), directory / f"{spec.name}.parquet"
        )
    return str(directory)


def messages(*payloads: tuple, first_id: int = 1) -> list[tuple]:
    """Wrap payloads in feed messages with sequential IDs."""
    return [
        (message_id, BASE_TIMESTAMP, *payload)
        for message_id, payload in enumerate(payloads, first_id)
    ]


def build_shop_tables() -> Tables:
    """Build a sample shop dataset small enough to verify by hand."""
    return {
        "conversions": [
            ("c1", "u1", "2023-09-01", "12:00:00", 100.0),
            ("c2", "u1", "2023-09-02", "12:00:00", 50.0),
            ("c3", "u2", "2023-08-31", "08:00:00", 30.0),
            ("c4", "u3", "2023-09-02", "09:00:00", 20.0),
        ],
        "session_sources": [
            ("s1", "u1", "2023-08-31", "10:00:00", "Email", 1, 0, 0),
            ("s2", "u1", "2023-09-01", "11:00:00", "Search", 0, 1, 0),
            ("s3", "u1", "2023-09-01", "12:00:00", "Display", 0, 0, 1),
            ("s4", "u1", "2023-09-02", "08:00:00", "Search", 0, 1, 1),
            ("s5", "u2", "2023-09-01", "09:00:00", "Search", 0, 0, 0),
            ("s6", "u3", "2023-09-02", "07:00:00", "Email", 0, 0, 0),
            ("s7", "u3", "2023-09-02", "07:00:00", "Direct", 0, 1, 0),
            ("s8", "u4", "2023-09-02", "10:00:00", "Display", 0, 0, 1),
            ("s9", "u4", "2023-09-03", "10:00:00", "Direct", 0, 0, 0),
        ],
        "session_costs": [
            ("s1", None),
            ("s2", 4.0),
            ("s3", 1.5),
            ("s4", 7.0),
            ("s5", 5.0),
            ("s7", -1.0),
            ("s8", 2.0),
            ("s99", 9.0),
        ],
    }


SHOP_CREDIT = [
    ("c1", "s1", 0.4),
    ("c1", "s2", 0.6),
    ("c2", "s1", 0.2),
    ("c2", "s2", 0.3),
    ("c2", "s3", 0.15),
    ("c2", "s4", 0.35),
    ("c4", "s6", 0.25),
    ("c4", "s7", 0.75),
]
SHOP_REPORT = [
    ("Email", "2023-08-31", 0.0, 0.6, 50.0, 0.0, None),
    ("Display", "2023-09-01", 1.5, 0.15, 7.5, 10.0, 5.0),
    ("Search", "2023-09-01", 9.0, 0.9, 75.0, 10.0, 75 / 9),
    ("Direct", "2023-09-02", -1.0, 0.75, 15.0, -4 / 3, None),
    ("Display", "2023-09-02", 2.0, 0.0, 0.0, None, 0.0),
    ("Email", "2023-09-02", 0.0, 0.25, 5.0, 0.0, None),
    ("Search", "2023-09-02", 7.0, 0.35, 17.5, 20.0, 2.5),
    ("Direct", "2023-09-03", 0.0, 0.0, 0.0, None, None),
]

EDGE_CASE_LABELS = [
    "",
    " Mail ",
    "null",
    "*",
    'a "b", c',
    "x\\\r\ny",
    "#1",
    "é",
    "￮",
    "🌸",
]
_BAD_DATES = ["2024-02-30", "2024-1-05", "0000-00-00", "", "2024-01-05\n", "31.01.2024"]
_BAD_TIMES = [
    "9:00:00",
    "24:00:00",
    "10:00:60",
    "10:00",
    "10:00:00.",
    "10:00:00Z",
    "n/a",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> Tables:
    """Generate tables with ties, blanks, duplicates, malformed text and skew (1/3 on a hot key)."""
    generator = _RandomRowGenerator(seed)
    sessions = [generator.session(f"s{n}" if n else "") for n in range(330)]
    sessions += [
        (f"copy{n}", "shared", "2024-02-01", "10:00:00", "Ads", 0, n % 2, 0)
        for n in range(40)
    ]
    conversions = [generator.conversion(f"c{n}" if n else "") for n in range(75)]
    credit = {
        (generator.key("c", 80), generator.key("s", 340)): generator.amount() / 16
        for _ in range(400)
    }
    credit |= {
        (conversion[0], session[0]): generator.amount() / 16
        for conversion in conversions[:40]
        for session in sessions
        if session[1] == conversion[1] and generator.random() < 0.5
    }
    return {
        "session_sources": sessions,
        "conversions": conversions,
        "session_costs": [
            (f"s{n}", generator.or_null(generator.amount())) for n in range(20, 340)
        ],
        "attribution_customer_journey": [(*pair, ihc) for pair, ihc in credit.items()],
        "touchpoint_uploads": generator.uploads(),
        "scoring_responses": generator.repeated([generator.call(n) for n in range(90)]),
        "session_feed": generator.feed(
            lambda: generator.session(generator.key("s", 450), recent=True), 240
        ),
        "conversion_feed": generator.feed(
            lambda: generator.conversion(generator.key("c", 110), recent=True), 60
        ),
        "cost_feed": generator.feed(
            lambda: (generator.key("s", 450), generator.amount()), 240
        ),
        "score_feed": generator.feed(generator.score, 150),
        "erasure_requests": [
            (n, user_id, BASE_TIMESTAMP)
            for n, user_id in enumerate(["shared", "", None, "3", "3", "7 ", "12"])
        ],
    }


class _RandomRowGenerator(random.Random):
    def key(self, prefix: str, cardinality: int) -> str:
        if self.random() < 0.03:
            return ""
        return f"{prefix}{1 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def or_null(self, value, null_rate: float = 0.05):
        return None if self.random() < null_rate else value

    def amount(self) -> float:
        """Return a multiple of 0.25, so float sums are exact and a zero sum is 0 in any order."""
        return self.randint(-4, 72) / 4

    def user(self) -> str:
        return (
            "shared"
            if self.random() < 1 / 3
            else self.choice(["", *map(str, range(40))])
        )

    def moment(self, recent: bool = False) -> tuple[str, str]:
        day_offset = (
            self.randint(-5, 1)
            if recent and self.random() < 0.8
            else -3 * self.randint(1, 30)
        )
        date = f"{BASE_TIMESTAMP + timedelta(day_offset):%Y-%m-%d}"
        time = self.choice(
            ["00:00:00", "10:00:00", "10:00:00.25", "10:00:00.9", "10:00:01"]
        )
        return (
            self.choice(_BAD_DATES) if self.random() < 0.04 else date,
            self.choice(_BAD_TIMES) if self.random() < 0.04 else time,
        )

    def session(self, session_id: str, recent: bool = False) -> tuple:
        user_id = self.user()
        channel = self.choice(
            EDGE_CASE_LABELS if self.random() < 0.2 else ["Ads", "Mail", "Typed In"]
        )
        flags = self.choices(
            [-1, 0] if user_id in ("1", "2", "3") else [0, 0, 0, 1, 1, 2], k=3
        )
        return session_id, user_id, *self.moment(recent), channel, *flags

    def conversion(self, conv_id: str, recent: bool = False) -> tuple:
        return conv_id, self.user(), *self.moment(recent), self.amount()

    def score(self) -> tuple:
        ids = (
            self.or_null(self.key("c", 80), 0.5),
            self.key("c", 80),
            self.key("s", 340),
        )
        return *ids, self.amount() / 16

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        self.shuffle(rows)
        return rows

    def feed(self, payload_factory, count: int) -> list[tuple]:
        rows = [
            (
                n,
                BASE_TIMESTAMP + timedelta(seconds=n * 300.5),
                *(self.or_null(v, 0.02) for v in payload_factory()),
            )
            for n in range(count)
        ]
        return self.repeated(rows)

    def uploads(self) -> list[tuple]:
        rows = [
            (
                f"p{n}" if n else "",
                f"s{position}",
                " ".join(self.moment()),
                "Ads",
                1,
                0,
                position % 2,
                0,
            )
            for n in range(40)
            for position in range(self.randint(1, 4))
        ]
        return self.repeated(
            [tuple(self.or_null(v, 0.02) for v in row) for row in reversed(rows)]
        )

    def call(self, call_id: int) -> tuple:
        requested_ids = [self.key("c", 80) for _ in range(self.randint(0, 3))]
        scores = [
            {
                self.choice(["conv_id", "conversion_id"]): self.or_null(conv_id),
                "session_id": self.choice([self.key("s", 340), 7, None]),
                "ihc": self.choice([0.25, 1, "0.5", None] * 20 + ["soon"]),
            }
            for conv_id in [*requested_ids[1:], *requested_ids[1:], self.key("c", 80)]
        ]
        partial_failures = [
            {"conversion_id": c, "message": m}
            for c in requested_ids[:1]
            for m in (None, "no")
        ]
        valid_responses = [
            {"statusCode": 200, "value": [3, *scores, None, [scores[0]]]},
            {
                "statusCode": "400",
                "data": {},
                "value": scores,
                "partialFailureErrors": partial_failures,
            },
            {"statusCode": 404.5, "results": scores, "value": []},
            scores,
        ]
        invalid_responses = [
            {"statusCode": 400, "value": scores},
            {"results": [], "value": scores},
            "fine",
            5,
        ]
        bodies = [
            *map(json.dumps, valid_responses * 8 + invalid_responses),
            "",
            "404 not found",
            '{"value": [',
            None,
        ]
        return (
            call_id,
            call_id // 6,
            call_id % 2,
            BASE_TIMESTAMP + timedelta(minutes=50 * call_id),
            self.or_null(self.randint(1, 20)),
            requested_ids,
            self.choice([200] * 12 + [503, None]),
            self.choice([None] * 12 + ["timed out"]),
            self.choice(bodies),
        )
