"""Small randomized tables with far more edge cases than a real feed. All data is synthetic,
including the deliberately corrupted payloads and log lines and the device tokens.

Values have low cardinality, so ties, duplicate keys and exact window boundaries are common. Rows with the same
event ID may differ in every other column, and timestamps span a month boundary.
"""

from __future__ import annotations

import json
import math
from random import Random

from pitchwire.domain.avro_schemas import ENVELOPE
from pitchwire.domain.events import EVENT_TYPES, PLAYER_ROLES
from pitchwire.domain.routing import MARKET_SELECTIONS
from pitchwire.domain.signals import CATEGORY_BY_SIGNAL, SOURCE_RANK
from pitchwire.sources.topics import EVENT_TIMES
from tests.avro_codec import WIRE_FORMAT_HEADER, encode, generate_random_value
from tests.rows import at, fixture

MATCHES = ["hot", "hot", "hot", "m1", "m2", "m3", "no fixture"]
TEAMS = ["t1", "t2", "t3", "no team"]
PLAYERS = ["p1", "p2", "p3", "p4", "P1", "", "no player"]
NAMES = [
    "Ana O'Neil",
    "neil ana",
    "Åsa Öberg",
    "Asa Oberg",
    "علي حسن",
    "{team} 9",
    "--",
    "Jean-Luc  Roy ",
]
EVENT_IDS = [f"e{number:03}" for number in range(500)]
TOKENS = [f"token-{number}" for number in range(40)]
USERS = [f"u{number}" for number in range(30)]


class _RowGenerator(Random):
    def maybe(self, value: object, probability: float = 0.85) -> object:
        return value if self.random() < probability else None

    def some(self, pool: list) -> list | None:
        return self.maybe(self.choices([*pool, None], k=self.randrange(3)))

    def spoil(self, fields: dict, probability: float) -> dict:
        """Randomly drop fields or replace their values with the wrong type, at any nesting depth."""
        corrupted = {}
        for name, value in fields.items():
            if self.random() >= probability:
                corrupted[name] = (
                    self.spoil(value, probability) if isinstance(value, dict) else value
                )
            elif self.random() < 0.7:
                corrupted[name] = self.choice(
                    [None, "7", "true", "", 7, 7.0, 7.5, -1, True, [], [{"x": 1}], {}]
                )
        return corrupted

    def text_of(self, document: dict) -> str:
        """Serialize to JSON, occasionally producing truncated text, trailing data or a non-object value."""
        text = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.maybe(1, 0.1)
        )
        malformed = [
            text[: len(text) // 2],
            text + " x",
            text + text,
            text + ",1",
            "[" + text + "]",
            "null",
            "7",
            "",
        ]
        return text if self.random() < 0.93 else self.choice(malformed)

    def payload(self, spoil_chance: float = 0.06) -> dict:
        def generate_team() -> dict:
            return {
                "team_id": self.choice(TEAMS),
                "side": self.choice(["HOME", "AWAY"] * 8 + ["home"]),
            }

        def generate_score() -> dict:
            return {"home": self.randrange(3), "away": self.randrange(3)}

        players = {
            role: {"player_id": self.choice(PLAYERS), "name": self.choice(NAMES)}
            for role in PLAYER_ROLES
        }
        fields = players | {
            "team": generate_team(),
            "team_awarded": generate_team(),
            "match_minute": self.choice([0, 1, 2, 45, 90, 120]),
            "added_time": self.randrange(3),
            "score_after": generate_score(),
            "score_reverted_to": generate_score(),
            "current_score": generate_score(),
            "coordinates": {
                "x": self.choice([0, 9.99, 10, 88.5, 100, 101]),
                "y": self.choice([-1, 0, 50, 100]),
            },
            "expected_goals": self.choice([0, 0.05, 0.3, 0.76, 1, 4]),
            "goal_type": self.choice(["OPEN_PLAY", "PENALTY", "OWN_GOAL"]),
            "body_part": self.choice(["HEAD", "LEFT_FOOT"]),
            "reason": self.choice(["OTHER", "OTHER", "FOUL", "TACTICAL"]),
            "card_type": "STRAIGHT_RED",
            "review_type": "GOAL",
            "decision": self.choice(["CONFIRMED", "OVERTURNED"]),
            "on_field_review": self.random() < 0.5,
            "var_reviewed": self.random() < 0.5,
            "original_goal_event_id": self.choice(EVENT_IDS),
            "original_event_id": self.choice(EVENT_IDS[:3]),
        }
        return self.spoil(fields, spoil_chance)

    def event_type(self) -> str:
        frequent = ["GOAL_SCORED", "GOAL_DISALLOWED"] * 3 + [
            "VAR_REVIEW_STARTED",
            "VAR_DECISION",
            "KICK_OFF",
        ]
        return self.choice([*EVENT_TYPES, *frequent, "goal_scored"])

    def event(self) -> dict:
        occurred = self.randrange(120) * 60 + self.choice([0, 0, 0, 5, 59.999])
        received = occurred + self.choice([-0.0015, 0, 0, 0.3, 1, 5, 600, 900])
        return {
            "event_id": self.choice(EVENT_IDS),
            "event_type": self.event_type(),
            "event_version": self.choice([1, 2]),
            "match_id": self.choice(MATCHES),
            "competition": self.maybe({"id": self.choice(["c1", "c2", None])}),
            "occurred_at": at(occurred),
            "received_at": at(received),
            "published_at": self.maybe(
                at(received + self.choice([-1, 0, 0.001, 0.0255, 0.1, 1, 2, 3, 300]))
            ),
            "sequence_number": self.maybe(
                self.choice([self.randrange(-2, 90), self.randrange(9_000), 2**31 - 1])
            ),
            "source": self.maybe(
                {
                    "system": "OPTA",
                    "stadium_gateway_id": self.choice(["g1", 'g"2\n', None]),
                }
            ),
            "data": self.maybe(self.text_of(self.payload()), 0.97),
            "metadata": self.maybe(
                {
                    "idempotency_key": self.choice(
                        ["k1", "k1", "k2", "K2", "", None, f"k{self.randrange(99)}"]
                    ),
                    "correlation_id": self.choice(["i1", "i2", "", None]),
                    "causation_id": self.choice(
                        [*self.choices(EVENT_IDS, k=12), "", "missing"]
                    ),
                    "ttl_seconds": self.choice([None, 300, 1, 0, -5]),
                },
                0.95,
            ),
        }

    def touch(self, touch_id: int) -> dict:
        def sample(*valid_values: float) -> float | None:
            return self.choice([*valid_values * 4, None, math.nan, math.inf, -1, 101])

        flight = {
            "end_y": sample(44, 50, 55.3),
            "height_m": sample(0, 2.44, 3),
            "duration_ms": self.choice([0, 400]),
        }
        return {
            "touch_id": touch_id,
            "match_id": self.choice([*MATCHES, "only touched"]),
            "touched_at": at(
                self.randrange(120) * 60 + self.choice([0, 0, -0.001, 0.001])
            ),
            "action": self.choice(["SHOT", "SHOT", "SHOT", "FOUL", "PASS", "shot"]),
            "side": self.choice(["HOME", "HOME", "AWAY", "home", None]),
            "player_id": self.maybe("p1"),
            "x": sample(0, 88, 100),
            "y": sample(0, 50),
            "flight": self.maybe(flight),
        }

    def quote(self, quote_id: int) -> dict:
        market = self.choice([*MARKET_SELECTIONS, "handicap"])
        return {
            "quote_id": quote_id,
            "match_id": self.choice([*MATCHES, "only quoted"]),
            "market": market,
            "line": self.choice([0, 0, -0.5, 0.5, 1.5, math.nan]),
            "selection": self.choice(
                [
                    *(
                        MARKET_SELECTIONS.get(market)
                        or ["0-0", "1-0", "NONE", *PLAYERS]
                    ),
                    "OTHER",
                ]
            ),
            "odds": self.choice([None, 1, math.nan, math.inf, 1.5, 2, 7.5]),
            "quoted_at": self.maybe(at(-self.randrange(3))),
        }

    def signal(self, signal_id: int) -> dict:
        in_burst = self.random() < 0.4
        fields = {
            "match_id": "hot" if in_burst else self.choice(MATCHES),
            "match_minute": 1 if in_burst else self.randrange(2),
            "card_type": self.choice(["RED_CARD", "YELLOW_CARD", None, ""]),
            "data": self.payload(spoil_chance=0),
        }
        signal_types = (
            ["GOAL_SCORED", "GOAL_LINE_CROSSED"]
            if in_burst
            else [*CATEGORY_BY_SIGNAL, self.event_type()] * 2
        )
        return {
            "signal_id": signal_id,
            "gateway_id": self.choice(["g1", "g2"]),
            "source": self.choice(
                ["OPTA", "OPTA", "HAWK_EYE"]
                if in_burst
                else [*SOURCE_RANK, "GPS_SENSORS"]
            ),
            "signal_type": self.choice([self.choice(signal_types), signal_types[-1]]),
            "signal_at": at(
                self.randrange(700)
                if in_burst
                else self.randrange(30) * 200 + self.choice([0, 5, 5.001])
            ),
            "payload": self.text_of(self.spoil(fields, 0.015)),
            "confidence": self.choice(
                [None, 0.3, 0.3, 0.3, 0.5, 0.79, 0.79, 0.8] * 3 + [1.5, -0.1]
            ),
            "operator_id": self.maybe("op"),
        }

    def envelope(self) -> dict:
        times = [
            at(self.randrange(7_200)).isoformat(),
            "2025-12-01T01:30:00.1234+02:00",
            "2025-11-30T23:59:59.999Z",
        ]
        fields = {
            "event_id": self.choice(EVENT_IDS),
            "event_type": self.event_type(),
            "event_version": self.choice([1, 1, 1, 2, 0]),
            "match_id": self.choice(MATCHES),
            "competition": {"id": "c1", "matchday": 3},
            **{name: self.choice([*times * 5, "soon", "2025"]) for name in EVENT_TIMES},
            "sequence_number": self.choice([1, 2**40]),
            "source": {
                "system": self.choice([*SOURCE_RANK, "opta"]),
                "confidence": self.choice([0, 1, 0.5, 1.01, -1]),
            },
            "data": self.payload(spoil_chance=0),
            "metadata": {"idempotency_key": "k", "ttl_seconds": 300},
        }
        return self.spoil(fields, 0.04)

    def record_value(self) -> bytes | None:
        avro_goal = WIRE_FORMAT_HEADER + encode(
            ENVELOPE,
            generate_random_value(ENVELOPE, self) | {"event_type": "GOAL_SCORED"},
        )
        return self.choice(
            [self.text_of(self.envelope()).encode()] * 30
            + [None, b"{\xff}", b"\0\1", avro_goal]
        )

    def wal_line(self, line_id: int) -> dict:
        entry = {
            "status": self.choice(
                ["PENDING", "PENDING", "PENDING", "ACKNOWLEDGED", "pending"]
            ),
            "event_id": self.choice(EVENT_IDS[:60]),
            "timestamp": at(line_id % 1_000).isoformat(),
            "event": self.envelope(),
        }
        line = self.text_of(self.spoil(entry, 0.03)).replace("\n", "")
        return {
            "line_id": line_id,
            "gateway_id": self.choice(["g1", "g1", "g/2"]),
            "line": line,
        }

    def user(self, user_id: str) -> dict:
        return {
            "user_id": user_id,
            "followed_teams": self.some(TEAMS),
            "followed_players": self.some(PLAYERS),
            "followed_competitions": self.some(["c1", "c3", "c4"]),
            "fantasy_players": self.some(PLAYERS),
            "bet_matches": self.some(MATCHES[2:]),
            "notification_level": self.choice(
                ["ALL", "ALL", "GOALS_ONLY", "CRITICAL_ONLY", "NONE", "all", None]
            ),
            "language": self.choice(["fr", "en", "ar", "FR", "", None]),
            "timezone": self.choice(
                [
                    "UTC",
                    "Asia/Kolkata",
                    "America/St_Johns",
                    "europe/paris",
                    "+02:00",
                    "",
                    None,
                ]
            ),
        }


def tables(seed: int) -> dict[str, list[dict]]:
    gen = _RowGenerator(seed)
    events = list(
        {
            (row["event_id"], row["published_at"]): row
            for row in (gen.event() for _ in range(900))
        }.values()
    )
    statuses = [
        "SCHEDULED",
        "LIVE",
        "HALF_TIME",
        "FINISHED",
        "FINISHED",
        "POSTPONED",
        "live",
        None,
    ]
    outcomes = (
        ["DELIVERED"] * 4 + ["NETWORK_ERROR"] * 3 + ["INVALID_TOKEN", "delivered"]
    )
    return {
        "match_events": events + gen.sample(events, 40),
        "raw_signals": [
            gen.signal(signal_id) for signal_id in gen.sample(range(10**6), 900)
        ],
        "topic_records": [
            {
                "record_id": record_id,
                "partition_no": gen.randrange(3),
                "record_key": gen.maybe(gen.choice(MATCHES)),
                "record_value": gen.record_value(),
                "appended_at": at(gen.randrange(7_200)),
            }
            for record_id in range(400)
        ],
        "wal_lines": [
            gen.wal_line(line_id) for line_id in gen.sample(range(-(10**5), 10**6), 300)
        ]
        + [{"line_id": 10**7, "gateway_id": "only junk", "line": "junk"}],
        "event_processing_log": [
            {
                "id": row_id,
                "event_id": gen.choice([*EVENT_IDS[:40], "never sent"]),
                "stage": gen.choice(
                    ["INGESTED", "ENRICHED", "NOTIFIED", "STORED", "stored"]
                ),
                "status": gen.choice(["SUCCESS", "FAILURE", "RETRY"]),
                "processing_time_ms": gen.maybe(
                    gen.choice([0, 25, 50, 100, 2**31 - 1])
                ),
                "error_message": gen.choice(
                    [None, "", "timeout", "Timeout", "two\nlines"]
                ),
                "created_at": gen.maybe(at(gen.randrange(8) * 900)),
            }
            for row_id in range(400)
        ],
        "match_fixtures": [
            fixture(
                match_id,
                competition_id=gen.choice(["c1", "c2"]),
                home_team_id=gen.choice(TEAMS),
                away_team_id=gen.choice(TEAMS),
                scheduled_at=at(gen.choice([0, 0, 3_600, -150 * 86_400])),
                status=gen.choice(statuses),
                home_score=gen.maybe(gen.randrange(3)),
                away_score=gen.maybe(gen.randrange(3)),
            )
            for match_id in ["hot", *(f"m{number}" for number in range(1, 14))]
        ],
        "teams": [
            {"team_id": team, "name": gen.choice(NAMES), "logo_url": gen.maybe("logo")}
            for team in TEAMS[:3]
        ],
        "players": [
            {
                "player_id": player_id,
                "name": gen.choice(NAMES),
                "team_id": gen.maybe(gen.choice(TEAMS)),
            }
            for player_id in [*(f"p{number}" for number in range(1, 20)), ""]
        ],
        "user_preferences": [gen.user(user_id) for user_id in USERS],
        "device_tokens": [
            {
                "token": gen.choice(TOKENS),
                "user_id": gen.choice(USERS),
                "platform": gen.choice(["fcm", "fcm", "apns", "apns", "FCM"]),
                "registered_at": gen.maybe(at(gen.randrange(3) * 600), 0.7),
            }
            for _ in range(100)
        ],
        "push_attempts": [
            {
                "attempt_id": attempt_id,
                "event_id": gen.choice([*EVENT_IDS[:5], "never sent"]),
                "match_id": gen.choice(MATCHES),
                "token": gen.choice([*TOKENS, "token-unknown"]),
                "platform": gen.choice(["fcm", "apns"]),
                "attempted_at": at(gen.randrange(12) * 150),
                "outcome": gen.choice(outcomes),
                "provider_ms": gen.maybe(gen.randrange(3_000)),
            }
            for attempt_id in range(500)
        ],
        "socket_actions": [
            {
                "action_id": action_id,
                "client_id": gen.choice(
                    ["busy"] * 3 + [f"c{number}" for number in range(6)]
                ),
                "action": gen.choice(
                    [
                        "connect",
                        "subscribe",
                        "subscribe",
                        "unsubscribe",
                        "ping",
                        "disconnect",
                    ]
                ),
                "match_id": gen.choice([*MATCHES, "", None]),
                "last_sequence": gen.maybe(gen.choice([-1, 40, 5_000]), 0.3),
                "acted_at": at(gen.randrange(120) * 60),
            }
            for action_id in gen.sample(range(-500, 500), 400)
        ],
        "ball_touches": [
            gen.touch(touch_id) for touch_id in gen.sample(range(2_000), 1_500)
        ],
        "opening_odds": [gen.quote(quote_id) for quote_id in range(3_000)],
    }
