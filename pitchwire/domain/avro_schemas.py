"""Avro schemas for the event topic. The binary encoding depends on field and enum symbol order."""

from __future__ import annotations

from typing import Any

from pitchwire.domain import schemas
from pitchwire.domain.events import EVENT_TYPES

# Each record starts with a magic byte (0) and a four-byte schema id.
FRAMING_BYTES = 5


def _record(name: str, /, **fields: Any) -> dict:
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": key, "type": avro_type} for key, avro_type in fields.items()
        ],
    }


def _enum(name: str, symbols: tuple[str, ...]) -> dict:
    return {"type": "enum", "name": name, "symbols": list(symbols)}


def _nullable(avro_type: Any) -> list:
    return ["null", avro_type]


ENVELOPE = _record(
    "Envelope",
    event_id="string",
    event_type=_enum("EventType", EVENT_TYPES),
    event_version="int",
    match_id="string",
    competition=_nullable(
        _record("Competition", id="string", name="string", matchday="int")
    ),
    occurred_at="long",
    received_at="long",
    published_at=_nullable("long"),
    sequence_number="int",
    source=_record(
        "Source",
        system=_enum("SourceSystem", schemas.SOURCE_SYSTEM.choices),
        operator_id=_nullable("string"),
        confidence="double",
        stadium_gateway_id="string",
    ),
    data="bytes",
    metadata=_record(
        "Metadata",
        idempotency_key="string",
        correlation_id=_nullable("string"),
        causation_id=_nullable("string"),
        ttl_seconds="int",
    ),
)

GOAL = _record(
    "Goal",
    scorer=_record(
        "Scorer",
        player_id="string",
        name="string",
        jersey_number="int",
        position="string",
    ),
    assist=_nullable(
        _record(
            "Assist",
            player_id="string",
            name="string",
            assist_type=_enum("AssistType", schemas.ASSIST_TYPE.choices),
        )
    ),
    team=_record(
        "Team",
        team_id="string",
        name="string",
        side=_enum("Side", schemas.SIDE.choices),
    ),
    match_minute="int",
    match_period=_enum("Period", schemas.PERIOD.choices),
    added_time="int",
    score_after=_record("Score", home="int", away="int"),
    goal_type=_enum("GoalType", schemas.GOAL_TYPE.choices),
    body_part=_enum("BodyPart", schemas.BODY_PART.choices),
    coordinates=_nullable(_record("Point", x="double", y="double")),
    expected_goals=_nullable("double"),
    var_reviewed="boolean",
    var_decision=_nullable("string"),
    video_clip_url=_nullable("string"),
)
