"""Validation schemas for the event envelope and each event type's payload.

Unknown fields are allowed, a JSON null is treated as missing, and string formats are not validated.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pitchwire.domain.events import EVENT_TYPES


@dataclass(frozen=True)
class FieldSchema:
    """Type and constraints of a JSON value. `kind` is string, integer, number, boolean or object."""

    kind: str
    required: bool = False
    choices: tuple[str, ...] = ()
    minimum: float | None = None
    maximum: float | None = None
    fields: dict[str, FieldSchema] = field(default_factory=dict)


def required(schema: FieldSchema) -> FieldSchema:
    return replace(schema, required=True)


def one_of(*choices: str) -> FieldSchema:
    return FieldSchema("string", choices=choices)


def record(**fields: FieldSchema) -> FieldSchema:
    return FieldSchema("object", fields=fields)


STRING = FieldSchema("string")
INTEGER = FieldSchema("integer")
NUMBER = FieldSchema("number")
BOOLEAN = FieldSchema("boolean")

# Enums shared with the Avro schemas. Order matters because Avro encodes symbols by index.
SOURCE_SYSTEM = one_of("HAWK_EYE", "OPTA", "REFEREE_COMMS", "MANUAL_OPERATOR", "VAR")
SIDE = one_of("HOME", "AWAY")
PERIOD = one_of("FIRST_HALF", "SECOND_HALF", "FIRST_EXTRA", "SECOND_EXTRA")
ASSIST_TYPE = one_of("PASS", "CROSS", "THROUGH_BALL", "CORNER", "FREE_KICK", "THROW_IN")
GOAL_TYPE = one_of("OPEN_PLAY", "PENALTY", "FREE_KICK", "HEADER", "OWN_GOAL", "CORNER")
BODY_PART = one_of("RIGHT_FOOT", "LEFT_FOOT", "HEAD", "OTHER")

PERSON = record(player_id=STRING, name=STRING, jersey_number=INTEGER)
PLAYER = record(**PERSON.fields, position=STRING)
CLUB = record(team_id=STRING, name=STRING)
TEAM = record(**CLUB.fields, side=SIDE)
SCORE = record(home=INTEGER, away=INTEGER)
POINT = record(x=NUMBER, y=NUMBER)

ENVELOPE = record(
    event_id=required(STRING),
    event_type=required(one_of(*EVENT_TYPES)),
    event_version=FieldSchema("integer", required=True, minimum=1),
    match_id=required(STRING),
    occurred_at=required(STRING),
    received_at=required(STRING),
    published_at=STRING,
    sequence_number=INTEGER,
    competition=record(id=STRING, name=STRING, matchday=INTEGER),
    source=record(
        system=SOURCE_SYSTEM,
        operator_id=STRING,
        confidence=FieldSchema("number", minimum=0, maximum=1),
        stadium_gateway_id=STRING,
    ),
    metadata=record(
        idempotency_key=STRING,
        correlation_id=STRING,
        causation_id=STRING,
        ttl_seconds=INTEGER,
    ),
)

VIDEO_REVIEW = record(
    review_type=required(one_of("GOAL", "PENALTY", "RED_CARD", "MISTAKEN_IDENTITY")),
    match_minute=required(INTEGER),
    original_event_id=STRING,
    decision=one_of("CONFIRMED", "OVERTURNED", "PENALTY_AWARDED", "PENALTY_CANCELLED"),
    match_period=PERIOD,
    review_duration_seconds=INTEGER,
    on_field_review=BOOLEAN,
)

LIFECYCLE = record(
    match_minute=required(INTEGER),
    match_period=one_of(
        *PERIOD.choices, "PRE_MATCH", "HALF_TIME_BREAK", "PENALTIES", "POST_MATCH"
    ),
    added_time=INTEGER,
    current_score=SCORE,
    home_team=CLUB,
    away_team=CLUB,
    abandon_reason=one_of(
        "WEATHER", "CROWD_TROUBLE", "FLOODLIGHT_FAILURE", "PLAYER_ILLNESS", "OTHER"
    ),
    stoppage_reason=one_of(
        "INJURY", "HEAD_INJURY", "MEDICAL_EMERGENCY", "CROWD_INCIDENT", "OTHER"
    ),
)

# Event types listed here require `data`; payloads of other types are not validated.
PAYLOADS = {
    "GOAL_SCORED": record(
        scorer=required(PLAYER),
        team=required(TEAM),
        match_minute=required(INTEGER),
        score_after=required(SCORE),
        assist=record(player_id=STRING, name=STRING, assist_type=ASSIST_TYPE),
        match_period=PERIOD,
        added_time=INTEGER,
        goal_type=GOAL_TYPE,
        body_part=BODY_PART,
        coordinates=POINT,
        expected_goals=NUMBER,
        var_reviewed=BOOLEAN,
        var_decision=one_of("CONFIRMED", "DISALLOWED"),
        video_clip_url=STRING,
    ),
    "GOAL_DISALLOWED": record(
        original_goal_event_id=required(STRING),
        team=required(TEAM),
        reason=required(one_of("OFFSIDE", "FOUL", "HANDBALL", "ENCROACHMENT", "OTHER")),
        scorer=PERSON,
        var_replay_url=STRING,
        match_minute=INTEGER,
        match_period=PERIOD,
        score_reverted_to=SCORE,
    ),
    "PENALTY_AWARDED": record(
        fouled_player=required(PERSON),
        team_awarded=required(TEAM),
        match_minute=required(INTEGER),
        reason=required(one_of("FOUL", "HANDBALL", "OTHER")),
        fouling_player=PERSON,
        match_period=PERIOD,
        added_time=INTEGER,
        var_reviewed=BOOLEAN,
        coordinates=POINT,
    ),
    "YELLOW_CARD": record(
        player=required(PLAYER),
        team=required(TEAM),
        match_minute=required(INTEGER),
        reason=required(
            one_of(
                "FOUL",
                "UNSPORTING_BEHAVIOUR",
                "DISSENT",
                "TIME_WASTING",
                "SIMULATION",
                "ENCROACHMENT",
                "OTHER",
            )
        ),
        match_period=PERIOD,
        added_time=INTEGER,
        is_second_yellow=BOOLEAN,
        coordinates=POINT,
    ),
    "RED_CARD": record(
        player=required(PLAYER),
        team=required(TEAM),
        match_minute=required(INTEGER),
        card_type=required(one_of("STRAIGHT_RED", "SECOND_YELLOW")),
        reason=required(
            one_of(
                "SERIOUS_FOUL_PLAY",
                "VIOLENT_CONDUCT",
                "SPITTING",
                "DENYING_GOAL_OPPORTUNITY_HANDBALL",
                "DENYING_GOAL_OPPORTUNITY_FOUL",
                "OFFENSIVE_LANGUAGE",
                "SECOND_YELLOW",
                "OTHER",
            )
        ),
        match_period=PERIOD,
        added_time=INTEGER,
        coordinates=POINT,
    ),
    "SUBSTITUTION": record(
        player_in=required(PLAYER),
        player_out=required(PLAYER),
        team=required(TEAM),
        match_minute=required(INTEGER),
        match_period=PERIOD,
        added_time=INTEGER,
        reason=one_of("TACTICAL", "INJURY", "CONCUSSION_PROTOCOL"),
    ),
    "VAR_REVIEW_STARTED": VIDEO_REVIEW,
    "VAR_DECISION": VIDEO_REVIEW,
    "KICK_OFF": LIFECYCLE,
    "HALF_TIME": LIFECYCLE,
    "FULL_TIME": LIFECYCLE,
    "INJURY_STOPPAGE": LIFECYCLE,
    "MATCH_ABANDONED": LIFECYCLE,
}


@dataclass(frozen=True)
class EventSchemas:
    """One version of the envelope schema and the payload schemas, keyed by event type."""

    envelope: FieldSchema
    payloads: dict[str, FieldSchema]

    def allowing(self, path: str, *choices: str) -> EventSchemas:
        """Return a copy with `choices` added to the allowed values of the envelope field at the dotted `path`."""

        def extend_enum(
            schema: FieldSchema, field_name: str | None = None, *subpath: str
        ) -> FieldSchema:
            if field_name is None:
                return replace(schema, choices=schema.choices + choices)
            return replace(
                schema,
                fields=schema.fields
                | {field_name: extend_enum(schema.fields[field_name], *subpath)},
            )

        return replace(self, envelope=extend_enum(self.envelope, *path.split(".")))

    def with_optional(self, field_name: str) -> EventSchemas:
        """Return a copy with `field_name` marked optional in every payload schema that defines it."""

        def make_optional(schema: FieldSchema) -> FieldSchema:
            overrides = (
                {field_name: replace(schema.fields[field_name], required=False)}
                if field_name in schema.fields
                else {}
            )
            return replace(schema, fields=schema.fields | overrides)

        return replace(
            self,
            payloads={
                event_type: make_optional(schema)
                for event_type, schema in self.payloads.items()
            },
        )


BUILT_IN_SCHEMAS = EventSchemas(ENVELOPE, PAYLOADS)
