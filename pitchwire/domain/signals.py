"""Stadium signal categories, source ranking, and fusion and deduplication defaults."""

# Groups signal types that report the same kind of incident. Any unlisted type is its own category.
CATEGORY_BY_SIGNAL = {
    "GOAL_LINE_CROSSED": "GOAL",
    "GOAL_SCORED": "GOAL",
    "GOAL_DETECTED": "GOAL",
    "GOAL_CONFIRMED": "GOAL",
    "PENALTY_AWARDED": "PENALTY",
    "PENALTY_SIGNAL": "PENALTY",
    "CARD_SHOWN": "CARD",
    "YELLOW_CARD": "CARD",
    "RED_CARD": "CARD",
    "VAR_REVIEW": "VAR",
}

# Event type for each category. A card signal can override it with its `card_type`.
EVENT_TYPE_BY_CATEGORY = {
    "GOAL": "GOAL_SCORED",
    "PENALTY": "PENALTY_AWARDED",
    "CARD": "YELLOW_CARD",
    "VAR": "VAR_REVIEW_STARTED",
}

# Sources ranked from most to least detailed. Unlisted sources rank last.
SOURCE_RANK = {
    "OPTA": 0,
    "VAR": 0,
    "MANUAL_OPERATOR": 1,
    "REFEREE_COMMS": 2,
    "HAWK_EYE": 3,
}

UNKNOWN_MATCH = "unknown"
FUSION_WINDOW_SECONDS = 5
# Minimum confidence to accept a signal without confirmation from a second source.
MIN_CONFIDENCE = 0.8
# Repeated reports of an event within this TTL are treated as duplicates.
DEDUP_TTL_SECONDS = 600
