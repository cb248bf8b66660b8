"""Event routing rules: odds triggers, push notifications and the event catalog."""

from pitchwire.domain.events import GOAL_TYPES

# Partition counts of the output topics.
EVENT_PARTITIONS = 12
NOTIFICATION_PARTITIONS = 24
ODDS_PARTITIONS = 6

# Priority of each event type that affects betting odds. Priority 1 suspends the markets.
ODDS_PRIORITY = {
    "GOAL_SCORED": 1,
    "RED_CARD": 1,
    "PENALTY_AWARDED": 1,
    "GOAL_DISALLOWED": 2,
    "VAR_DECISION": 2,
    "PENALTY_MISSED": 3,
    "FULL_TIME": 3,
    "HALF_TIME": 4,
    "SUBSTITUTION": 5,
}
SUSPENDING_PRIORITY = 1

# The markets that an odds trigger affects.
DEFAULT_MARKETS = ["MATCH_RESULT"]
AFFECTED_MARKETS = {
    "GOAL_SCORED": [
        "MATCH_RESULT",
        "OVER_UNDER",
        "CORRECT_SCORE",
        "NEXT_GOAL_SCORER",
        "BOTH_TEAMS_SCORE",
        "HANDICAP",
    ],
    "RED_CARD": ["MATCH_RESULT", "TOTAL_CARDS", "HANDICAP"],
    "PENALTY_AWARDED": ["MATCH_RESULT", "NEXT_GOAL_SCORER", "CORRECT_SCORE"],
    "FULL_TIME": ["ALL_MARKETS"],
}

# Valid selections for each market. None means any string is accepted.
MARKET_SELECTIONS = {
    "MATCH_RESULT": ("HOME", "DRAW", "AWAY"),
    "HANDICAP": ("HOME", "AWAY"),
    "OVER_UNDER": ("OVER", "UNDER"),
    "TOTAL_CARDS": ("OVER", "UNDER"),
    "BOTH_TEAMS_SCORE": ("YES", "NO"),
    "CORRECT_SCORE": None,
    "NEXT_GOAL_SCORER": None,
}

# State of a match's markets after each event type.
MARKET_STATE_TRANSITIONS = {
    "KICK_OFF": "OPEN",
    "GOAL_DISALLOWED": "OPEN",
    "GOAL_SCORED": "SUSPENDED",
    "PENALTY_AWARDED": "SUSPENDED",
    "RED_CARD": "SUSPENDED",
    "FULL_TIME": "SETTLED",
    "MATCH_ABANDONED": "VOID",
}

# Maps each event type to (priority, whether to notify users, odds impact).
EVENT_CATALOG = {
    "GOAL_SCORED": ("CRITICAL", True, "SUSPEND"),
    "GOAL_DISALLOWED": ("CRITICAL", True, "RESUME"),
    "MATCH_ABANDONED": ("CRITICAL", True, "VOID"),
    "PENALTY_AWARDED": ("HIGH", True, "SUSPEND"),
    "RED_CARD": ("HIGH", True, "SUSPEND"),
    "VAR_REVIEW_STARTED": ("HIGH", True, "PENDING"),
    "VAR_DECISION": ("HIGH", True, "VARIABLE"),
    "YELLOW_CARD": ("NORMAL", False, "MINOR"),
    "KICK_OFF": ("NORMAL", False, "OPEN"),
    "HALF_TIME": ("NORMAL", True, "ADJUST"),
    "FULL_TIME": ("NORMAL", True, "SETTLE"),
    "SUBSTITUTION": ("LOW", False, "MINOR"),
    "INJURY_STOPPAGE": ("LOW", False, "NONE"),
}

# Priority of each event type that triggers a push notification.
PUSH_PRIORITY = {
    "GOAL_SCORED": "critical",
    "GOAL_DISALLOWED": "critical",
    "RED_CARD": "critical",
    "PENALTY_AWARDED": "high",
    "VAR_DECISION": "high",
    "HALF_TIME": "normal",
    "FULL_TIME": "normal",
}

# Event types allowed at each notification level.
DEFAULT_NOTIFICATION_LEVEL = "ALL"
ALLOWED_TYPES_BY_LEVEL = {
    "ALL": tuple(PUSH_PRIORITY),
    "GOALS_ONLY": GOAL_TYPES,
    "CRITICAL_ONLY": tuple(
        event_type
        for event_type, priority in PUSH_PRIORITY.items()
        if priority == "critical"
    ),
    "NONE": (),
}

# Maps each audience segment to the user preference column that determines membership.
SEGMENT_COLUMNS = {
    "BETTOR": "bet_matches",
    "COMPETITION": "followed_competitions",
    "FANTASY": "fantasy_players",
    "PLAYER": "followed_players",
    "TEAM": "followed_teams",
}
MATCH_SEGMENTS = ("BETTOR", "COMPETITION", "TEAM")
PLAYER_SEGMENTS = ("FANTASY", "PLAYER")

MAX_NOTIFICATIONS_PER_MATCH = 10
DEFAULT_LANGUAGE = "fr"
DEFAULT_ZONE = "Europe/Paris"

# Supported push providers and their maximum number of device tokens per request.
PLATFORMS = ("fcm", "apns")
TOKENS_PER_REQUEST = 500
