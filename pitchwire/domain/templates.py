"""Push notification templates."""

FALLBACK_LANGUAGE = "en"
LANGUAGES = ("fr", "en", "ar")

# Title and body by event type and language. {score} is formatted as "Home 2-1 Away".
TEMPLATES = {
    "GOAL_SCORED": {
        "fr": (" BUUUUT ! {team}", "{player} marque à la {minute}' ! {score}"),
        "en": (" GOAL! {team}", "{player} scores at {minute}'! {score}"),
        "ar": (" هدف! {team}", "{player} يسجل في الدقيقة {minute}'! {score}"),
    },
    "RED_CARD": {
        "fr": ("🟥 Carton Rouge !", "{player} ({team}) expulsé à la {minute}'"),
        "en": ("🟥 Red Card!", "{player} ({team}) sent off at {minute}'"),
        "ar": ("🟥 بطاقة حمراء!", "{player} ({team}) طُرد في الدقيقة {minute}'"),
    },
    "PENALTY_AWARDED": {
        "fr": ("⚠️ Pénalty !", "Pénalty accordé à {team} à la {minute}'"),
        "en": ("⚠️ Penalty!", "Penalty awarded to {team} at {minute}'"),
        "ar": ("⚠️ ركلة جزاء!", "ركلة جزاء لصالح {team} في الدقيقة {minute}'"),
    },
    "FULL_TIME": {
        "fr": ("🏁 Fin du match", "{score}"),
        "en": ("🏁 Full Time", "{score}"),
        "ar": ("🏁 نهاية المباراة", "{score}"),
    },
    "HALF_TIME": {
        "fr": ("⏸️ Mi-temps", "{score}"),
        "en": ("⏸️ Half Time", "{score}"),
        "ar": ("⏸️ نهاية الشوط الأول", "{score}"),
    },
}
