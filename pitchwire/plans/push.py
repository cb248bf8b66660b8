"""From notifications to phones: texts, device tokens, provider requests and their outcomes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from pitchwire.domain.events import DEFAULT_TTL_SECONDS, SIDES
from pitchwire.domain.routing import (
    DEFAULT_LANGUAGE,
    MAX_NOTIFICATIONS_PER_MATCH,
    PLATFORMS,
    TOKENS_PER_REQUEST,
)
from pitchwire.domain.templates import FALLBACK_LANGUAGE, LANGUAGES, TEMPLATES
from pitchwire.functions.columns import fill_null
from pitchwire.functions.events import is_event_type
from pitchwire.functions.json_fields import integer, text
from pitchwire.functions.strings import render_template_sql
from pitchwire.functions.times import millis_between, add_seconds
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import (
    ROWS_PER_TASK,
    fan_out_join,
    repartition_with_salt,
    join_dimension,
    semi_join_with_pushdown,
    repartition_for_fan_out,
)
from pitchwire.operators.running import Order, running, total
from pitchwire.sources.folders import materialize

MAX_ATTEMPTS = 3
FIRST_RETRY_SECONDS = 1
# The size of an audience only decides how many tasks share it, so a rough estimate will do.
_AUDIENCE_SIZE_ERROR = 0.2
_BUNDLE = ["part", "bundle"]
_POOL = ["part", "platform", "template_language"]
_REQUEST = ["event_id", "platform", "template_language"]


def with_ttl_relevance(events: DataFrame) -> DataFrame:
    """Each published copy of an event with its age, and whether it was still `relevant` by its time to live."""
    ttl = fill_null("metadata.ttl_seconds", DEFAULT_TTL_SECONDS)
    copies = events.filter("published_at IS NOT NULL").select(
        "event_id",
        "published_at",
        "event_type",
        ttl.alias("ttl_seconds"),
        add_seconds("occurred_at", ttl).alias("expires_at"),
        millis_between("occurred_at", "published_at").alias("age_ms"),
    )
    return copies.distinct().withColumn("relevant", expr("expires_at > published_at"))


def template_language() -> Column:
    """The column `language` if there are templates in it, else the fallback."""
    return when(col("language").isin(*LANGUAGES), col("language")).otherwise(
        FALLBACK_LANGUAGE
    )


def render_texts(
    events: DataFrame,
    fixtures: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    event_types: Iterable[str] = tuple(TEMPLATES),
) -> DataFrame:
    """`title` and `body` of each event in every `template_language`.

    The body is null if a value it needs is unknown; the title makes do without. A type that has no template
    gets its name as title and its payload as body.
    """
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        when(~is_event_type(*TEMPLATES), col("data")).alias("payload"),
        where=is_event_type(*event_types),
        scorer_id=text("scorer.player_id"),
        player_id=text("player.player_id"),
        team_id=text("team.team_id"),
        awarded_id=text("team_awarded.team_id"),
        minute=integer("match_minute"),
        **{f"{side}_after": integer(f"score_after.{side}") for side in SIDES},
        **{side: integer(f"current_score.{side}") for side in SIDES},
    ).withColumns(
        {
            "player_id": expr("if(event_type = 'GOAL_SCORED', scorer_id, player_id)"),
            "team_id": expr("if(event_type = 'PENALTY_AWARDED', awarded_id, team_id)"),
            **{
                side: expr(f"if(event_type = 'GOAL_SCORED', {side}_after, {side})")
                for side in SIDES
            },
        }
    )
    named = join_dimension(
        facts, players.selectExpr("player_id", "name AS player"), "player_id"
    )
    named = join_dimension(
        named, teams.selectExpr("team_id", "name AS team"), "team_id"
    )
    score = expr("concat(home_team_name, ' ', home, '-', away, ' ', away_team_name)")
    named = named.join(fixtures, "match_id", "left").withColumn("score", score)
    return named.selectExpr(
        "event_id",
        "event_type",
        f"inline(array({', '.join(map(_localised_text_sql, LANGUAGES))}))",
    )


def _localised_text_sql(language: str) -> str:
    titles = bodies = ""
    for event_type, templates in TEMPLATES.items():
        title, body = templates[language]
        titles += f" WHEN '{event_type}' THEN {render_template_sql(title, missing='')}"
        bodies += f" WHEN '{event_type}' THEN {render_template_sql(body)}"
    return f"""('{language}' AS template_language, CASE event_type {titles} ELSE event_type END AS title,
                CASE event_type {bodies} ELSE payload END AS body)"""


def texts_by_user_language(texts: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of `render_texts` for every language that some user chose."""
    languages = users.select(
        fill_null("language", DEFAULT_LANGUAGE).alias("language")
    ).distinct()
    chosen = fan_out_join(
        languages.withColumn("template_language", template_language()),
        texts,
        ["template_language"],
    )
    return chosen.select("event_id", "language", "event_type", "title", "body")


def get_latest_registrations(registrations: DataFrame) -> DataFrame:
    """Each token's latest registration; ties go to the greatest user id, then platform."""
    newest = registrations.groupBy("token").agg(
        expr("max((registered_at, user_id, platform))").alias("newest")
    )
    return newest.select(
        "token", "newest.user_id", "newest.platform", "newest.registered_at"
    )


def prefilter_registrations(
    registrations: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Only the registrations of tokens that a notified user ever held, which spares regrouping all the others."""
    return semi_join_with_pushdown(
        registrations,
        semi_join_with_pushdown(registrations, notifications.select("user_id")).select(
            "token"
        ),
    )


def get_supported_tokens(registrations: DataFrame) -> DataFrame:
    return (
        get_latest_registrations(registrations)
        .filter(col("platform").isin(*PLATFORMS))
        .drop("registered_at")
    )


def _bundle_notifications(
    notifications: DataFrame,
    *details: str,
    by: Sequence[str] = (),
    sizes: DataFrame | None = None,
    users_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """One row per `bundle`: the `users` of a `part` who get the same `events` in the same `template_language`.

    Most of a match's audience gets the same events, so the number can travel with the users in place of the list.
    Numbers may differ from run to run, so the result must be stored before it is used. `part` stands for the match,
    or a share of about `users_per_task` users of a hot one. Notifications without a `match_id` are bundled by event.
    A bundle also agrees in the columns `by`. `sizes`, the `members` per match, spares a scan to count them.
    """
    topic = "match_id" if "match_id" in notifications.columns else "event_id"
    rows = notifications.withColumn("template_language", template_language()).filter(
        "user_id IS NOT NULL"
    )
    if sizes is None:
        sizes = rows.groupBy(topic).agg(
            approx_count_distinct("user_id", _AUDIENCE_SIZE_ERROR).alias("members")
        )
    return (
        repartition_with_salt(rows, topic, "user_id", sizes, users_per_task)
        .groupBy("part", "user_id", "template_language", *by)
        .agg(sort_array(collect_list(struct("event_id", *details))).alias("events"))
        .groupBy("part", "template_language", *by, "events")
        .agg(collect_list("user_id").alias("users"))
        .withColumn("bundle", monotonically_increasing_id())
    )


def _explode_bundle_events(bundles: DataFrame) -> DataFrame:
    """One row per bundle and event in it."""
    return bundles.selectExpr(*_BUNDLE, "template_language", "inline_outer(events)")


def _members(bundles: DataFrame) -> DataFrame:
    """One row per bundle and user who gets it."""
    return bundles.select(
        *_BUNDLE, "template_language", explode("users").alias("user_id")
    )


def bundle_routed_notifications(
    notifications: DataFrame, sizes: DataFrame
) -> DataFrame:
    """The rows of `route_notifications` in bundles, from one scan. `sizes` has about the `members` of each match."""
    # Each of a task's users stands for a whole match's notifications.
    users_per_task = ROWS_PER_TASK // MAX_NOTIFICATIONS_PER_MATCH
    return _bundle_notifications(
        notifications,
        "priority",
        "nth",
        by=["match_id"],
        sizes=sizes,
        users_per_task=users_per_task,
    )


def get_last_notification_numbers(bundles: DataFrame) -> DataFrame:
    """Each match and user in the rows of `bundle_routed`, with the `nth` of their last notification."""
    last = bundles.select("match_id", array_max("events.nth").alias("nth"), "users")
    return last.select("match_id", explode("users").alias("user_id"), "nth")


def build_push_requests(
    notifications: DataFrame,
    texts: DataFrame,
    registrations: DataFrame,
    bundles: DataFrame | None = None,
) -> DataFrame:
    """One request per notification and platform of its user, with tokens, text and delivery options.

    Tokens are shuffled once per match and texts once per bundle; the requests only arise after the last shuffle.
    `notifications` is read twice, so it should be a stored table, or not at all if its stored `bundles` are given.
    """
    by_device = (
        get_supported_tokens(registrations)
        .repartition("user_id")
        .groupBy("user_id", "platform")
    )
    devices = by_device.agg(sort_array(collect_list("token")).alias("tokens"))
    if bundles is None:
        bundles = materialize(
            _bundle_notifications(notifications, "priority"), "bundles"
        )
    messages = (
        _explode_bundle_events(bundles)
        .join(texts.hint("merge"), ["event_id", "template_language"], "left")
        .groupBy(*_BUNDLE)
        .agg(
            expr(
                "collect_list((event_id, priority, template_language, title, body))"
            ).alias("messages")
        )
    )
    addressed = (
        _members(bundles)
        .select("user_id", *_BUNDLE)
        .join(devices.hint("merge"), "user_id")
    )
    return (
        repartition_for_fan_out(addressed, *_BUNDLE)
        .join(messages.hint("merge"), _BUNDLE)
        .selectExpr("user_id", "platform", "tokens", "inline_outer(messages)")
        .selectExpr(
            "event_id",
            "user_id",
            "platform",
            "tokens",
            "priority",
            "template_language",
            "if(platform = 'fcm', if(priority IN ('critical', 'high'), 'high', 'normal'), NULL) AS android_priority",
            f"if(platform = 'fcm', {DEFAULT_TTL_SECONDS}, NULL) AS ttl_seconds",
            "if(platform = 'apns', if(priority = 'critical', 'goal.caf', 'default'), NULL) AS sound",
            "title",
            "body",
        )
    )


def batch_tokens(
    notifications: DataFrame,
    registrations: DataFrame,
    size: int = TOKENS_PER_REQUEST,
    users_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """The notified users' tokens per event, platform and language in batches; only the last is short of `size`.

    A token is shuffled once per match rather than once per event: the tokens of about `users_per_task` of a
    match's users are pooled, and each event cuts its share of the pool into batches. An event whose users all lie
    in one part is finished there. `notifications` is read twice, so it should be a stored table.
    """
    bundles = materialize(
        _bundle_notifications(notifications, users_per_task=users_per_task), "bundles"
    )
    parts_of_event = (
        _explode_bundle_events(bundles)
        .groupBy("event_id")
        .agg(collect_set("part").alias("parts"))
    )
    sharing = (
        parts_of_event.filter("size(parts) > 1")
        .select(explode("parts").alias("part"))
        .distinct()
    )
    sharing = materialize(sharing, "sharing-parts")
    tokens = get_supported_tokens(registrations)
    within = _batch_within_partitions(
        bundles.join(sharing, "part", "left_anti"), tokens, size
    )
    across = _batch_across_partitions(
        bundles.join(sharing, "part", "left_semi"), tokens, size
    )
    return within.unionByName(across).select(
        *_REQUEST, "batch_no", F.size("tokens").alias("token_count"), "tokens"
    )


def _batch_within_partitions(
    bundles: DataFrame, tokens: DataFrame, size: int
) -> DataFrame:
    """The batches of events that have a single part, so that a share holds all of the event's tokens."""
    shares = (
        _explode_bundle_events(bundles)
        .withColumn("platform", explode(lit(list(PLATFORMS))))
        .repartition(*_POOL)
        .groupBy(*_POOL, "event_id")
        .agg(collect_list("bundle").alias("bundles"))
    )
    filled = _with_token_shares(shares, _pool_tokens(bundles, tokens))
    return _split_shares_into_batches(
        filled.withColumns({"start": lit(0), "stop": F.size("share")}), size
    )


def _batch_across_partitions(
    bundles: DataFrame, tokens: DataFrame, size: int
) -> DataFrame:
    """The batches of any events. Counts tell where a share starts, so only batches that span pools move again."""
    # The join below infers this filter. Stated here, it keeps all uses of the pools alike, so they share one shuffle.
    pooled = _pool_tokens(bundles.filter("bundle IS NOT NULL"), tokens)
    shares = (
        pooled.select(*_POOL, "bundle", F.size("tokens").alias("held"))
        .join(
            _explode_bundle_events(bundles).select(*_BUNDLE, "event_id").hint("merge"),
            _BUNDLE,
        )
        .groupBy(*_POOL, "event_id")
        .agg(collect_list("bundle").alias("bundles"), F.sum("held").alias("held"))
    )
    held = total(col("held"))
    placed = running(
        shares, _REQUEST, Order(("part",), ()), stop=held, overall=held.overall()
    )
    pieces = _split_shares_into_batches(
        _with_token_shares(placed, pooled).withColumn("start", expr("stop - held")),
        size,
        "overall",
    )
    whole = expr(f"size(tokens) = least({size}, overall - (batch_no - 1) * {size})")
    spanning = pieces.filter(~whole).groupBy(*_REQUEST, "batch_no")
    joined = spanning.agg(sort_array(flatten(collect_list("tokens"))).alias("tokens"))
    return pieces.filter(whole).drop("overall").unionByName(joined)


def _pool_tokens(bundles: DataFrame, tokens: DataFrame) -> DataFrame:
    """The `tokens` of each bundle's users per platform, partitioned by pool."""
    return (
        _members(bundles)
        .join(tokens.hint("merge"), "user_id")
        .select(*_POOL, "bundle", "token")
        .repartition(*_POOL)
        .groupBy(*_POOL, "bundle")
        .agg(collect_list("token").alias("tokens"))
    )


def _with_token_shares(shares: DataFrame, pooled: DataFrame) -> DataFrame:
    """Add `share`, the sorted tokens that the pool holds for an event's `bundles`. It may be empty."""
    pools = pooled.groupBy(*_POOL).agg(
        expr("map_from_entries(collect_list((bundle, tokens)))").alias("pool")
    )
    share = (
        "sort_array(flatten(transform(bundles, name -> coalesce(pool[name], array()))))"
    )
    return shares.join(pools.hint("merge"), _POOL).withColumn("share", expr(share))


def _split_shares_into_batches(shares: DataFrame, size: int, *kept: str) -> DataFrame:
    """Cut each `share`, which fills the places `start` to `stop` among its event's tokens, where a batch ends."""
    first = f"greatest(batch * {size}, start)"
    last = f"least((batch + 1) * {size}, stop)"
    cuts = f"""transform(sequence(start DIV {size}, (stop - 1) DIV {size}), batch ->
        (batch + 1 AS batch_no, slice(share, int({first} - start + 1), int({last} - {first})) AS tokens))"""
    return shares.selectExpr(
        *_REQUEST, *kept, f"inline(if(stop > start, {cuts}, NULL))"
    )


def flag_invalid_tokens(registrations: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each token's latest registration, `removed` if a provider has called the token invalid since."""
    invalid = attempts.filter("outcome = 'INVALID_TOKEN'").groupBy("token")
    reports = invalid.agg(F.max("attempted_at").alias("last_invalid_at"))
    removed = expr(
        "last_invalid_at IS NOT NULL AND (registered_at IS NULL OR registered_at <= last_invalid_at)"
    )
    return (
        get_latest_registrations(registrations)
        .join(reports, "token", "left")
        .withColumn("removed", removed)
    )


def settle_pushes(
    attempts: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    first_retry_seconds: int = FIRST_RETRY_SECONDS,
) -> DataFrame:
    """Per event and token: DELIVERED, INVALID_TOKEN, DEAD_LETTER, or RETRY after a wait that doubles each time."""
    state = f"""CASE WHEN bool_or(outcome = 'DELIVERED') THEN 'DELIVERED'
                     WHEN bool_or(outcome = 'INVALID_TOKEN') THEN 'INVALID_TOKEN'
                     WHEN count(*) >= {max_attempts} THEN 'DEAD_LETTER' ELSE 'RETRY' END"""
    pushes = attempts.groupBy("event_id", "token").agg(
        count("*").alias("attempts"),
        expr("count_if(outcome = 'DELIVERED')").alias("deliveries"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
        expr(state).alias("state"),
    )
    wait = expr(
        f"if(state = 'RETRY', shiftleft({first_retry_seconds}L, cast(attempts AS int) - 1), NULL)"
    )
    return pushes.withColumn("next_attempt_at", add_seconds("last_attempt_at", wait))
