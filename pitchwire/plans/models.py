"""Models trained on the feed: expected goals (xG) of a shot, and the outcome of a match in play.

Each has three steps: build examples with `features`, `label` and `split`; fit a standard Spark ML model, which
can be saved and loaded, on the TRAIN split; and generate predictions for all examples.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, log1p, to_date, when

from pitchwire.domain.events import CARD_TYPES, GOAL_TYPES, SHOT_TYPES, SIDES
from pitchwire.domain.schemas import BODY_PART, GOAL_TYPE
from pitchwire.functions.columns import map_lookup, sql_literal
from pitchwire.functions.events import (
    goal_angle,
    goal_distance,
    is_side,
    is_event_type,
    is_on_pitch,
)
from pitchwire.functions.json_fields import JsonField, integer, number, text
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.running import count, last_non_null, running
from pitchwire.plans.match_state import MATCH, pitch_order, scores
from pitchwire.session import cached

# Train/test cutoff: models are trained on data before this date and tested on the rest.
TEST_FROM = date(2025, 11, 1)
DECISIVE_TYPES = ("KICK_OFF", *GOAL_TYPES, "RED_CARD", "HALF_TIME")
OUTCOMES = ("HOME", "DRAW", "AWAY")
# Ninety minutes plus typical added time.
PLAYED_MINUTES = 94


def shot_examples(events: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Build distance, angle and shot-type features for shots with valid coordinates, labelled with the feed's xG."""
    shots = select_deduplicated_events(
        events,
        "event_type",
        "occurred_at",
        where=is_event_type(*SHOT_TYPES),
        x=number("coordinates.x"),
        y=number("coordinates.y"),
        label=number("expected_goals"),
        goal_type=text("goal_type"),
        body_part=text("body_part"),
    ).filter(is_on_pitch())
    categories = {
        "event_type": ["PENALTY_MISSED"],
        "goal_type": GOAL_TYPE.choices,
        "body_part": BODY_PART.choices,
    }
    one_hot_exprs = [
        f"cast({column} <=> '{value}' AS double)"
        for column, values in categories.items()
        for value in values
    ]
    features = array(
        goal_distance(), log1p(goal_distance()), goal_angle(), *map(expr, one_hot_exprs)
    )
    return shots.withColumn(
        "label", expr("if(label BETWEEN 0 AND 1, label, NULL)")
    ).select(
        "event_id",
        _split("occurred_at", test_from),
        "label",
        array_to_vector(features).alias("features"),
    )


def fit_xg_model(examples: DataFrame) -> Transformer:
    """Fit a logistic regression on `shot_examples`.

    If all training labels are equal, the model predicts that constant. With no training labels, it predicts null.
    """
    with cached(
        examples.filter("split = 'TRAIN'").select("label", "features")
    ) as training:
        min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return SQLTransformer(
                statement=f"SELECT *, double({sql_literal(min_label)}) AS prediction FROM __THIS__"
            )
        return GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3
        ).fit(training)


def predict_xg(examples: DataFrame, model: Transformer) -> DataFrame:
    return model.transform(examples).selectExpr(
        "event_id", "split", "label", "prediction AS predicted_xg"
    )


def match_situations(
    events: DataFrame, event_types: tuple[str, ...], **fields: JsonField
) -> DataFrame:
    """Return events of the given types with the running score, card counts and `time_left` fraction derived from them."""
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        "occurred_at",
        where=is_event_type(*event_types),
        side=text("team.side"),
        awarded_side=text("team_awarded.side"),
        **fields,
        minute=integer("match_minute"),
    )
    situations = running(
        facts,
        MATCH,
        pitch_order(),
        **scores(),
        **{
            f"{name}_reds": count(is_event_type("RED_CARD") & is_side(side))
            for name, side in SIDES.items()
        },
        cards=count(is_event_type(*CARD_TYPES)),
        minute=last_non_null(expr("if(minute >= 0, minute, NULL)")),
    )
    return situations.withColumn(
        "time_left", expr(f"1 - least(coalesce(minute, 0), 90) / {PLAYED_MINUTES}")
    )


def situation_examples(
    events: DataFrame, fixtures: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Build features from the lead, red cards and time left after each decisive event, labelled with the result."""
    label_sql = """if(status = 'FINISHED', CASE WHEN home_score > away_score THEN 'HOME'
                  WHEN home_score = away_score THEN 'DRAW' WHEN home_score < away_score THEN 'AWAY' END, NULL)"""
    results = fixtures.withColumn("label", expr(label_sql)).select(
        "match_id", "label", _split("scheduled_at", test_from)
    )
    situations = match_situations(events, DECISIVE_TYPES).selectExpr(
        "event_id",
        "match_id",
        "home_score - away_score AS goal_diff",
        "greatest(least(home_score - away_score, 3), -3) AS lead",
        "greatest(least(away_reds - home_reds, 2), -2) AS extra_players",
        "time_left",
    )
    labelled = situations.join(results, "match_id")
    return labelled.select(
        "event_id", "match_id", "goal_diff", "label", "split", _situation_features()
    )


def fit_outcome_model(examples: DataFrame) -> Transformer:
    """Fit a multinomial logistic regression on `situation_examples`.

    Identical examples are first aggregated into weighted rows: a few thousand at most, regardless of match count.
    """
    weighted_examples = (
        examples.filter("split = 'TRAIN'").groupBy("features", "label").count()
    )
    # Smooth with one synthetic kick-off per outcome so every probability stays positive, even for unseen outcomes.
    kick_off = examples.sparkSession.sql(
        "SELECT 0 AS lead, 0 AS extra_players, 1D AS time_left"
    )
    prior = kick_off.select(_situation_features(), explode(lit(list(OUTCOMES))), lit(1))
    label_index = map_lookup(
        "label", {name: index for index, name in enumerate(OUTCOMES)}
    )
    with cached(
        weighted_examples.union(prior).withColumn("outcome", label_index)
    ) as training:
        regression = LogisticRegression(
            family="multinomial",
            labelCol="outcome",
            weightCol="count",
            regParam=0.02,
            tol=1e-4,
        )
        return regression.fit(training)


def predict_outcomes(examples: DataFrame, model: Transformer) -> DataFrame:
    probabilities = vector_to_array(col("probability"))
    return model.transform(examples).select(
        *(name for name in examples.columns if name != "features"),
        *(
            probabilities[index].alias(f"p_{name.lower()}")
            for index, name in enumerate(OUTCOMES)
        ),
    )


def _situation_features() -> Column:
    """Build the feature vector, weighting the lead more heavily as the time left decreases."""
    features_sql = """array(lead, lead / sqrt(time_left + 0.1), abs(lead) / sqrt(time_left + 0.1),
                        if(lead = 0, 1 - time_left, 0), extra_players * time_left)"""
    return array_to_vector(expr(features_sql)).alias("features")


def _split(timestamp_col: str, test_from: date) -> Column:
    split = when(col("label").isNull(), "SCORE").when(
        to_date(timestamp_col) < lit(test_from), "TRAIN"
    )
    return split.otherwise("TEST").alias("split")
