"""Predict missing weapon types from the weapons that are already labelled.

The model is a decision list (Yarowsky, 1994). Each feature, either a name token or a binned measurement,
is a rule that predicts its most frequent type, and a weapon's most reliable rule gives the prediction.
The model consists only of counts, so training is one aggregation and exact leave-one-out prediction just
subtracts the weapon's own example. The cost per weapon is independent of the number of types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagestrata.operators.joins import lookup_join
from pagestrata.operators.ordering import first_per_key
from pagestrata.scratch import materialize
from pagestrata.sqltext import quote, sql

MEASUREMENT_COLUMNS = (
    "caliber",
    "capacity",
    "length",
    "barrel_length",
    "weight",
    "range_value",
    "muzzle_velocity",
)
# Conversion factors, grouped by base unit. Units not listed here are left unconverted.
UNIT_CONVERSIONS = {
    "m": {
        "mm": 0.001,
        "cm": 0.01,
        "in": 0.0254,
        "ft": 0.3048,
        "yd": 0.9144,
        "km": 1000,
    },
    "kg": {"g": 0.001, "oz": 0.02835, "lb": 0.4536, "t": 1000},
    "m/s": {"km/h": 0.2778, "ft/s": 0.3048},
}
_BINS_PER_DOUBLING = 4
# Additive smoothing: this many misses are added to every rule to down-weight rare features.
_SMOOTHING_PSEUDOCOUNT = 3

_QUANTITY_PATTERN = quote(r"([0-9][0-9,]*(?:\.[0-9]+)?)[\s\p{Z}]*([\p{L}/]*)")
_WORD_PATTERN = quote(r"\p{L}+")


def predict_weapon_types(weapons: DataFrame) -> DataFrame:
    """Return ``seq``, ``weapon_type``, ``predicted_type`` and ``confidence`` for each silver weapon.

    Rows with the same ``link_key`` are treated as one weapon. Its first labelled row is its only
    training example, and that example is held out when predicting the weapon's labelled rows.
    """
    featurized = materialize(
        weapons.selectExpr(
            "seq",
            "weapon_type",
            "IF(link_key = '', concat('row ', seq), concat('link ', link_key)) AS weapon",
            f"{_features_expr()} AS features",
        )
    )
    examples = first_per_key(
        featurized.filter("weapon_type IS NOT NULL"), ["weapon"], "seq"
    )
    examples = materialize(
        examples.selectExpr("weapon", "weapon_type AS type", "features AS seen")
    )
    exploded_features = lookup_join(featurized, examples, ["weapon"]).selectExpr(
        "seq",
        "weapon_type",
        """inline(transform(features, feature -> named_struct('feature', feature, 'own_type',
               IF(weapon_type IS NOT NULL AND array_contains(seen, feature), type, NULL))))""",
    )
    leave_one_out_exprs = [
        f"named_struct('hits', {rank}.hits - int({rank}.type <=> own_type), 'type', {rank}.type)"
        for rank in ("best", "second")
    ]
    return sql(
        f"""
        SELECT seq, weapon_type, rule.type AS predicted_type,
               coalesce(rule.reliability, 0) AS confidence
        FROM (SELECT seq, weapon_type,
                     max(struct(is_specific, leader.hits / (tries + {_SMOOTHING_PSEUDOCOUNT}) AS reliability,
                                leader.type))
                         FILTER (WHERE leader.hits > 0) AS rule
              FROM (SELECT seq, weapon_type, greatest({", ".join(leave_one_out_exprs)}) AS leader,
                           total - int(own_type IS NOT NULL) AS tries, feature != '' AS is_specific
                    FROM $asked)
              GROUP BY seq, weapon_type)
        """,
        asked=lookup_join(
            exploded_features, materialize(_learn_rules(examples)), ["feature"]
        ),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled weapon count, the accuracy and the majority-class baseline."""
    return sql(
        """
        SELECT coalesce(sum(size), 0) AS labelled, sum(hits) / sum(size) AS accuracy,
               max(size) / sum(size) AS commonest_share
        FROM (SELECT count(*) AS size, count_if(predicted_type = weapon_type) AS hits
              FROM $rows WHERE weapon_type IS NOT NULL GROUP BY weapon_type)
        """,
        rows=predictions,
    )


def _learn_rules(examples: DataFrame) -> DataFrame:
    """Return each feature's ``total`` example count and its two most frequent types with their ``hits``.

    Two types are enough: holding out one example can only promote ``second`` over ``best``.
    """
    type_counts = sql(
        """SELECT feature, struct(count(*) AS hits, type) AS counted
           FROM $examples LATERAL VIEW explode(seen) AS feature GROUP BY feature, type""",
        examples=examples,
    )
    top_types = sql(
        "SELECT feature, max(counted) AS best FROM $counts GROUP BY ALL",
        counts=type_counts,
    )
    return sql(
        """SELECT feature, best, max(counted) FILTER (WHERE counted != best) AS second,
                  sum(counted.hits) AS total
           FROM $counts GROUP BY feature, best""",
        counts=lookup_join(type_counts, top_types, ["feature"]),
    )


def _features_expr() -> str:
    """Return a SQL expression for a weapon's distinct features, always including ``''`` for the fallback rule."""
    name_tokens = (
        f"regexp_extract_all(lower(coalesce(full_name, '')), {_WORD_PATTERN}, 0)"
    )
    size_features = ", ".join(
        f"coalesce({_size_feature_expr(column)}, '')" for column in MEASUREMENT_COLUMNS
    )
    return f"array_union(array('', {size_features}), {name_tokens})"


def _size_feature_expr(column: str) -> str:
    """Return a SQL expression that encodes a measurement as its column name, base unit and log-scale bin."""
    number = f"try_cast(replace(regexp_extract({column}, {_QUANTITY_PATTERN}, 1), ',', '') AS DOUBLE)"
    unit = f"lower(regexp_extract({column}, {_QUANTITY_PATTERN}, 2))"
    conversions = [
        (quote(name), base, factor)
        for base in UNIT_CONVERSIONS
        for name, factor in UNIT_CONVERSIONS[base].items()
    ]
    base_units = ", ".join(f"{name}, {quote(base)}" for name, base, _ in conversions)
    factors = ", ".join(f"{name}, {factor}D" for name, _, factor in conversions)
    return f"""concat({quote(f"{column} ")}, coalesce(map({base_units})[{unit}], {unit}), ' ',
        floor({_BINS_PER_DOUBLING} * log2({number} * coalesce(map({factors})[{unit}], 1))))"""
