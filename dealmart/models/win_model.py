"""Logistic regression that predicts deal wins from business line, source, type and size.

Features are limited to what is known while a deal is open. Training data is pre-aggregated by
feature combination, so the optimiser sees a few thousand weighted rows regardless of deal count.
Categorical features are hashed, so null and unseen values can be scored without a vocabulary.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dealmart.common import frames
from dealmart.common.scratch import materialize

_CATEGORICAL_COLUMNS = ("pipeline", "lead_source", "opportunity_type")

# Columns required from the deals view.
DEAL_COLUMNS = (
    "id",
    "is_won",
    "is_open",
    "closing_date",
    "amount_inr",
    *_CATEGORICAL_COLUMNS,
)

_IS_PRICED = "amount_inr > 0 AND amount_inr < double('inf')"
# Deal size is log10-scaled, centred on a typical deal of three lakh, and rounded to 0.1.
_FEATURE_EXPRESSIONS = {
    **{
        name: f"coalesce(concat('is ', {name}), 'missing')"
        for name in _CATEGORICAL_COLUMNS
    },
    "magnitude": f"IF({_IS_PRICED}, round(log10(amount_inr) - 5.5, 1), 0D)",
    "unpriced": f"IF({_IS_PRICED}, 0D, 1D)",
}
_NUM_HASH_FEATURES = 2**14
# A Gaussian prior on each coefficient shrinks rare categories towards the overall win rate.
_PRIOR_VARIANCE = 0.5
_TOLERANCE = 1e-4


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(_FEATURE_EXPRESSIONS),
        outputCol="features",
    )
    return hasher.transform(df)


def score_deals(deals: DataFrame, train_before: date) -> DataFrame:
    """Train on deals closed before `train_before`, then score open deals and those closed since.

    `is_won` is the true label for held-out deals and null for open deals.
    """
    feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items())
    deals = materialize(
        deals.selectExpr("id", "is_won", "is_open", "closing_date", *feature_exprs)
    )
    is_closed = col("is_open") == 0
    is_before_cutoff = col("closing_date") < train_before
    training_deals = deals.filter(is_closed & is_before_cutoff)
    training_counts = materialize(
        frames.count_by(training_deals, "is_won", *_FEATURE_EXPRESSIONS, name="deals")
    )
    deals_to_score = deals.filter(
        ~is_closed | (is_closed & ~is_before_cutoff)
    ).selectExpr(
        "id AS deal_id",
        "IF(is_open = 0, is_won, NULL) AS is_won",
        *_FEATURE_EXPRESSIONS,
    )

    num_deals, num_won = (
        training_counts.selectExpr("sum(deals)", "sum(deals * is_won)")
        .fillna(0)
        .first()
    )
    if num_won in (0, num_deals):
        return deals_to_score.select(
            "deal_id", "is_won", lit((num_won + 1) / (num_deals + 2)).alias("win_score")
        )

    model = LogisticRegression(
        labelCol="is_won",
        weightCol="deals",
        regParam=1 / (_PRIOR_VARIANCE * num_deals),
        standardization=False,
        tol=_TOLERANCE,
    ).fit(
        _hash_features(training_counts.sortWithinPartitions(*training_counts.columns))
    )
    win_probability = vector_to_array("probability")[1]
    return model.transform(_hash_features(deals_to_score)).select(
        "deal_id", "is_won", win_probability.alias("win_score")
    )
