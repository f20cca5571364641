"""Train and apply logistic regression on hashed binary features with built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.expressions import bind_once, typed_literal, total

MAX_EXAMPLES = 50_000
TRAINING_STEPS = 14
_MOMENTUM = 0.8
_PSEUDO_COUNT = 4
_INTERCEPT = -1


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with one weight per hash bucket. Feature vectors are L2-normalised."""

    weights: tuple[float, ...]
    intercept: float = 0.0

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for an array of distinct bucket indices."""
        weights = typed_literal(self.weights, "array<double>")

        def compute_margin(buckets: Column) -> Column:
            l2_norm = F.sqrt(F.greatest(F.size(buckets), F.lit(1)))
            return (
                total(buckets, lambda bucket: weights[bucket]) / l2_norm
                + self.intercept
            )

        return 1 / (1 + F.exp(-bind_once(features, compute_margin)))


def _compute_weight_updates(
    examples: DataFrame, model: LogisticModel
) -> dict[int, float]:
    """Return the amount to subtract from the weight of each active bucket and ``_INTERCEPT``.

    A bucket's update is its gradient divided by a quarter of its row count, which bounds its
    contribution to the log loss curvature. A pseudo-count prevents overfitting on rare buckets.
    """
    error = model.probability(F.col("features")) - F.col("label").cast("double")
    scored = examples.select("features", error.alias("error"))
    exploded = scored.select(
        "*", F.explode(F.array_append("features", _INTERCEPT)).alias("bucket")
    )
    scale = F.when(F.col("bucket") == _INTERCEPT, 1.0).otherwise(
        4 / F.sqrt(F.size("features"))
    )
    update = F.sum(F.col("error") * scale) / (F.count("*") + _PSEUDO_COUNT)
    return dict(exploded.groupBy("bucket").agg(update).collect())


def fit_logistic(
    training_df: DataFrame,
    buckets: int,
    steps: int = TRAINING_STEPS,
    max_examples: int = MAX_EXAMPLES,
) -> LogisticModel:
    """Fit a model on ``features`` and a boolean ``label`` by Nesterov accelerated gradient descent.

    Up to ``max_examples`` rows are sampled by hash. Stopping after a fixed number of steps acts as
    regularisation. With no labelled rows, the model always predicts 0.5.
    """
    valid_df = training_df.select("features", "label").dropna()
    examples = (
        valid_df.orderBy(F.xxhash64("features", "label")).limit(max_examples).cache()
    )
    lookahead = weights = [0.0] * (buckets + 1)
    try:
        for _ in range(steps):
            new_weights, model = list(lookahead), LogisticModel(
                tuple(lookahead[:-1]), lookahead[_INTERCEPT]
            )
            for bucket, update in _compute_weight_updates(examples, model).items():
                new_weights[bucket] = round(lookahead[bucket] - update, 5)
            pairs = zip(new_weights, weights, strict=True)
            lookahead, weights = [
                round(new + _MOMENTUM * (new - old), 5) for new, old in pairs
            ], new_weights
    finally:
        examples.unpersist()
    return LogisticModel(tuple(weights[:-1]), weights[_INTERCEPT])
