"""Regression of heat index on temperature and humidity, trained on the network's own readings."""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.times import to_timestamp_column
from gaugehouse.operators.quantiles import exact_medians
from gaugehouse.operators.weather import pivot_readings
from gaugehouse.sources.scratch import materialize

_FEATURES = ["temperature", "humidity"]
_LABEL = "heat_index"
# Values more than this many median absolute deviations (MADs) from the median are outliers.
_OUTLIER_THRESHOLD = 10
# Minimum MAD, in each column's unit, so the bounds do not collapse in near-constant weather.
_MIN_DEVIATION = {"temperature": 1.0, "humidity": 4.0, _LABEL: 2.0, "residual": 0.1}

Bounds = dict[str, tuple[float, float]]


def _medians(df: DataFrame, exprs: dict[str, Column]) -> dict[str, float]:
    """Return each expression's exact median to the thousandth, or an empty dict for empty input."""
    scaled_cols = (
        F.rint(expr * 1000).cast("bigint").alias(name) for name, expr in exprs.items()
    )
    unpivoted = df.select(*scaled_cols).unpivot([], list(exprs), "name", "amount")
    median_rows = exact_medians(unpivoted, ["name"], F.col("amount")).collect()
    return {row.name: row.median / 1000 for row in median_rows}


def _outlier_bounds(df: DataFrame, columns: list[str]) -> Bounds:
    """Return MAD-based bounds per column, assuming fewer than half of its values are outliers."""
    medians = _medians(df, {name: F.col(name) for name in columns})
    deviations = medians and _medians(
        df, {n: F.abs(F.col(n) - medians[n]) for n in columns}
    )
    margins = {
        name: _OUTLIER_THRESHOLD * max(deviations[name], _MIN_DEVIATION[name])
        for name in medians
    }
    return {
        name: (median - margins[name], median + margins[name])
        for name, median in medians.items()
    }


def _filter_outliers(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Return the rows within all bounds, or the unfiltered input if no row qualifies."""
    inliers = df
    for name, (low, high) in bounds.items():
        inliers = inliers.filter(F.col(name).cast("double").between(low, high))
    return df if inliers.isEmpty() else inliers


def _quadratic_terms(bounds: Bounds) -> dict[str, Column]:
    """Build degree-2 polynomial features, clipping inputs to ``bounds`` to limit extrapolation."""

    def clip_and_scale(name: str) -> Column:
        low, high = bounds[name]
        clipped = F.least(
            F.greatest(F.col(name).cast("double"), F.lit(low)), F.lit(high)
        )
        return (clipped - (low + high) / 2) / (high - low)

    t, h = map(clip_and_scale, _FEATURES)
    return {"t": t, "h": h, "tt": t * t, "th": t * h, "hh": h * h}


def _fit_least_squares(df: DataFrame, terms: dict[str, Column]) -> Column:
    assembler = VectorAssembler(inputCols=list(terms), outputCol="features")
    regression = LinearRegression(labelCol=_LABEL, solver="normal", regParam=1e-4)
    model = regression.fit(assembler.transform(df.withColumns(terms)))
    weighted_terms = zip(
        model.coefficients.toArray().tolist(), terms.values(), strict=True
    )
    return model.intercept + sum(weight * term for weight, term in weighted_terms)


def fit(training_data: DataFrame) -> Column:
    """Fit the model and return a prediction expression over ``temperature`` and ``humidity``.

    Fits without outliers, then refits without large-residual rows too. Predicts null for empty input.
    """
    bounds = _outlier_bounds(training_data, [*_FEATURES, _LABEL])
    if not bounds:
        return F.lit(None).cast("double")
    inliers = _filter_outliers(training_data, bounds)
    terms = _quadratic_terms(bounds)
    with_residuals = inliers.withColumn(
        "residual", F.col(_LABEL) - _fit_least_squares(inliers, terms)
    )
    return _fit_least_squares(
        _filter_outliers(with_residuals, _outlier_bounds(with_residuals, ["residual"])),
        terms,
    )


def estimate_heat_index(readings: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on observations before ``train_cutoff`` and predict the heat index for the rest."""
    model_readings = readings.filter(F.col("parameter").isin(*_FEATURES, "heat-index"))
    pivoted = pivot_readings(model_readings).select(
        "site_id", "observed_at", *_FEATURES, _LABEL
    )
    examples = materialize(pivoted.dropna(subset=_FEATURES), "examples")
    is_training = F.col("observed_at") < to_timestamp_column(train_cutoff)
    prediction = fit(examples.filter(is_training & F.isnotnull(_LABEL)))
    return examples.filter(~is_training).withColumn("predicted", prediction)
