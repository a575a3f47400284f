"""Small logistic regression failure models, trained with MLlib and scored as column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    exp,
    greatest,
    least,
    lit,
    percentile_approx,
    rint,
    signum,
)

from fabgauge.execution import materialize

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
MAX_Z_SCORE = 6.0
GRID_STEP = 0.05


def robust_scale(col: str) -> Column:
    """Aggregate `col` into approximate quartiles, which are robust to outliers such as typos."""
    return percentile_approx(col, [0.25, 0.5, 0.75])


def robust_z_score(col: str, quartiles: Column) -> Column:
    """Return a clipped z-score based on the median and IQR, or null if `quartiles` is null."""
    robust_stddev = greatest((quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(1e-12))
    z_score = (F.col(col) - quartiles[1]) / robust_stddev
    return signum(z_score) * least(F.abs(z_score), lit(MAX_Z_SCORE))


def fit_failure_probability(
    training_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Features are quantized to `GRID_STEP` and aggregated into weighted examples, so the data read
    by each optimizer iteration is bounded by the feature range rather than the row count. If a
    feature is null or training has only one class, the result is the smoothed overall failure rate.
    """
    quantized_features = array(
        *(rint(feature / GRID_STEP) * GRID_STEP for feature in features)
    )
    weighted_examples = materialize(
        training_df.groupBy(
            F.col(label_col).cast("double").alias("label"),
            quantized_features.alias("features"),
        )
        .agg(count("*").alias("weight"))
        .withColumn("features", array_to_vector("features"))
    )
    class_counts = dict(weighted_examples.groupBy("label").sum("weight").collect())
    base_rate = lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2))
    if len(class_counts) < 2:
        return base_rate
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
        weighted_examples
    )
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return coalesce(1 / (1 + exp(-sum(terms, lit(model.intercept)))), base_rate)
