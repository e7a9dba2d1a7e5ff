"""Predict which currently used procedures will have no transactions for a full year."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallygrid.functions.months import date_to_month_index
from tallygrid.operators.grid import build_sparse_year_rows, unpivot_nonzero_counts
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import checkpoint

# Volume, regularity, recency and trend of use in the two years before a cutoff.
_FEATURES = [
    "ln(n_last_year)",
    "ln(used_months)",
    "log1p(n_last_half)",
    "log1p(n_last_quarter)",
    "log1p(n_year_before)",
    "log1p(silent_months)",
    "ln(live_months)",
]


def score_dormancy(tables: Tables, first_month: date) -> DataFrame:
    """Score each procedure used in the year before `first_month` with its probability of no use in
    the following year. `went_dormant` is the observed outcome and does not affect the scores.

    The model is a logistic regression trained on the same cutoff in each earlier year.
    """
    examples = checkpoint(_build_examples(tables, date_to_month_index(first_month)))
    score_sql = _fit_scoring_sql(examples.filter("years_back > 0"))
    return examples.filter("years_back = 0").selectExpr(
        "proc_id", "n_last_year", "went_dormant", f"{score_sql} AS score"
    )


def _fit_scoring_sql(labelled: DataFrame) -> str:
    """Fit a model to labelled examples and return a SQL expression for the dormancy probability."""
    [(n_examples, n_dormant)] = labelled.selectExpr(
        "count(*)", "count_if(went_dormant)"
    ).collect()
    if not 0 < n_dormant < n_examples:
        # Training needs both classes. Fall back to the Poisson P(n = 0) at last year's rate.
        return "exp(-n_last_year)"
    training = labelled.select(
        array_to_vector(expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        expr("double(went_dormant) AS label"),
    )
    # With so few features, reweighted least squares (IRLS) needs far fewer passes than L-BFGS.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1 / n_examples, tol=1e-2
    )
    model = estimator.fit(training)
    weighted_features = zip(model.coefficients, _FEATURES, strict=True)
    terms = [f"{weight}D * {feature}" for weight, feature in weighted_features]
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def _build_examples(tables: Tables, cutoff: int) -> DataFrame:
    """Build one example per procedure and yearly cutoff (`years_back`) with use in the prior year.

    Each nonzero month contributes to three cutoffs: as the label, last year and the year before.
    Its `age` is in months: 0 for the month just before the cutoff, negative in the label period.
    """
    cells = (
        unpivot_nonzero_counts(build_sparse_year_rows(tables))
        .selectExpr("*", f"int(floor(({cutoff} - 1 - month) / 12)) AS own")
        .selectExpr("*", "explode(array(own - 1, own, own + 1)) AS years_back")
        .filter("years_back >= 0")
        .selectExpr("*", f"{cutoff} - 12 * years_back - 1 - month AS age")
    )

    def sum_by_age_sql(min_age: int, max_age: int) -> str:
        return f"sum(IF(age BETWEEN {min_age} AND {max_age}, n, 0))"

    examples = cells.groupBy("proc_id", "years_back").agg(
        expr(f"{sum_by_age_sql(0, 11)} AS n_last_year"),
        expr(f"{sum_by_age_sql(0, 5)} AS n_last_half"),
        expr(f"{sum_by_age_sql(0, 2)} AS n_last_quarter"),
        expr(f"{sum_by_age_sql(12, 23)} AS n_year_before"),
        expr("count_if(age BETWEEN 0 AND 11) AS used_months"),
        expr("min(IF(age >= 0, age, NULL)) AS silent_months"),
        expr(f"least({cutoff} - 12 * years_back - max(live_from), 24) AS live_months"),
        expr("min(age) >= 0 AS went_dormant"),
    )
    return examples.filter("n_last_year > 0")
