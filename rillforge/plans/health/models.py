"""Models that predict mortality and burden from income, education, doctors and access to care."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.errors import UnderdeterminedFit
from rillforge.functions.values import is_blank
from rillforge.ml.explanations import coefficients
from rillforge.ml.models import Model, fit_model
from rillforge.ml.scoring import Endpoint
from rillforge.ml.specs import LEAST_SQUARES, REGRESSION_FOREST, Features, ModelSpec
from rillforge.ml.store import ModelStore
from rillforge.operators.regression import LeastSquares
from rillforge.plans.health.analytics import deduplicate_reports, is_valid_outcome
from rillforge.plans.health.schema import FACTORS, REPORT
from rillforge.sources.scratch import materialize

# Leave features unscaled so the coefficients stay in the original units.
_FEATURES = Features(numeric=FACTORS, scaled=False)

MORTALITY = ModelSpec("mortality", LEAST_SQUARES, _FEATURES, "mortality_rate")
DALYS = ModelSpec("dalys", REGRESSION_FOREST, _FEATURES, "dalys", seed=42)

MORTALITY_ENDPOINT = Endpoint(
    "mortality", REPORT.only(*FACTORS), MORTALITY, "predicted_mortality_rate"
)
ENDPOINTS = (MORTALITY_ENDPOINT,)


def prepare_training_reports(stats: DataFrame, spec: ModelSpec) -> DataFrame:
    """Filter and deduplicate training reports, materializing them for repeated scans in fitting."""
    valid = stats.filter(is_valid_outcome(spec.label) & spec.is_usable())
    return materialize(deduplicate_reports(valid, "country", *FACTORS, spec.label))


def train_mortality(reports: DataFrame, store: ModelStore) -> DataFrame:
    """Fit and save the mortality model, and return its coefficients and training RMSE.

    Raises ``UnderdeterminedFit`` if there is no unique solution, since the coefficients would be
    misleading.
    """
    regression = LeastSquares(FACTORS, MORTALITY.label)
    fit = regression.solve(regression.moments(reports, by=[])).first()
    if not fit.determined:
        raise UnderdeterminedFit(
            f"{fit.n} complete reports do not separate the effects of {FACTORS}"
        )
    model = fit_model(reports, MORTALITY)
    store.save(store.next_version(), [model])
    return coefficients(reports.sparkSession, model).withColumns(
        {"train_rows": F.lit(fit.n).cast("bigint"), "rmse": F.lit(fit.rmse)}
    )


def mortality_gap(reports: DataFrame, model: Model) -> DataFrame:
    """Compute observed mortality, predicted mortality and their ratio for each country."""
    country = F.when(~is_blank(F.col("country")), F.col("country"))
    return (
        model.predict(reports)
        .groupBy(country.alias("country"))
        .agg(
            F.count("*").alias("report_count"),
            F.avg("mortality_rate").alias("observed_rate"),
            F.avg("prediction").alias("expected_rate"),
        )
        .withColumn("gap_ratio", F.try_divide("observed_rate", "expected_rate"))
    )
