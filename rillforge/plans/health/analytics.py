"""Aggregate disease reports into tables for the dashboard's maps, rankings and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillforge.functions.values import (
    all_finite,
    is_blank,
    is_finite,
    make_struct,
    explode_structs,
)
from rillforge.operators.ordering import top_rows
from rillforge.operators.regression import LeastSquares
from rillforge.operators.summaries import correlations
from rillforge.plans.health.layers import aggregate_burden, enrich
from rillforge.plans.health.schema import FACTORS, OUTCOMES, RULES
from rillforge.sources.scratch import materialize

# Minimum number of complete reports required to fit a per-disease regression.
MIN_REPORTS_PER_FIT = 50


def is_valid_outcome(outcome: str) -> Column:
    """Check that a report's outcome is finite and within its valid range."""
    return RULES[outcome].admits(F.col(outcome)) & is_finite(F.col(outcome))


def deduplicate_reports(stats_df: DataFrame, *columns: str) -> DataFrame:
    """Trim country and disease, then return distinct rows of ``record_id`` and ``columns``.

    Overlapping exports produce exact duplicates, so only the required columns need to be shuffled.
    """
    trimmed_df = stats_df.withColumns(
        {name: F.trim(name) for name in ("country", "disease")}
    )
    return trimmed_df.select("record_id", *columns).distinct()


def _valid_reports(stats_df: DataFrame, *columns: str) -> DataFrame:
    valid_df = stats_df.filter(
        is_valid_outcome("mortality_rate") & is_valid_outcome("dalys")
    )
    return deduplicate_reports(valid_df, *columns)


def _is_not_blank(column: str) -> Column:
    return ~is_blank(F.col(column))


def income_disparity(stats_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Compute mean outcomes by income group and disease class.

    ``mortality_ratio`` is relative to the high-income group for the same disease class.
    """
    country_totals_df = (
        _valid_reports(stats_df, "country", "disease_class", *OUTCOMES)
        .groupBy("country", "disease_class")
        .agg(
            F.count("*").alias("reports"),
            *(F.sum(name).alias(name) for name in OUTCOMES),
        )
    )
    high_income_mortality = F.when(
        F.col("income_group") == "high", F.col("avg_mortality_rate")
    )
    # Each disease class has one row per income group, so max() picks the only high-income value.
    benchmark = F.max(high_income_mortality).over(Window.partitionBy("disease_class"))
    return (
        enrich(country_totals_df, countries_df)
        .groupBy("income_group", "disease_class")
        .agg(
            F.sum("reports").alias("report_count"),
            F.count_if(_is_not_blank("country")).alias("country_count"),
            (F.sum("mortality_rate") / F.sum("reports")).alias("avg_mortality_rate"),
            (F.sum("dalys") / F.sum("reports")).alias("avg_dalys"),
        )
        .withColumn("mortality_ratio", F.try_divide("avg_mortality_rate", benchmark))
    )


def double_burden(stats_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Sum communicable and noncommunicable DALYs for every country in ``countries_df``."""
    disease_classes = ("communicable", "noncommunicable")
    dalys_sums = [
        F.sum(F.when(F.col("disease_class") == name, F.col("dalys"))).alias(
            f"{name}_dalys"
        )
        for name in disease_classes
    ]
    country_totals_df = (
        _valid_reports(stats_df, "country", "disease_class", "dalys")
        .filter(F.col("disease_class").isin(*disease_classes))
        .groupBy("country")
        .agg(F.count("*").alias("report_count"), *dalys_sums)
    )
    share = F.expr(
        "try_divide(communicable_dalys, communicable_dalys + noncommunicable_dalys)"
    )
    joined_df = countries_df.join(country_totals_df, "country", "left").fillna(0)
    return joined_df.withColumn("communicable_share", share)


def top_diseases(stats_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each country's top ``k`` diseases by DALYs, with their share of the country total."""
    totals_df = (
        _valid_reports(stats_df, "country", "disease", "dalys")
        .filter(_is_not_blank("country") & _is_not_blank("disease"))
        .groupBy("country", "disease")
        .agg(F.sum("dalys").alias("total_dalys"))
    )
    country_totals_df = totals_df.groupBy("country").agg(
        F.sum("total_dalys").alias("country_dalys")
    )
    share = F.try_divide("total_dalys", "country_dalys").alias("dalys_share")
    return (
        top_rows(totals_df, [F.desc("total_dalys"), "disease"], k, within=["country"])
        .join(country_totals_df, "country")
        .select("country", "place", "disease", "total_dalys", share)
    )


def yearly_trend(stats_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Aggregate burden by region, disease and year, adding the prior calendar year's mortality."""
    reports_df = _valid_reports(
        stats_df, "country", "disease", "report_year", *OUTCOMES
    ).filter(_is_not_blank("disease") & F.isnotnull("report_year"))
    yearly_df = aggregate_burden(
        enrich(reports_df, countries_df), ["world_region", "disease", "report_year"]
    )
    # Each window partition has one row per year, so max() picks the only prior-year value.
    series_window = Window.partitionBy("world_region", "disease")
    prior_year_window = series_window.orderBy(
        F.col("report_year").cast("bigint")
    ).rangeBetween(-1, -1)
    prior_rate = F.max("avg_mortality_rate").over(prior_year_window)
    return yearly_df.drop("first_year", "last_year").withColumn(
        "prior_mortality_rate", prior_rate
    )


def _reports_with_factors(stats_df: DataFrame) -> DataFrame:
    return _valid_reports(stats_df, "disease", *FACTORS, *OUTCOMES).filter(
        _is_not_blank("disease")
    )


def factor_correlations(stats_df: DataFrame) -> DataFrame:
    """Compute pairwise correlations between factors and outcomes for each disease."""
    return correlations(_reports_with_factors(stats_df), ["disease"], FACTORS, OUTCOMES)


def factor_effects(
    stats_df: DataFrame, min_reports: int = MIN_REPORTS_PER_FIT
) -> DataFrame:
    """Regress each outcome on all factors per disease, returning coefficients in original units.

    Diseases with too few complete reports or no unique least-squares solution are excluded.
    """
    regression = LeastSquares(FACTORS, "value")
    outcomes_df = _reports_with_factors(stats_df).unpivot(
        ["disease", *FACTORS], [*OUTCOMES], "outcome", "value"
    )
    moments_df = regression.moments(outcomes_df, ["disease", "outcome"]).filter(
        F.col("n") >= min_reports
    )
    terms = [make_struct(term=F.lit("intercept"), coefficient=F.col("intercept"))] + [
        make_struct(term=F.lit(factor), coefficient=F.get("slopes", index))
        for index, factor in enumerate(FACTORS)
    ]
    return (
        regression.solve(moments_df)
        .filter("determined")
        .select(
            "disease",
            "outcome",
            explode_structs(terms),
            F.col("n").alias("report_count"),
            "r_squared",
        )
    )


def gap_attribution(stats_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Decompose each country's gap from the high-income baseline into factor terms and a residual.

    A factor's ``contribution`` is its coefficient, fitted on all known countries' reports, times
    the difference in its means. The result is empty if there are no high-income reports or the
    regression has no unique solution.
    """
    reports_df = _valid_reports(
        stats_df.filter(all_finite(FACTORS)), "country", *FACTORS, *OUTCOMES
    )
    outcomes_df = materialize(reports_df.join(countries_df, "country")).unpivot(
        ["country", "income_group", *FACTORS], [*OUTCOMES], "outcome", "value"
    )
    regression = LeastSquares(FACTORS, "value")
    fits_df = regression.solve(regression.moments(outcomes_df, ["outcome"])).filter(
        "determined"
    )
    means = F.struct(*(F.avg(name).alias(name) for name in (*FACTORS, "value")))
    is_high_income = F.col("income_group").eqNullSafe("high")
    baselines_df = (
        outcomes_df.filter(is_high_income)
        .groupBy("outcome")
        .agg(means.alias("baseline"))
    )

    def compute_gap(name: str) -> Column:
        return F.col("own")[name] - F.col("baseline")[name]

    contributions = {
        name: F.get("slopes", i) * compute_gap(name) for i, name in enumerate(FACTORS)
    }
    contributions["unexplained"] = compute_gap("value") - sum(contributions.values())
    terms = explode_structs(
        make_struct(term=F.lit(name), contribution=expr)
        for name, expr in contributions.items()
    )
    return (
        outcomes_df.filter(~is_high_income)
        .groupBy("country", "income_group", "outcome")
        .agg(F.count("*").alias("report_count"), means.alias("own"))
        .join(materialize(fits_df.join(baselines_df, "outcome")), "outcome")
        .select("*", compute_gap("value").alias("outcome_gap"), terms)
        .select(
            "country",
            "outcome",
            "term",
            "income_group",
            "report_count",
            "outcome_gap",
            "contribution",
        )
    )
