"""Validate batch and streaming DataFrames against an input form's field constraints."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.functions.values import (
    is_blank,
    names_where,
    nan_to_null,
    make_struct,
    explode_structs,
)


@dataclass(frozen=True)
class OneOf:
    """Require an exact match with one of the allowed values."""

    values: tuple

    def admits(self, value: Column) -> Column:
        return value.isin(*self.values)


@dataclass(frozen=True)
class Within:
    """Require a value within an inclusive range."""

    low: float = -math.inf
    high: float = math.inf

    def admits(self, value: Column) -> Column:
        return value.between(self.low, self.high)


@dataclass(frozen=True)
class NotBlank:
    """Require at least one non-whitespace character."""

    def admits(self, value: Column) -> Column:
        return ~is_blank(value)


Rules = Mapping[str, OneOf | Within | NotBlank]

FLAG = OneOf((0, 1))
NOT_NEGATIVE = Within(0)

MISSING = "missing"
OUT_OF_DOMAIN = "out_of_domain"


def _violation_exprs(df: DataFrame, rules: Rules) -> dict[str, Column]:
    """Map each validated column to an expression for its violation type, or null if valid."""
    exprs = {}
    for name, rule in rules.items():
        value = nan_to_null(df, name)
        exprs[name] = F.when(F.isnull(value), MISSING).when(
            ~rule.admits(value), OUT_OF_DOMAIN
        )
    return exprs


def with_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``violations``, listing the columns with missing or invalid values in rule order."""
    has_violation = {
        name: F.isnotnull(expr) for name, expr in _violation_exprs(df, rules).items()
    }
    return df.withColumn("violations", names_where(has_violation))


def list_violations(df: DataFrame, rules: Rules, key_col: str) -> DataFrame:
    """Return one row per violation, with its key, ``column_name`` and ``problem``."""
    structs = [
        make_struct(column_name=F.lit(name), problem=expr)
        for name, expr in _violation_exprs(df, rules).items()
    ]
    return df.select(key_col, explode_structs(structs)).filter(F.isnotnull("problem"))


def count_violations(df: DataFrame, rules: Rules, key_col: str) -> DataFrame:
    """Return passed, missing and invalid counts and the first failing key per validated column."""
    summaries = [
        make_struct(
            column_name=F.lit(name),
            passed_count=F.count("*") - F.count(name),
            missing_count=F.count_if(F.col(name) == MISSING),
            invalid_count=F.count_if(F.col(name) == OUT_OF_DOMAIN),
            first_bad_row=F.min(F.when(F.isnotnull(name), F.col(key_col))),
        )
        for name in rules
    ]
    violations = df.withColumns(_violation_exprs(df, rules))
    return violations.agg(F.array(*summaries).alias("columns")).select(
        F.inline("columns")
    )
