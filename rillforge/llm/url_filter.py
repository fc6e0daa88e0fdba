"""Allow or block URLs by rule, falling back to a character-level model when no rule matches.

The model scores a URL by its likelihood ratio between blocked and allowed URLs. Unless the caller
supplies a model, one is trained on all rule-labelled URLs, generalizing the rules to the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.llm.frames import lower_ascii
from rillforge.llm.markov import RatioModel, StoredRatioModel, fit_stored_ratio_model

ALLOW, BLOCK = "allow", "block"
MODEL_ORDER = 5

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def fit_url_model(labelled: DataFrame, order: int = MODEL_ORDER) -> StoredRatioModel:
    """Fit a model on all rows with a ``url`` and a ``verdict``; blocked URLs get a high ratio."""
    is_blocked = (F.col("verdict") == BLOCK).alias("flagged")
    return fit_stored_ratio_model(
        labelled.select(_spelling().alias("text"), is_blocked), order
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: RatioModel | StoredRatioModel | None = None,
    max_block_probability: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The longest matching rule applies, with ties going to the first. If none matches, a ``url`` is
    blocked if its calibrated probability exceeds ``max_block_probability``. A URL without ``://``
    has an empty host and path, and null is treated as the empty URL. Without training data, every
    probability is 0.5. Every row gets its own verdict, duplicate rows each count in training, and
    existing output columns are replaced.
    """
    labelled = apply_rules(pages, rules)
    model = model or fit_url_model(labelled)
    probability = 1 / (1 + F.exp(-model.log_odds(F.col("log_ratio"))))
    model_verdict = F.when(
        F.col("block_probability") > max_block_probability, BLOCK
    ).otherwise(ALLOW)
    return (
        model.with_ratio(labelled, "log_ratio", _spelling())
        .withColumn("block_probability", probability)
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``; the last two are null if no rule matches."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matching_rule_field(field: str) -> Column:
        matches = (
            F.when(r.fits(F.col("host"), F.col("path")), getattr(r, field))
            for r in sorted_rules
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))

    return pages.withColumns({"host": lower_ascii(host), "path": path}).withColumns(
        {
            "rule": get_matching_rule_field("name"),
            "verdict": get_matching_rule_field("verdict"),
        }
    )


def _spelling() -> Column:
    return lower_ascii(F.col("url"))
