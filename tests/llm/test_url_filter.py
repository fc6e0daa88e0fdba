"""Tests for URL filter rules and the character n-gram models used to classify URLs."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillforge.llm import markov
from rillforge.llm.arrays import TextArray
from rillforge.llm.frames import uniform
from rillforge.llm.markov import CALIBRATION_SHARE, fit_ratio_model, extract_ngrams
from rillforge.llm.policy import URL_RULES
from rillforge.llm.url_filter import fit_url_model, classify_urls
from rillforge.sources.tables import create_literal_df

MATCHED_URLS = {
    "https://A.Example.ORG/es/x?q#f": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://org/ES/": ("org", "/ES/", "org/", "allow"),
    "x://É.com/de/a://b\nc": ("É.com", "/de/a://b\nc", "com/de/", "block"),
    "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
}
UNMATCHED_URLS = {
    "http://example.org": ("example.org", ""),
    "http://example.org?/es/": ("example.org", ""),
    "http://example.org:80/": ("example.org:80", "/"),
    "http://borg/": ("borg", "/"),
    "example.org/es/": ("", ""),
    "http://a.net/" + "z" * 700_000: ("a.net", "/" + "z" * 700_000),
    "": ("", ""),
    None: ("", ""),
}


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    urls = [*MATCHED_URLS, *UNMATCHED_URLS, None]
    pages_df = create_literal_df(
        spark, [(url, 1, 2) for url in urls], "url string, host int, text int"
    )
    classified = classify_urls(pages_df, URL_RULES).collect()
    assert Counter(row.url for row in classified) == Counter(urls)
    for row in classified:
        model_fallback = (None, "block" if row.block_probability > 0.5 else "allow")
        expected = MATCHED_URLS.get(row.url) or (
            *UNMATCHED_URLS[row.url],
            *model_fallback,
        )
        assert (row.host, row.path, row.rule, row.verdict, row.text) == (*expected, 2)


def test_allows_urls_when_there_is_no_training_data(spark):
    pages_df = create_literal_df(spark, [("http://a.net/",)], "url string")
    (row,) = classify_urls(pages_df, URL_RULES).collect()
    assert (row.block_probability, row.verdict) == (0.5, "allow")
    assert classify_urls(pages_df.limit(0), URL_RULES).collect() == []


def test_predictions_on_unseen_urls_are_accurate_and_calibrated(spark):
    rng = random.Random(1)
    # Synthetic URLs with 10% label noise, so no probability should be close to 0 or 1.
    words = {
        "block": "casino bets pills win bonus",
        "allow": "library docs garden news recipes",
    }

    def generate_labelled_urls(count):
        for true_label in rng.choices(list(words), k=count):
            host, page = (
                "-".join(rng.sample(words[true_label].split(), 2)) for _ in range(2)
            )
            noisy_label = true_label if rng.random() > 0.2 else rng.choice(list(words))
            yield f"https://{host}.test/{page}/{rng.randrange(999)}", noisy_label, true_label

    schema = "url string, verdict string, kind string"
    model = fit_url_model(
        create_literal_df(spark, generate_labelled_urls(3_000), schema)
    )
    classified = classify_urls(
        create_literal_df(spark, generate_labelled_urls(500), schema), [], model
    ).collect()
    assert np.mean([row.verdict == row.kind for row in classified]) > 0.97
    block_probs = [row.block_probability for row in classified if row.kind == "block"]
    assert np.mean(block_probs) == pytest.approx(0.9, abs=0.08)


def test_learns_rare_hosts_despite_class_imbalance(spark):
    rng = random.Random(3)
    # Synthetic URLs: the allowed hosts have about 300,000 n-grams, all more frequent than the blocked ones.
    hosts = ["".join(rng.choices(string.ascii_lowercase, k=60)) for _ in range(2_520)]
    rows = [(host, "block", 5) for host in hosts[:20]] + [
        (host, "allow", 6) for host in hosts[20:]
    ]
    pages_df = create_literal_df(spark, rows, "url string, verdict string, seen int")
    labelled_df = pages_df.withColumn("visit", F.explode(F.sequence(F.lit(1), "seen")))
    blocked_train_df = pages_df.filter("verdict = 'block'").filter(
        uniform("url") >= CALIBRATION_SHARE
    )
    classified = classify_urls(
        blocked_train_df, [], fit_url_model(labelled_df)
    ).collect()
    assert min(row.log_ratio for row in classified) > 2


def test_partitioned_model_matches_in_memory_model(spark):
    rng = random.Random(4)
    strings = ["".join(rng.choices("abcé", k=rng.randint(0, 12))) for _ in range(400)]
    rows = [(text, "ab" in text) for text in strings]
    samples_df = create_literal_df(spark, rows, "text string, flagged boolean")
    full_model = fit_ratio_model(samples_df, 5)
    num_ngrams = len(full_model.flagged.grams) + len(full_model.ordinary.grams)
    partitioned_model = markov.fit_stored_ratio_model(
        samples_df, 5, part_grams=num_ngrams // 3
    )
    assert (
        len(partitioned_model.parts) >= 3
        and partitioned_model.grams.count() == num_ngrams
    )
    assert (partitioned_model.slope, partitioned_model.intercept) == pytest.approx(
        (full_model.slope, full_model.intercept)
    )

    texts_df = create_literal_df(
        spark, zip([*strings, "unseen ÿ", None]), "text string"
    )
    scored = partitioned_model.with_ratio(texts_df, "sum", F.col("text")).toArrow()
    assert scored["sum"].to_numpy() == pytest.approx(
        full_model.ratios(TextArray.of(scored["text"]))
    )


def test_model_matches_witten_bell_and_stays_normalized_after_pruning(spark):
    rng = random.Random(2)
    strings = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(80)]
    samples_df = create_literal_df(spark, zip(strings), "text string").withColumn(
        "flagged", F.lit(True)
    )
    train_df = samples_df.filter(uniform("text") >= CALIBRATION_SHARE).select(
        F.encode("text", "UTF-8")
    )
    counts = Counter()
    for (text,) in train_df.collect():
        symbols = (None, None, *text, None)
        counts.update(
            symbols[i - n : i + 1] for i in range(2, len(symbols)) for n in range(3)
        )

    def compute_probability(ngram):
        backoff_prob = compute_probability(ngram[1:]) if len(ngram) > 1 else 1 / 257
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return backoff_prob
        return (counts[ngram] + len(successor_counts) * backoff_prob) / (
            sum(successor_counts) + len(successor_counts)
        )

    symbols = (None, None, *"abéxa".encode(), None)
    ngrams = extract_ngrams(TextArray.of(pa.array(["abéxa"])), 2)
    expected = [
        compute_probability(symbols[start : start + 3]) for start in range(len(ngrams))
    ]
    full_model = fit_ratio_model(samples_df, 2, min_count=1).flagged
    assert full_model.probabilities(ngrams) == pytest.approx(expected)

    pruned_model = fit_ratio_model(samples_df, 2, max_grams=12).flagged
    assert len(pruned_model.grams) == 12
    for ngram in ngrams:
        assert math.isclose(
            pruned_model.probabilities(ngram >> 9 << 9 | np.arange(1, 258)).sum(), 1
        )
