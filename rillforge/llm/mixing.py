"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target determines the expected number of copies of each of its documents. The integer
part is deterministic. Fractional parts are rounded pairwise: expected words are randomly moved from
one document to the other until one fraction reaches 0 or 1. This preserves each document's
expectation and the source's total. Unresolved documents move up a reduction tree of small groups,
so a source of any size is distributed across all tasks. Documents that are large relative to their
source are rounded first, so the rest can compensate for the rounding error of the last one. The
implementation uses only the DataFrame API.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.llm.frames import (
    document_key,
    hint_merge_join,
    doc_id_from_key,
    store,
    store_with_metrics,
    text_or_empty,
    uniform,
)
from rillforge.operators.ordering import number_rows

MAX_COPIES = 3
FAN_IN = 512

# A document is large if it holds more than 1 / _LARGE of its source's words.
_LARGE = 25
_WORD = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered_sources = number_rows(
        sources, [F.asc_nulls_last("source")], "place", start=0
    )
    weight = F.get(
        F.lit(list(weight_cycle)), (F.col("place") % len(weight_cycle)).cast("int")
    )
    return numbered_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute each document's ``copies``, along with its ``size`` and its source's ``target``.

    Sizes count words delimited by ASCII whitespace. The budget, ``budget_share`` of all words, is
    allocated to sources in proportion to ``weights``. Each source is capped at ``max_copies`` times
    its ``source_size``, and the excess is redistributed. The last unresolved document of a source
    is rounded to the nearest integer, so a source misses its target by at most half that document.
    Random draws are hash-based, so results are deterministic regardless of input partitioning.

    Null is treated as a separate source, and a source without a weight gets no copies. Null and
    empty texts have size 0 and no copies. Rows with the same id, text and source are collapsed into
    one plan row: ``rows`` holds the duplicate count, and ``copies`` applies to each duplicate.
    Other columns are ignored, and empty input produces an empty plan.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("bigint")
    doc_sizes = docs.select(
        _source_join_key(), document_key().alias("key"), word_count.alias("size")
    )
    units = store(
        doc_sizes.groupBy("origin", "key", "size").agg(F.count("*").alias("rows"))
    )
    sources, metrics = store_with_metrics(
        _aggregate_sources(units, weights, fan_in), leaves=F.max("leaves")
    )

    words_per_weight = _solve_words_per_weight(sources, budget_share, max_copies)
    target = F.least(
        F.col("weight") * words_per_weight, F.col("source_size") * float(max_copies)
    )
    units = units.join(sources.withColumn("target", target), "origin")
    units = units.withColumn("words", F.col("size") * F.col("rows"))
    is_large = F.col("words") * _LARGE > F.col("source_size")
    large_units = store(
        _round_within_nodes(
            _split_expected_copies(units.filter(is_large), F.lit(0)), seed, height=0
        )
    )

    extra_copy = (2 * F.col("mass") > F.col("words")).cast("bigint")
    rounding_error = F.sum(F.col("mass") - extra_copy * F.col("words"))
    error_per_word = F.try_divide(
        rounding_error, F.max("unit.source_size") - F.sum("words")
    ).alias("owed")
    small_units = units.filter(~is_large).join(
        large_units.groupBy("origin").agg(error_per_word), "origin", "left"
    )
    leaf_id = F.pmod(F.xxhash64(F.lit(seed), "key"), F.col("leaves"))
    unresolved = _split_expected_copies(small_units, leaf_id, F.zeroifnull("owed"))

    resolved_dfs = [large_units]
    num_nodes = metrics["leaves"] or 1
    while num_nodes:
        rounded = store(_round_within_nodes(unresolved, seed, height=len(resolved_dfs)))
        resolved_dfs.append(rounded.filter("settled"))
        unresolved = rounded.filter("not settled").withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
        num_nodes = -(-num_nodes // fan_in) if num_nodes > 1 else 0

    return functools.reduce(DataFrame.unionByName, resolved_dfs, unresolved).select(
        doc_id_from_key(F.col("unit.key")).alias("doc_id"),
        "origin.source",
        *(f"unit.{name}" for name in ("key", "size", "rows", "source_size", "target")),
        (F.col("unit.whole") + extra_copy).alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate rows according to the plan, adding or overwriting a 1-based ``copy_no`` column."""
    copy_counts = plan.filter(F.col("copies") > 0).select(
        _source_join_key(), "key", "copies"
    )
    keyed_docs = docs.select(
        _source_join_key(), document_key().alias("key"), F.struct("*").alias("row")
    )
    copy_no = F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
    replicated = keyed_docs.join(
        hint_merge_join(copy_counts), ["origin", "key"]
    ).select("row", copy_no)
    numbered_row = F.col("row").withField("copy_no", F.col("copy_no"))
    return replicated.select(numbered_row.alias("row")).select("row.*")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _aggregate_sources(units: DataFrame, weights: DataFrame, fan_in: int) -> DataFrame:
    source_sizes = units.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.count("*") / fan_in).alias("leaves"),
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    return source_sizes.join(source_weights, "origin", "left").withColumn(
        "weight", weight
    )


def _solve_words_per_weight(
    sources: DataFrame, budget_share: float, max_copies: int
) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the budget."""
    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _split_expected_copies(
    units: DataFrame, node_id: Column, adjustment: Column | float = 0.0
) -> DataFrame:
    """Split expected copies into an integer part, ``whole``, and a remainder in words, ``mass``."""
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    fraction = F.greatest(
        F.least(rate - F.floor(rate) + adjustment, F.lit(1.0)), F.lit(0.0)
    )
    unit = F.struct(
        "key", "size", "rows", "source_size", "target", F.floor(rate).alias("whole")
    )
    mass = (F.col("words") * fraction).alias("mass")
    return units.select(
        "origin", node_id.alias("node"), "words", unit.alias("unit"), mass
    )


def _round_within_nodes(unresolved: DataFrame, seed: int, height: int) -> DataFrame:
    """Round all but one member of each node. ``mass`` is the expected words from an extra copy.

    Members are paired in descending size order, so the unresolved one tends to be small.
    """
    draw = uniform(F.lit(seed), F.lit(height), "unit.key").alias("draw")
    members = F.sort_array(
        F.collect_list(F.struct("words", "unit", "mass", draw)), asc=False
    )
    nodes = unresolved.groupBy("origin", "node").agg(members.alias("members"))

    def make_state(pivot_index: Column, mass: Column, rounded_up: Column) -> Column:
        return F.struct(
            pivot_index.alias("holder"), mass.alias("mass"), rounded_up.alias("winners")
        )

    def round_pair(acc: Column, index: Column) -> Column:
        pivot_index = acc["holder"]
        candidate = F.col("members")[index]
        total_mass = acc["mass"] + candidate["mass"]
        min_mass = F.greatest(total_mass - candidate["words"], F.lit(0.0))
        max_mass = F.least(total_mass, F.col("members")[pivot_index]["words"])

        def transfer_mass(to_index: Column, from_index: Column) -> Column:
            capacity = F.col("members")[to_index]["words"]
            round_up_state = make_state(
                from_index,
                total_mass - capacity,
                F.array_append(acc["winners"], to_index),
            )
            round_down_state = make_state(to_index, total_mass, acc["winners"])
            return F.when(total_mass >= capacity, round_up_state).otherwise(
                round_down_state
            )

        # Move the pivot's mass to one of its bounds, with probabilities that preserve its mean.
        pivot_gains_mass = (
            candidate["draw"] * (max_mass - min_mass) < acc["mass"] - min_mass
        )
        next_state = F.when(
            pivot_gains_mass, transfer_mass(pivot_index, index)
        ).otherwise(transfer_mass(index, pivot_index))
        return F.when(index == 0, acc).otherwise(next_state)

    initial_state = make_state(
        F.lit(0), F.col("members")[0]["mass"], F.array().cast("array<int>")
    )
    final_state = F.aggregate(
        F.sequence(F.lit(0), F.size("members") - 1), initial_state, round_pair
    )
    exploded = nodes.withColumn("end", final_state).select(
        "origin", "node", "end", F.posexplode("members").alias("place", "member")
    )
    is_resolved = F.col("place") != F.col("end.holder")
    is_rounded_up = F.array_contains("end.winners", F.col("place"))
    mass = (
        F.when(~is_resolved, F.col("end.mass"))
        .when(is_rounded_up, F.col("member.words"))
        .otherwise(0.0)
    )
    return exploded.select(
        "origin",
        "node",
        "member.words",
        "member.unit",
        mass.alias("mass"),
        is_resolved.alias("settled"),
    )
