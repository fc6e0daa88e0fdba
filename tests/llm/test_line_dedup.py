"""Check line deduplication against a brute-force reference, and test connected components."""

import itertools
import random
import string
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from rillforge.llm import line_matching
from rillforge.llm.components import find_connected_components
from rillforge.llm.frames import store
from rillforge.llm.line_dedup import dedup_lines
from rillforge.llm.line_matching import (
    LineSimilarityConfig,
    fingerprint,
    compute_line_signatures,
)
from rillforge.sources.tables import create_literal_df
from tests.llm.corpus import (
    components,
    make_documents_df,
    sort_rows,
    preserves_extra_columns,
    make_rows_from_texts,
    rank,
)
from tests.support.settings import session_settings


def shingles(line):
    encoded = line.encode("utf-16-le")
    return {
        encoded[start : start + 18] for start in range(0, max(1, len(encoded) - 17), 2)
    }


def brute_force_line_dedup(rows):
    first_seen = {}
    for doc_id, text, _ in sorted(rows, key=lambda row: rank(row[0])):
        for line_no, line in enumerate((text or "").split("\n")):
            if line.encode().strip():
                first_seen.setdefault(line, (doc_id, text, line_no))
    lines = list(first_seen)
    shingle_sets = [shingles(line) for line in first_seen]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(lines)), 2)
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    assert len(edges) > 100
    roots = components(len(lines), edges)
    canonical = {
        line: first_seen[lines[root]] for line, root in zip(lines, roots, strict=True)
    }
    for doc_id, text, _ in rows:
        doc_lines = dict(enumerate((text or "").split("\n")))
        removed = [
            n
            for n, line in doc_lines.items()
            if line in canonical and canonical[line] != (doc_id, text, n)
        ]
        yield doc_id, removed, text and "\n".join(
            line for n, line in doc_lines.items() if n not in removed
        )


def test_keeps_first_line_of_each_component(spark, rows):
    # Collapse long texts into single lines to keep the all-pairs comparison small.
    rows = [
        (i, t.replace("\n", " ") if len(t or "") > 5_000 else t, s) for i, t, s in rows
    ]
    rows.append((1_000, "twice\n\ntwice\n \nonce\n", "web"))
    deduped = dedup_lines(make_documents_df(spark, rows)).collect()
    actual = [(row.doc_id, row.removed_lines, row.text) for row in deduped]
    assert (1_000, [2], "twice\n\n \nonce\n") in actual
    assert sort_rows(actual) == sort_rows(brute_force_line_dedup(rows))
    assert preserves_extra_columns(deduped)


def test_short_lines_meet_expected_lsh_recall(spark):
    rng = random.Random(8)
    sizes = [(12, 13), (16, 18), (17, 18), (20, 23), (24, 28), (33, 39), (35, 38)]
    pairs = []
    for short_len, long_len in sizes * 300:
        line = "".join(rng.choices(string.ascii_letters, k=long_len))
        pairs.append((line[:short_len], line))
        a, b = map(shingles, pairs[-1])
        assert 0.8 <= len(a & b) / len(a | b) <= 0.9
    deduped = dedup_lines(
        make_documents_df(spark, make_rows_from_texts(map("\n".join, pairs)))
    ).collect()
    missed = [
        sizes[row.doc_id % len(sizes)] for row in deduped if row.removed_lines != [1]
    ]
    assert len(deduped) == len(pairs)
    assert len(missed) <= 0.01 * len(pairs)
    assert max(map(missed.count, sizes)) <= 6


@pytest.mark.parametrize(
    "bands, turns", [(10, [0, 16, 32, 48]), (2, [0, 21, 42]), (3, [0])]
)
def test_band_keys_match_minhash_over_all_shingles(spark, bands, turns):
    # Synthetic data: random characters, plus long lines with very few distinct shingles.
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("abcdeé語😀 ", k=size)) for size in [*range(1, 200), 20_000]
    ]
    texts += [text * 300 for text in texts[:20]]
    lines_df = create_literal_df(
        spark, list(enumerate(texts)), "id bigint, line string"
    )
    config = LineSimilarityConfig(bands=bands, rows=len(turns))
    signatures_df = compute_line_signatures(
        lines_df.withColumns(fingerprint(F.col("line"))), config
    )

    def build_band_key(band):
        hash_sql = f"xxhash64({band}, xxhash64(unhex(shingle)))"
        minhashes = (
            f"min(({hash_sql} << {bits}) | ({hash_sql} >>> {-bits % 64}))"
            for bits in turns
        )
        return F.xxhash64(*map(F.expr, minhashes))

    shingle_rows = [
        (n, " ".join(map(bytes.hex, shingles(text)))) for n, text in enumerate(texts)
    ]
    expected_df = (
        create_literal_df(spark, shingle_rows, "id bigint, shingles string")
        .select("id", F.explode(F.split("shingles", " ")).alias("shingle"))
        .groupBy("id")
        .agg(F.array(*map(build_band_key, range(bands))))
    )
    assert sorted(signatures_df.select("id", "bands").collect()) == sorted(
        expected_df.collect()
    )


def test_signature_plan_aggregates_only_low_hashes_and_shuffles_once(
    spark, monkeypatch
):
    stored_dfs = []
    monkeypatch.setattr(
        line_matching, "store", lambda df: stored_dfs.append(df) or store(df)
    )
    dedup_lines(
        make_documents_df(
            spark, make_rows_from_texts(["a first line\na second line", "a first line"])
        )
    )
    signatures_df = stored_dfs[0]
    assert len(signatures_df.collect()) == 2
    plan = spark._jvm.PythonSQLUtils.explainString(
        signatures_df._jdf.queryExecution(), "simple"
    )
    plan = plan.split("== Initial Plan ==")[0]
    assert plan.count("FILTER (WHERE") == plan.count("partial_min((shiftleft") > 0
    assert plan.count("- Exchange hashpartitioning") == 1


def similarity_bound_from_middles(*lines):
    a, b = (memoryview(line.encode("utf-16-le")).cast("H").tolist() for line in lines)
    prefix_len = len(commonprefix([a, b]))
    suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
    middles = (
        tuple(units[max(prefix_len - 8, 0) : len(units) - max(suffix_len - 8, 0)])
        for units in (a, b)
    )
    a, b = (
        [units[i : i + 9] for i in range(max(len(units) - 8, 1))] for units in middles
    )
    num_common = len(set(a) & set(b))
    num_distinct = len(shingles(lines[0]))
    return (num_distinct - len(a) + num_common) / (num_distinct + len(b) - num_common)


def test_similarity_lower_bound_has_no_false_positives(spark):
    # Synthetic data: random lines, some repetitive, with one or two substrings replaced.
    rng = random.Random(10)
    pairs, similar_ids = [], set()
    for pair_id in range(2_000):
        alphabet = rng.choice(["ab", "aaaaaaab", "aáš語😀😁", string.ascii_letters])
        line = edited = "".join(
            rng.choices(alphabet, k=rng.randint(1, rng.choice([30, 300])))
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(edited))
            replacement = rng.choices(alphabet, k=rng.randint(0, 5))
            edited = (
                edited[:pos] + "".join(replacement) + edited[pos + rng.randint(0, 5) :]
            )
        a, b = shingles(line), shingles(edited)
        pairs.append((pair_id, line, edited, len(a)))
        if 5 * len(a & b) >= 4 * len(a | b):
            similar_ids.add(pair_id)
    pairs_df = create_literal_df(
        spark, pairs, "id bigint, line_a string, line_b string, bits_a bigint"
    )
    accepted_df = pairs_df.filter(
        line_matching._lower_bound_reaches_threshold(LineSimilarityConfig())
    )
    accepted_ids = {row.id for row in accepted_df.collect()}
    assert accepted_ids <= similar_ids
    assert accepted_ids == {
        pair_id
        for pair_id, a, b, _ in pairs
        if similarity_bound_from_middles(a, b) >= 0.8
    }
    assert len(accepted_ids) > len(similar_ids - accepted_ids)


@pytest.fixture
def compared(monkeypatch):
    """Record the line pairs whose texts are compared, with one entry per comparison."""
    pairs = []
    original_verify = line_matching._verified

    def record_and_verify(pairs_df, candidates_df, is_similar):
        line_by_node = dict(candidates_df.select("node", "line").collect())
        pairs.extend(
            frozenset([line_by_node[row.a], line_by_node[row.b]])
            for row in pairs_df.collect()
        )
        return original_verify(pairs_df, candidates_df, is_similar)

    monkeypatch.setattr(line_matching, "_verified", record_and_verify)
    return pairs


def test_pair_just_below_threshold_is_compared_only_once(spark, compared):
    # Synthetic data: each random line shares 102 of its 128 shingles with its 110-letter prefix.
    rng = random.Random(11)
    lines = ["".join(rng.choices(string.ascii_letters, k=136)) for _ in range(20)]
    deduped_df = dedup_lines(
        make_documents_df(
            spark, make_rows_from_texts(f"{line}\n{line[:110]}" for line in lines)
        )
    )
    assert [row.removed_lines for row in deduped_df.collect()] == [[]] * len(lines)
    assert len(compared) == len(set(compared)) > len(lines) / 2


def test_prunes_long_repetitive_lines_by_distinct_shingles(spark, compared):
    # Synthetic data: a repeated 30-letter pattern, on its own and with two different suffixes.
    rng = random.Random(12)
    lines = ["".join(rng.choices(string.ascii_letters, k=30)) * 40 for _ in range(20)]
    texts = [f"{line}\n{line}0123456789+-\n{line}.!?" for line in lines]
    deduped_df = dedup_lines(make_documents_df(spark, make_rows_from_texts(texts)))
    assert [row.removed_lines for row in deduped_df.collect()] == [[2]] * len(lines)
    assert set(compared) == {frozenset([line, f"{line}.!?"]) for line in lines}


def test_skipping_repeated_chunks_preserves_all_shingles(spark):
    # Synthetic data: random characters around a repeated word.
    rng = random.Random(13)
    parts = ["".join(rng.choices("abé語😀 ", k=size)) for size in range(1, 60)]
    texts = parts + [f"{part}{part[:7] * 500}{part[::-1]}" for part in parts]
    lines_df = create_literal_df(spark, [(text,) for text in texts], "line string")
    shingles_col = line_matching._shingle_strings("line", LineSimilarityConfig()).cast(
        "array<binary>"
    )
    actual = dict(lines_df.select("line", shingles_col).collect())
    assert [set(map(bytes, actual[text])) for text in texts] == list(
        map(shingles, texts)
    )
    assert max(map(len, actual.values())) < 500


def test_restores_session_config(spark, no_docs):
    with session_settings(
        spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    ):
        original_conf = spark.conf.getAll
        dedup_lines(no_docs)
        assert spark.conf.getAll == original_conf


def test_empty_input_returns_no_rows(no_docs):
    assert dedup_lines(no_docs).collect() == []


def test_connected_components_handles_long_chains_and_stars(spark):
    rng = random.Random(6)
    chain = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((199, leaf) for leaf in range(100, 199)),
        (5, 5),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    roots = find_connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = [
        pair for pair in enumerate(components(400, edges)) if pair[0] != pair[1]
    ]
    assert sort_rows(roots) == sort_rows(expected)
