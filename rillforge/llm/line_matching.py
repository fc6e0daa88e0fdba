"""Cluster similar lines with MinHash LSH over character shingles, using only DataFrame operations.

Signatures are split into bands, and lines that match on a band share a bucket. Each line is first
verified against its bucket's leader, which resolves large groups of near-duplicates in linear time.
Bucket members still in different components are then compared, so no match within a bucket is
missed. A bitmap of each line's shingles prunes most pairs, with no false negatives, before their
texts are joined.

A lines DataFrame has the text in ``line`` and its 128-bit fingerprint in ``high`` and ``low``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillforge.functions.values import let
from rillforge.llm.components import find_connected_components
from rillforge.llm.frames import hint_merge_join, store

FINGERPRINT_COLUMNS = ["high", "low"]

# Sample one in _SKEW_SAMPLE lines. Buckets with two or more sampled lines are treated as skewed
# and spread across tasks with a salt modulo _SKEW_SALTS.
_SKEW_SAMPLE = 128
_SKEW_SALTS = 4_096
# Side length of a bitmap, which is a square matrix of 64-bit words.
_BITMAP_SIDE = 10
# Shingles per hashing block and per deduplicated chunk. Both affect performance only.
_BLOCK_SHINGLES = 4
_PIECE_SHINGLES = 16


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Settings for matching lines whose shingle sets reach a Jaccard similarity threshold.

    A shingle is a run of UTF-16 characters, or the whole line if it is shorter. A pair with
    similarity ``s`` shares a bucket with probability about ``1 - (1 - s ** rows) ** bands``: by
    default 99.5% at the threshold and 99.998% at 0.9. Increase both ``rows`` and ``bands`` for
    larger corpora to keep chance collisions rare.
    """

    shingle_chars: int = 9
    threshold: float = 0.8
    bands: int = 10
    rows: int = 4

    @property
    def turns(self) -> list[int]:
        """The bit rotation that each row of a band applies to the band's hashes."""
        return [row * 64 // self.rows for row in range(self.rows)]

    def last_start(self, units: Column) -> Column:
        return F.greatest(F.length(units) - (2 * self.shingle_chars - 1), F.lit(1))

    def starts(self, units: Column, stride: int = 1) -> Column:
        """Return the start of every ``stride``-th shingle in the output of :func:`_encode_utf16`."""
        return F.sequence(F.lit(1), self.last_start(units), F.lit(2 * stride))

    def count(self, units: Column) -> Column:
        """Count a line's shingles, including duplicates."""
        return F.shiftright(self.last_start(units) + 1, 1)

    def shingle(self, units: Column, start: Column) -> Column:
        return F.substring(units, start, 2 * self.shingle_chars)

    def shingles(self, units: Column) -> Column:
        return F.transform(
            self.starts(units), lambda pos: _units_as_string(self.shingle(units, pos))
        )

    def map_shingles(self, units: Column, value: Callable[[Column], Column]) -> Column:
        """Apply ``value`` to each distinct shingle at least once, skipping duplicate chunks."""
        chunk_bytes = 2 * (_PIECE_SHINGLES + self.shingle_chars - 1)
        starts = self.starts(units, _PIECE_SHINGLES)
        chunks = F.transform(
            starts, lambda pos: _units_as_string(F.substring(units, pos, chunk_bytes))
        )

        def map_chunk(chunk: Column) -> Column:
            return F.transform(
                self.starts(chunk), lambda pos: value(self.shingle(chunk, pos))
            )

        distinct_chunks = F.array_distinct(chunks).cast("array<binary>")
        return F.flatten(F.transform(distinct_chunks, map_chunk))


def fingerprint(line: Column) -> dict[str, Column]:
    return {
        name: F.xxhash64(F.lit(seed), line)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    }


def compute_line_signatures(
    lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Materialize distinct lines, replacing the text with band keys (``bands``) and a ``node`` ID.

    Other columns are preserved. The aggregation and the join reuse the shuffle that deduplicated
    the lines.

    Every MinHash is computed over all shingles, so the bands are independent even for short lines.
    Each band rehashes the shingles, and each of its rows orders them by a different bit rotation.
    """
    with_minhashes = lines.join(
        hint_merge_join(_compute_bounded_minhashes(lines, config)), FINGERPRINT_COLUMNS
    )
    signatures = with_minhashes.withColumn("bands", _band_keys(config)).drop(
        "line", "minima"
    )
    return store(signatures.withColumn("node", F.monotonically_increasing_id()))


def find_line_components(
    signatures: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    config: LineSimilarityConfig,
) -> DataFrame:
    """Return the lines that have a candidate match, each with its ``component`` ID.

    ``signatures`` must include each line's occurrence count in ``copies``. ``with_text`` adds the
    ``line`` column to a subset of its rows.
    """
    members = store(_find_shared_buckets(signatures))
    candidates = store(
        with_text(signatures.join(hint_merge_join(members), "node", "left_semi"))
    )
    bitmaps = store(_build_bitmaps(candidates, config))

    followers = store(_pair_with_bucket_leaders(members, candidates))
    leader_pairs = _join_pair_endpoints(
        _distinct_pairs(followers, "node", "leader"), bitmaps, "bitmap"
    )
    leader_pairs = leader_pairs.filter(_passes_bitmap_filter(config)).select(
        "a", "b", F.col("bitmap_a.bits").alias("bits_a")
    )
    is_similar = _reaches_threshold(config)
    roots = find_connected_components(
        _verified(
            leader_pairs,
            candidates,
            _lower_bound_reaches_threshold(config) | is_similar,
        )
    )
    # Each leader has been compared with its whole bucket, so only follower-follower pairs remain.
    pairable_followers = followers.filter("followers > 1").select("bucket", "node")
    cross_component_pairs = _find_cross_component_pairs(
        _with_component(pairable_followers, roots), bitmaps, config
    )
    roots = find_connected_components(
        roots.union(_verified(cross_component_pairs, candidates, is_similar))
    )
    return _with_component(candidates, roots)


def _encode_utf16(line_col: str) -> Column:
    """Encode a line as two-byte code units, so shingles can be sliced by offset without a scan."""
    return F.encode(F.make_valid_utf8(line_col), "UTF-16LE")


def _units_as_string(units: Column) -> Column:
    """Cast to string so array operations use hash sets; binary values are compared one by one."""
    return units.cast("string")


def _shingle_strings(line_col: str, config: LineSimilarityConfig) -> Column:
    """Return a line's shingles as strings, each at least once."""
    return let(
        _encode_utf16(line_col),
        lambda units: config.map_shingles(units, _units_as_string),
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, -bits % 64))


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Spark does not recompute it for each use or shingle."""
    return F.explode(F.array(value))


def _encode_lines(lines: DataFrame, key: list[str]) -> DataFrame:
    """Select ``key`` and the encoded ``units``, for aggregates that are joined back to ``lines``."""
    # Read every column, as the other side of the join does, or this side gets a separate shuffle.
    full_row = F.struct(
        _encode_utf16("line").alias("units"), F.struct(*lines.drop("line").columns)
    )
    return lines.select(*key, F.inline(F.array(full_row))).select(*key, "units")


def _hash_shingles(
    encoded_lines: DataFrame, key: list[str], config: LineSimilarityConfig
) -> DataFrame:
    """Return a ``hash`` row for every shingle of each line. The last shingle may be repeated.

    Hashing in blocks lets the CPU pipeline the hashes instead of stalling on each one.
    """
    units = F.col("units")
    blocks = encoded_lines.withColumn(
        "start", F.explode(config.starts(units, _BLOCK_SHINGLES))
    )
    last_start = config.last_start(units)
    starts = (
        F.least(F.col("start") + 2 * n, last_start) for n in range(_BLOCK_SHINGLES)
    )
    hashes = F.array(*(F.xxhash64(config.shingle(units, start)) for start in starts))
    return blocks.select(*key, F.explode(hashes).alias("hash"))


def _compute_bounded_minhashes(
    lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Compute each line's ``minima`` in band order, with null where no hash is within the bound.

    Updating a minimum costs far more than a comparison, so only hashes up to a bound are
    aggregated. If any qualify, their minimum is the true minimum. The fallback when none qualify
    costs more for long lines, so the expected number of qualifying hashes grows with the logarithm
    of the line length.
    """
    shingle_count = config.count(F.col("units"))
    scaled_fraction = F.least(
        F.floor(F.log2(shingle_count + 32) * 2**32 / shingle_count), F.lit(2**32 - 1)
    )
    bound = _evaluate_once(F.shiftleft(scaled_fraction - 2**31, 32))
    with_bound = _encode_lines(lines, FINGERPRINT_COLUMNS).withColumn("bound", bound)

    def bounded_minhash(name: str, bits: int) -> Column:
        high_bits = f"shiftleft({name}, {bits})"
        low_bits = f"shiftrightunsigned({name}, {-bits % 64})"
        return F.expr(
            f"min({high_bits} | {low_bits}) FILTER (WHERE {high_bits} <= bound)"
        )

    band_hashes = {
        f"band_{n}": F.xxhash64(F.lit(n), "hash") for n in range(config.bands)
    }
    hashed = _hash_shingles(
        with_bound, [*FINGERPRINT_COLUMNS, "bound"], config
    ).withColumns(band_hashes)
    minhashes = F.array(
        *(bounded_minhash(name, bits) for name in band_hashes for bits in config.turns)
    )
    return hashed.groupBy(*FINGERPRINT_COLUMNS).agg(minhashes.alias("minima"))


def _band_keys(config: LineSimilarityConfig) -> Column:
    """Build a line's band keys from ``minima``, recomputing null entries from all its hashes."""
    bands = list(range(config.bands))

    def band_minhashes(band: Column | int) -> list[Column]:
        return [F.col("minima")[band * config.rows + row] for row in range(config.rows)]

    def is_complete(band: Column | int) -> Column:
        return reduce(and_, map(F.isnotnull, band_minhashes(band)))

    def minhash(band_hashes: Column, bits: int) -> Column:
        return F.array_min(
            F.transform(band_hashes, lambda x: _rotate_left(x, bits))
            if bits
            else band_hashes
        )

    def build_key(hashes: Column, band: Column) -> Column:
        def fill_nulls_and_hash(band_hashes: Column) -> Column:
            recomputed = (minhash(band_hashes, bits) for bits in config.turns)
            return F.xxhash64(*map(F.coalesce, band_minhashes(band), recomputed))

        band_hashes = F.transform(hashes, lambda value: F.xxhash64(band, value))
        return F.when(is_complete(band), F.xxhash64(*band_minhashes(band))).otherwise(
            let(band_hashes, fill_nulls_and_hash)
        )

    def build_keys(hashes: Column) -> Column:
        return F.transform(F.lit(bands), lambda band: build_key(hashes, band))

    hashes = let(
        _encode_utf16("line"), lambda units: config.map_shingles(units, F.xxhash64)
    )
    fast_path = F.array(*(F.xxhash64(*band_minhashes(band)) for band in bands))
    slow_path = let(F.array_distinct(hashes), build_keys)
    return F.when(reduce(and_, map(is_complete, bands)), fast_path).otherwise(slow_path)


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``node`` for buckets with multiple lines. Sampling only affects salting."""
    entries = signatures.select("node", F.explode("bands").alias("bucket"))
    sample = entries.filter(F.xxhash64("node") % _SKEW_SAMPLE == 0)
    hot_buckets = store(sample.groupBy("bucket").count().filter("count > 1"))
    salt = F.when(F.col("count").isNotNull(), F.hash("node") % _SKEW_SALTS)
    salted = entries.join(hot_buckets, "bucket", "left").select(
        "bucket", "node", salt.alias("salt")
    )
    # One key sorts faster than two, so XOR the salt into the bucket, then XOR again to restore it.
    bucket_xor_salt = (
        F.col("bucket").bitwiseXOR(F.coalesce("salt", F.lit(0))).alias("bucket")
    )
    bucket_size = F.count("*").over(Window.partitionBy("bucket"))
    with_size = salted.select(bucket_xor_salt, "node", "salt").withColumn(
        "size", bucket_size
    )
    return with_size.filter("size > 1 or salt is not null").select(
        bucket_xor_salt, "node"
    )


def _pair_with_bucket_leaders(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each non-leader member with its bucket's ``leader`` and count of ``followers``.

    The leader is the bucket's most frequent line, since the others tend to be variants of it.
    """
    with_copies = members.join(
        hint_merge_join(candidates.select("node", "copies")), "node"
    )
    most_frequent = F.max(F.struct("copies", "node"))["node"].alias("leader")
    leaders = with_copies.groupBy("bucket").agg(
        most_frequent, (F.count("*") - 1).alias("followers")
    )
    return members.join(hint_merge_join(store(leaders)), "bucket").filter(
        "node != leader"
    )


def _distinct_pairs(pairs: DataFrame, *endpoint_cols: str) -> DataFrame:
    return pairs.select(
        F.greatest(*endpoint_cols).alias("a"), F.least(*endpoint_cols).alias("b")
    ).distinct()


def _join_pair_endpoints(pairs: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """Join a column of ``nodes`` to both endpoints of each pair, as ``<name>_a`` and ``<name>_b``."""
    for endpoint in "ab":
        values = nodes.select(
            F.col("node").alias(endpoint), F.col(name).alias(f"{name}_{endpoint}")
        )
        pairs = pairs.join(hint_merge_join(values), endpoint)
    return pairs


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _find_cross_component_pairs(
    members: DataFrame, bitmaps: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return pairs that share a bucket, span two components and pass the bitmap filter.

    Only lines outside a bucket's largest component probe for matches, and each pair is evaluated
    only in its first shared bucket.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    mixed_buckets = (
        component_sizes.groupBy("bucket")
        .agg(largest, F.count("*").alias("parts"))
        .filter("parts > 1")
    )
    is_probe = (F.col("component") != F.col("largest")).alias("seeks")
    flagged_members = members.join(
        hint_merge_join(store(mixed_buckets)), "bucket"
    ).select(*members.columns, is_probe)
    unresolved = store(flagged_members).join(hint_merge_join(bitmaps), "node")

    def join_side(endpoint: str) -> DataFrame:
        renames = {
            name: f"{name}_{endpoint}"
            for name in ("component", "bands", "bitmap", "seeks")
        }
        return unresolved.withColumnsRenamed({"node": endpoint, **renames})

    bands = range(config.bands)
    shared_buckets = (
        f"if(bands_a[{n}] = bands_b[{n}], bands_a[{n}], NULL)" for n in bands
    )
    is_canonical_pair = F.expr(
        "seeks_a AND (NOT seeks_b OR component_a < component_b) "
        f"AND bucket = coalesce({', '.join(shared_buckets)})"
    )
    pairs = (
        join_side("a")
        .join(hint_merge_join(join_side("b")), "bucket")
        .filter(is_canonical_pair & _passes_bitmap_filter(config))
    )
    return _distinct_pairs(pairs, "a", "b")


def _build_bitmaps(candidates: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return each line's ``bands`` and ``bitmap``.

    The bitmap's ``shingles`` field is an upper bound on the distinct shingle count. It is the line
    length, unless a low bit count shows that the line is repetitive. The length would then be too
    loose to prune any pair, so the exact distinct count is computed once instead.
    """
    lines = candidates.select("node", "bands", "line").repartition("node")
    distinct_count = F.size(F.array_distinct(_shingle_strings("line", config)))
    max_shingles = F.when(
        F.col("bits") < F.col("length") / 2, distinct_count
    ).otherwise(F.col("length"))
    bitmap = F.struct(
        max_shingles.cast("bigint").alias("shingles"), "bits", "folded", "words"
    )
    with_matrices = lines.join(
        hint_merge_join(_build_bit_matrices(lines, config)), "node"
    )
    return with_matrices.select("node", "bands", bitmap.alias("bitmap"))


def _build_bit_matrices(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return each line's ``length`` in shingles and a matrix of ``words`` with a bit set per shingle.

    ``bits`` is the number of set bits, and ``folded`` is the XOR of the matrix rows.
    """
    indices = range(_BITMAP_SIDE)
    with_length = _encode_lines(lines, ["node"]).withColumn(
        "length", config.count(F.col("units"))
    )
    hashed = _hash_shingles(with_length, ["node", "length"], config)
    # Clear the sign bit to avoid the branch in ``pmod``, which the CPU cannot predict for hashes.
    with_row = hashed.withColumn(
        "row", F.col("hash").bitwiseAND(2**63 - 1) % len(indices)
    )
    bit_mask = "shiftleft(1L, int(hash >>> 58))"
    column_index = f"(hash >>> 16) % {len(indices)}"
    words = (
        F.expr(f"bit_or({bit_mask}) FILTER (WHERE {column_index} = {n}) word_{n}")
        for n in indices
    )
    pivoted = with_row.groupBy("node", "length").pivot("row", list(indices)).agg(*words)

    matrix = [
        [F.coalesce(f"{row}_word_{n}", F.lit(0)) for n in indices] for row in indices
    ]
    return pivoted.select(
        "node",
        "length",
        reduce(add, (reduce(add, map(F.bit_count, row)) for row in matrix)).alias(
            "bits"
        ),
        F.array(*(reduce(_xor, (row[n] for row in matrix)) for n in indices)).alias(
            "folded"
        ),
        F.array(*(word for row in matrix for word in row)).alias("words"),
    )


def _passes_bitmap_filter(config: LineSimilarityConfig) -> Column:
    """Check whether a pair's bitmaps are close enough for it to possibly reach the threshold.

    Their Hamming distance, even when folded, is a lower bound on the number of differing shingles.
    """
    a, b = F.col("bitmap_a"), F.col("bitmap_b")

    def hamming_distance(x: Column, y: Column) -> Column:
        return F.bit_count(x.bitwiseXOR(y))

    folded_distance = reduce(
        add,
        (hamming_distance(a["folded"][n], b["folded"][n]) for n in range(_BITMAP_SIDE)),
    )
    # An unrolled sum would take each task longer to compile than to evaluate.
    word_distances = F.zip_with(a["words"], b["words"], hamming_distance)
    full_distance = F.aggregate(word_distances, F.lit(0), lambda acc, x: acc + x)
    max_diff_ratio = (1 - config.threshold) / (1 + config.threshold)
    max_distance = F.ceil((a["shingles"] + b["shingles"]) * max_diff_ratio)
    return (
        (F.abs(a["bits"] - b["bits"]) <= max_distance)
        & (folded_distance <= max_distance)
        & (full_distance <= max_distance)
    )


def _verified(pairs: DataFrame, candidates: DataFrame, similar: Column) -> DataFrame:
    """Return the pairs whose ``line_a`` and ``line_b`` satisfy the ``similar`` predicate."""
    return store(
        _join_pair_endpoints(pairs, candidates, "line").filter(similar).select("a", "b")
    )


def _bisect_match_length(
    encoded_pair: Column, limit: Column, get_affix: Callable[[Column, Column], Column]
) -> Column:
    """Binary search for the largest even length up to ``limit`` at which two lines' affixes match."""

    def extend_match(match_length: Column, bit: Column) -> Column:
        length = match_length + F.call_function("shiftleft", F.lit(1), bit)
        is_match = (length <= limit) & (
            get_affix(encoded_pair[0], length) == get_affix(encoded_pair[1], length)
        )
        return F.when(is_match, length).otherwise(match_length)

    highest_bit = F.log2(F.greatest(limit, F.lit(2))).cast("int")
    return F.aggregate(
        F.sequence(highest_bit, F.lit(1), F.lit(-1)), F.lit(0), extend_match
    )


def _trim_common_affixes(encoded_pair: Column, config: LineSimilarityConfig) -> Column:
    """Trim the shingles that lie entirely in the common prefix or suffix of two encoded lines."""
    limit = F.least(F.length(encoded_pair[0]), F.length(encoded_pair[1]))
    overlap = 2 * config.shingle_chars - 2

    def find_suffix_and_trim(prefix_length: Column) -> Column:
        def trim(suffix_length: Column) -> Column:
            left, right = (
                F.greatest(length - overlap, F.lit(0))
                for length in (prefix_length, suffix_length)
            )
            return F.transform(
                encoded_pair,
                lambda x: F.substring(x, left + 1, F.length(x) - left - right),
            )

        return let(
            _bisect_match_length(
                encoded_pair, limit - prefix_length, lambda x, n: F.substring(x, -n, n)
            ),
            trim,
        )

    return let(
        _bisect_match_length(encoded_pair, limit, lambda x, n: F.substring(x, 1, n)),
        find_suffix_and_trim,
    )


def _lower_bound_reaches_threshold(config: LineSimilarityConfig) -> Column:
    """Check whether a lower bound on the Jaccard similarity reaches the threshold.

    The bound is cheap for near-duplicates. Only the trimmed lines can contain shingles that the
    other line lacks, and line ``a`` has at least as many distinct shingles as set bitmap bits.
    """

    def check_shingles(shingles: Column) -> Column:
        def check_intersection(intersection_size: Column) -> Column:
            only_a, only_b = (F.size(shingles[i]) - intersection_size for i in range(2))
            return (F.col("bits_a") - only_a) / (
                F.col("bits_a") + only_b
            ) >= config.threshold

        return let(
            F.size(F.array_intersect(shingles[0], shingles[1])), check_intersection
        )

    encoded_pair = F.array(_encode_utf16("line_a"), _encode_utf16("line_b"))
    trimmed_pair = let(encoded_pair, lambda units: _trim_common_affixes(units, config))
    return let(F.transform(trimmed_pair, config.shingles), check_shingles)


def _reaches_threshold(config: LineSimilarityConfig) -> Column:
    """Check whether the Jaccard similarity of the full lines reaches the threshold."""

    def check_shingles(shingles: Column) -> Column:
        def check_intersection(intersection_size: Column) -> Column:
            def is_similar(a: Column, b: Column) -> Column:
                return (
                    intersection_size / (F.size(a) + F.size(b) - intersection_size)
                    >= config.threshold
                )

            # Duplicate shingles can only lower the ratio, so deduplicate only if it falls short.
            a, b = shingles[0], shingles[1]
            return is_similar(a, b) | is_similar(
                F.array_distinct(a), F.array_distinct(b)
            )

        return let(
            F.size(F.array_intersect(shingles[0], shingles[1])), check_intersection
        )

    pair_shingles = F.array(
        _shingle_strings("line_a", config), _shingle_strings("line_b", config)
    )
    return let(pair_shingles, check_shingles)
