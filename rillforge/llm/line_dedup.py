"""Remove exact and near-duplicate lines across a corpus using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rillforge.llm.frames import (
    KEY_TYPE,
    configured,
    document_key,
    hint_merge_join,
    store,
)
from rillforge.llm.line_matching import (
    FINGERPRINT_COLUMNS,
    LineSimilarityConfig,
    fingerprint,
    find_line_components,
    compute_line_signatures,
)

# A line's position: the two-part document key and the line number within that document.
_POSITION_COLUMNS = ["id", "tag", "line_no"]
# Intermediate tables are mostly hashes and are scanned in full, so dictionary encoding and
# statistics only add overhead.
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def dedup_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping one per connected component of equal or similar lines.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last) and then by line number.
    ``removed_lines`` lists the zero-based line numbers removed from each document, replacing any
    existing column of that name. Blank lines are always kept, so null and empty texts are
    unchanged. A text with every line removed becomes empty. Duplicate rows are treated as one
    document and get the same result.
    """
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    lines = (
        docs.select(document_key().alias("key"), "text")
        .select("key.*", "text")
        .select(
            "id",
            "tag",
            F.posexplode(split_lines(F.col("text"))).alias("line_no", "line"),
        )
        .filter(_not_blank(F.col("line")))
        .withColumns(fingerprint(F.col("line")))
    )
    with configured(docs.sparkSession, _PLAIN_PARQUET_OPTIONS):
        signatures = compute_line_signatures(_aggregate_distinct_lines(lines), config)
        components = find_line_components(
            signatures, lambda positions: _with_line_text(positions, docs), config
        )
        canonical_positions = hint_merge_join(
            store(_find_canonical_positions(signatures, components))
        )
    duplicates = lines.join(canonical_positions, FINGERPRINT_COLUMNS).filter(
        F.struct(*_POSITION_COLUMNS) != F.col("keeper")
    )
    removals = _group_by_document(duplicates).agg(
        F.sort_array(F.collect_set("line_no")).alias("cuts")
    )

    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(
        _text_without_removed_lines()
    )
    removed_lines = F.coalesce("cuts", F.array().cast("array<int>"))
    row = F.col("row").withField("text", text).withField("removed_lines", removed_lines)
    return (
        keyed_docs.join(hint_merge_join(store(removals)), "key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _not_blank(line: Column) -> Column:
    """Test for a non-blank line. Checking the first character avoids decoding most for the regex."""
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _aggregate_distinct_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line with its first position and occurrence count (``copies``)."""
    grouped = lines.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
        F.count("*").alias("copies"),
        F.first("line").alias("line"),
    )
    return grouped.select(*FINGERPRINT_COLUMNS, "first.*", "copies", "line")


def _group_by_document(lines: DataFrame) -> GroupedData:
    return lines.groupBy(F.struct("id", "tag").cast(KEY_TYPE).alias("key"))


def _with_line_text(positions: DataFrame, docs: DataFrame) -> DataFrame:
    """Add a ``line`` column with the text at each row's position."""
    positions_by_doc = _group_by_document(positions).agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )
    texts = docs.select(document_key().alias("key"), "text").join(
        hint_merge_join(positions_by_doc), "key"
    )
    split_docs = texts.dropDuplicates(["key"]).select(
        "wanted", split_lines(F.col("text")).alias("lines")
    )
    exploded = split_docs.select("lines", F.inline("wanted"))
    return exploded.withColumn("line", F.get("lines", "line_no")).drop("lines")


def _find_canonical_positions(
    signatures: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each potential duplicate line to the first position in its component."""
    position = F.struct(*_POSITION_COLUMNS)
    members = store(
        components.select(*FINGERPRINT_COLUMNS, *_POSITION_COLUMNS, "component")
    )
    first_positions = store(
        members.groupBy("component").agg(F.min(position).alias("keeper"))
    )
    near_duplicates = members.join(
        hint_merge_join(first_positions), "component"
    ).select(*FINGERPRINT_COLUMNS, "keeper")
    exact_duplicates = signatures.filter("copies > 1").select(
        *FINGERPRINT_COLUMNS, position.alias("keeper")
    )
    return (
        near_duplicates.union(exact_duplicates)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.min("keeper").alias("keeper"))
    )


def _text_without_removed_lines() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cuts")
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return F.transform(F.array(split_lines(F.col("row.text"))), join_remaining_lines)[0]
