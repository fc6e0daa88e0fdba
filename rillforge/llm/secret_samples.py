"""Generate synthetic training samples for the secret model when the corpus has no labelled ones.

Ordinary identifiers combine corpus words and common programming terms using typical naming
conventions. Random strings are hash digests encoded in the alphabets that keys use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillforge.llm.frames import bounded_sample, uniform

SAMPLE_DOCUMENTS = 1_000
SAMPLES_PER_DOCUMENT = 20

# Words that are common in the names of variables, functions, settings and paths.
_PROGRAMMING_TERMS = """
    abstract access account action adapter address application array async attribute auth backup
    base block body box buffer build button byte cache callback change check class client code
    column command common component config connection container content context controller copy
    count create current custom data default delete dialog directory display document download
    dynamic element enable engine error event exception execute export factory field file filter
    find first fix flag folder format frame function get global graph group handler hash header
    helper http image import index info init input instance interface item java job json key label
    layout length level library link list load local lock logger main manager map max message
    method min model module name network next node null number object offset option output
    package page parse path pixel policy process project property provider proxy public query
    queue range read record request resource response result row schema search server service
    session set size source start state status stream string style system table task test text
    thread time type update user util value version view widget window work write xml year zone
""".split()


def generate_labelled_samples(
    docs: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    samples_per_document: int = SAMPLES_PER_DOCUMENT,
) -> DataFrame:
    """Generate ``text`` samples, with ``flagged`` true for random strings.

    Each class has at most ``max_documents * samples_per_document`` rows. Identifiers for a document
    without words use only programming terms. Empty input produces no samples.
    """
    texts = docs.select("doc_id", "text")
    sampled_docs = bounded_sample(
        texts, uniform("doc_id"), max_documents, texts.count()
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{2,24}"), 0)
    draws = sampled_docs.select("doc_id", words.alias("words")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(samples_per_document))).alias("draw")
    )
    seeded_draws = draws.select("words", F.xxhash64("doc_id", "draw").alias("seed"))
    identifier_parts = seeded_draws.select(
        "seed", *(_random_word(name).alias(name) for name in "abc")
    )
    labelled_samples = [
        F.struct(text.alias("text"), F.lit(flagged).alias("flagged"))
        for text, flagged in ((_random_identifier(), False), (_random_string(), True))
    ]
    return identifier_parts.select(F.inline(F.array(*labelled_samples)))


def _random_int(upper_bound: Column | int, salt: str) -> Column:
    return F.floor(uniform("seed", F.lit(salt)) * upper_bound)


def _random_choice(choices: Column | Sequence[Column], salt: str) -> Column:
    choices = choices if isinstance(choices, Column) else F.array(*choices)
    return F.get(choices, _random_int(F.size(choices), salt).cast("int"))


def _random_word(salt: str) -> Column:
    corpus_word = F.when(
        _random_int(2, f"origin {salt}") == 0, _random_choice(F.col("words"), salt)
    )
    return F.coalesce(
        corpus_word,
        _random_choice(F.split(F.lit(" ".join(_PROGRAMMING_TERMS)), " "), salt),
    )


def _random_identifier() -> Column:
    words = [F.col(name) for name in "abc"]
    capitalised = [F.initcap(word) for word in words]
    number = F.left(
        F.abs(F.shiftright("seed", 1)).cast("string"), 1 + _random_int(18, "digits")
    )
    styles = [
        *(F.concat_ws(separator, *words) for separator in ("", "_", "-", "/")),
        F.concat(words[0], *capitalised[1:]),
        F.concat(*capitalised),
        F.concat(*capitalised, F.left(number, F.lit(2))),
        F.upper(F.concat_ws("_", *words)),
        F.upper(F.concat(*words)),
        F.concat_ws("_", *words[:2], number),
        number,
    ]
    return _random_choice(styles, "style")


def _random_string() -> Column:
    digest = F.sha2(F.col("seed").cast("string"), 384)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
    return F.left(_random_choice(encodings, "alphabet"), 16 + _random_int(32, "length"))
