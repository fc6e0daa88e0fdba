"""Tests for the corpus pipeline, using documents with injected defects."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillforge.llm.frames import (
    document_key,
    store,
    store_with_metrics,
    exclude_documents,
)
from rillforge.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from rillforge.ml.models import fit_model
from rillforge.ml.specs import LOGISTIC, Features, ModelSpec
from rillforge.sources.tables import create_literal_df
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    preserves_extra_columns,
    generate_text,
)


@pytest.fixture(scope="module")
def passage():
    return generate_text(random.Random(10), 26)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory, passage):
    """Create a directory containing labels, a benchmark and an empty documents table."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(doc_id, 1, 0) for doc_id in range(200)] + [(None, None, None)]
    for table, rows in ((LABELS, labels), (BENCHMARK, [(1, passage)]), (DOCUMENTS, [])):
        create_literal_df(spark, rows, table.ddl).write.parquet(table.path(data_dir))
    return data_dir


def test_each_stage_removes_only_its_target_defects(spark, corpus_dir, passage):
    rng = random.Random(11)
    clean_texts = [generate_text(rng, rng.randint(150, 250)) for _ in range(299)] + [
        generate_text(rng, 20_000)
    ]
    # Synthetic corrupted and duplicated texts, keyed by the stage that should remove them.
    defects_by_stage = {
        "quality": [
            None,
            "",
            *(generate_text(rng, 90).replace(" ", " ## ") for _ in range(50)),
        ],
        "exact_dedup": [
            clean_texts[0],
            clean_texts[0],
            clean_texts[1].replace(" ", "  ", 1),
        ],
        "near_dedup": [
            replace_random_words(rng, clean_texts[2], 1),
            replace_random_words(rng, clean_texts[2], 2),
        ],
        "decontamination": [
            f"{generate_text(rng, 104)} {passage} {generate_text(rng, 52)}"
        ],
    }
    texts = clean_texts + [
        text for defects in defects_by_stage.values() for text in defects
    ]
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    docs = make_documents_df(
        spark, [*rows, rows[7], (None, generate_text(rng, 200), "a")]
    )

    next_defect_id = len(clean_texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, store(stage(spark, docs, corpus_dir))
        next_defect_id += len(defects_by_stage[name])
        remaining_ids = [row.doc_id for row in docs.select("doc_id").collect()]
        assert set(remaining_ids) == {
            None,
            *range(len(clean_texts)),
            *range(next_defect_id, len(texts)),
        }, name
        assert docs.columns == columns
        assert remaining_ids.count(7) == (2 if name == "quality" else 1)

    total_words = sum(len(row.text.split()) for row in docs.collect())
    mixed = corpus_pipeline.mix_sources(spark, docs, corpus_dir).collect()
    assert preserves_extra_columns(mixed)
    for source, weight in (("a", 1), ("b", 2)):
        sampled_words = sum(
            len(row.text.split()) for row in mixed if row.source == source
        )
        assert sampled_words == pytest.approx(total_words * weight / 6, abs=125)


def test_empty_corpus_returns_no_rows(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []


def test_model_scoring_works_after_corpus_step_in_same_session(spark):
    store_with_metrics(spark.range(3), rows=F.count("*"))
    train_df = spark.range(20).selectExpr("id AS x", "id % 2 AS y")
    model = fit_model(
        train_df, ModelSpec("odd", LOGISTIC, Features(numeric=("x",)), "y")
    )
    assert len(model.predict(train_df).collect()) == 20


def test_exclude_documents_shuffles_texts_once(docs, capsys):
    exclude_documents(docs, store(docs.select(document_key().alias("key")))).explain()
    # One exchange shuffles the documents and the other shuffles the keys to exclude.
    assert capsys.readouterr().out.count("Exchange") == 2
