"""Tests that each stage drops the documents it targets and clean documents reach the mix."""

import random

import pytest

import corpus_pipeline
from tests.llm.writing import (
    make_labelled_texts,
    make_prose,
    table,
    make_oversized_text,
)
from tillhouse.llm.inputs import SCHEMAS
from tillhouse.session import scratch_table

# Synthetic test data.
QUESTION_TEMPLATE = (
    "{} buys {} apples at the market and gives half of them to a friend on the way home"
)
CLEAN_TEXTS = [make_prose(random.Random(seed), 400) for seed in range(100, 106)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts, labels = zip(*make_labelled_texts(seed=1, count=300))
    rows = [
        (doc_id, text, "en", "src0", len(text)) for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": table(spark, rows, SCHEMAS["documents"]),
        "labels": table(
            spark, enumerate(labels), "doc_id long, quality long"
        ).selectExpr("doc_id", "int(quality) AS quality"),
        "benchmark": table(
            spark, [(1, QUESTION_TEMPLATE.format("Ida", 12))], SCHEMAS["benchmark"]
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_documents(spark, data_dir):
    cases_by_stage = {
        "quality_classifier": [(10, CLEAN_TEXTS[4].replace(" ", " | "))],
        "quality_rules": [(20, " ".join(CLEAN_TEXTS[4].split()[:49]))],
        "near_duplicates": [
            (30, CLEAN_TEXTS[0]),
            (31, CLEAN_TEXTS[1] + " more"),
            (0, CLEAN_TEXTS[0]),
        ],
        "decontamination": [
            (40, f"{CLEAN_TEXTS[5]} {QUESTION_TEMPLATE.format('Omar', 'six')}")
        ],
        "mixing": [
            (0, CLEAN_TEXTS[0]),
            (1, CLEAN_TEXTS[1]),
            (None, CLEAN_TEXTS[2]),
            (3, make_oversized_text()[:500_000]),
        ],
    }
    rows = [
        (doc_id, text, None, None, None, "x", "y")
        for cases in cases_by_stage.values()
        for doc_id, text in cases
    ]
    rows += [(50, None, "en", "src1", 0, "x", "y"), (51, "", "en", "src1", 0, "x", "y")]
    docs = table(
        spark, rows, SCHEMAS["documents"] + ", score string, fingerprint string"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = scratch_table(stage(spark, docs, data_dir))
        del cases_by_stage[name]
        expected = [
            str(doc_id) for cases in cases_by_stage.values() for doc_id, _ in cases
        ]
        actual = filtered_df.filter("text <> ''").select("doc_id").collect()
        assert sorted(str(row.doc_id) for row in actual) == sorted(expected), name
        assert filtered_df.dtypes == docs.dtypes
        docs = filtered_df
    assert docs.count() == 4
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert set(mixed.select("doc_id", "epoch").collect()) == {
        (0, 0),
        (1, 0),
        (None, 0),
        (3, 0),
    }


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, table(spark, [], SCHEMAS["documents"]), data_dir).collect()
            == []
        )


def test_end_to_end_run_keeps_high_quality_documents(spark, data_dir):
    mixed = corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    assert sorted(row.doc_id for row in mixed) == [
        doc_id for doc_id in range(300) if doc_id % 4
    ]
