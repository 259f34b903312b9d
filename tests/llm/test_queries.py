"""Tests for the built-in queries and the corpus pipeline, using the sample corpus and synthetic cases."""

import re

import pytest
from pyspark.sql.functions import avg, col, lit

import corpus_pipeline
from tests.llm.corpus import make_edge_case_rows, generate_text, replace_words, table
from tests.support import assert_same_rows, get_physical_plan, rows, run_sql
from tillworks.llm import (
    decontamination,
    frames,
    licenses,
    quality,
    queries,
    queries_sql,
)
from tillworks.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillworks.sources.store import Store

REFERENCE_SQL = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP,
    queries.line_dedup: queries_sql.LINE_DEDUP,
    queries.minhash_dedup: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_after_shuffle_output_loss(spark, datasets, query):
    result = query(spark, datasets["medium"])
    result.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(
        result.toArrow(), run_sql(REFERENCE_SQL[query], datasets["medium"])
    )


@pytest.mark.parametrize(
    ("query", "module"),
    [
        (queries.quality_rules, quality),
        (queries.benchmark_decontamination, decontamination),
        (queries.license_scan, licenses),
    ],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, datasets, monkeypatch, query, module
):
    plans = []
    monkeypatch.setattr(
        module,
        "stored",
        lambda df: plans.append(get_physical_plan(df)) or frames.stored(df),
    )
    result = query(spark, datasets["small"])
    assert result.count() == Store(spark, datasets["small"]).read(DOCUMENTS).count()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )


def test_adaptive_rules_match_quality_labels(spark, datasets):
    labels = Store(spark, datasets["medium"]).read(LABELS)
    labelled_df = (
        queries.quality_rules(spark, datasets["medium"])
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    assert (
        labelled_df.agg(
            avg((col("kept") == (col("quality") == 1)).cast("int"))
        ).first()[0]
        >= 0.99
    )


@pytest.fixture
def planted(spark, store):
    """Write a corpus with one test case per pipeline stage. The insult and the benchmark item are synthetic."""
    footer = "This footer stands under many pages"
    benchmark_item = generate_text("item", 30)
    texts = [
        (doc_id, generate_text(doc_id, 60) + " grawk snorb" * (doc_id % 5 == 0))
        for doc_id in range(100)
    ]
    texts += [
        (100 + i, f"{generate_text(f'page {i}', 50)}\n{footer}") for i in range(3)
    ]
    texts += [
        (200, generate_text("copied", 200)),
        (201, replace_words(generate_text("copied", 200), 9)),
    ]
    texts += [(300, f"{generate_text('leak', 40)} {benchmark_item}")]
    store.write(DOCUMENTS, table(spark, texts + make_edge_case_rows()))
    store.write(
        LABELS,
        spark.createDataFrame(
            [(i, 1, int(i % 5 == 0)) for i in range(80)], LABELS.schema
        ),
    )
    store.write(
        BENCHMARK, spark.createDataFrame([(1, benchmark_item)], BENCHMARK.schema)
    )
    return texts + make_edge_case_rows()


def test_each_stage_removes_only_expected_documents(spark, store, planted):
    docs, removed_ids = table(spark, planted), {}
    extra_columns = dict.fromkeys(
        table(spark, [], clashing=True).drop(*DOCUMENTS.columns).columns, lit("mine")
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output = frames.stored(
            stage(spark, docs.withColumns(extra_columns), store.root)
        )
        assert output.dtypes == docs.dtypes
        removed_ids[name] = [
            doc_id
            for (doc_id,) in rows(
                docs.select("doc_id").exceptAll(output.select("doc_id"))
            )
        ]
        docs = output
    assert removed_ids == {
        "toxicity": list(range(0, 100, 5)),
        "line_dedup": [],
        "near_dedup": [201, 9008],
        "decontamination": [300],
    }
    assert rows(docs.where(col("text").contains("footer")), "doc_id") == [(102,)]
    assert rows(docs.where("n_chars = length(text)"), "doc_id") == [(100,), (101,)]
    packed_df = corpus_pipeline.pack(spark, docs.withColumns(extra_columns), store.root)
    assert rows(packed_df.where("start = 0"), "doc_id") == rows(docs, "doc_id")
    pipeline_df = corpus_pipeline.run(spark, store.root)
    assert set(rows(pipeline_df, "doc_id", "doc_tokens")) == set(
        rows(packed_df, "doc_id", "doc_tokens")
    )


def test_toxicity_query_flags_labelled_and_unlabelled_documents(spark, store, planted):
    scores = queries.toxicity_scores(spark, store.root)
    assert scores.count() == len(planted)
    assert rows(scores.where("toxic"), "doc_id") == [
        (doc_id,) for doc_id in range(0, 100, 5)
    ]


def test_pipeline_handles_empty_tables(spark, store):
    for input_table in (DOCUMENTS, LABELS, BENCHMARK):
        store.write(input_table, spark.createDataFrame([], input_table.schema))
    assert corpus_pipeline.run(spark, store.root).isEmpty()
