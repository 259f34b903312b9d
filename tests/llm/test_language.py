import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import rows, to_pandas
from tillworks.llm import language, queries
from tillworks.llm.tables import DOCUMENTS
from tillworks.sources.store import Store


def brute_force_phrases(text, sample):
    remaining = re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()).lstrip()
    n_phrases = 0
    while remaining:
        match_length = 1
        while match_length < len(remaining) and remaining[: match_length + 1] in sample:
            match_length += 1
        remaining = remaining[match_length:]
        n_phrases = n_phrases + 1
    return n_phrases


def test_phrase_counts_match_brute_force():
    samples = [
        b"abcbc",
        b"a",
        generate_text(0, 300).encode(),
        generate_text(0, 50, "cc").encode(),
    ]
    texts = [
        "",
        "12 !",
        "bcbcab ABC",
        generate_text(0, 120),
        " (" + generate_text(1, 99, "bb").upper(),
        generate_text(2, 70, "cc") + ".\n",
    ]
    counts = language.count_phrases(
        pa.array(texts), list(map(language.parsing_table, samples))
    )
    assert counts.tolist() == [
        [brute_force_phrases(text, sample) for sample in samples] for text in texts
    ]


def test_phrases_span_chunk_boundaries_even_if_parses_never_synchronize():
    samples = [generate_text(0, 400).encode(), b"a" * 7, b"ab" * 150 + b"a"]
    texts = [
        generate_text(0, 400),
        "a" * 5000,
        "",
        "ab" * 128,
        "ab" * 2000,
        "a" * 513,
        f"{generate_text(1, 90)} {generate_text(0, 400)}",
    ]
    counts = language.count_phrases(
        pa.array(texts), list(map(language.parsing_table, samples))
    )
    assert counts.tolist() == [
        [brute_force_phrases(text, sample) for sample in samples] for text in texts
    ]
    assert (counts[0, 0], counts[1, 1]) == (1, 715)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a language ID model on data with a 100:1 class imbalance and some rows unusable for training."""
    doc_counts = {"aa": 200, "bb": 2, "cc": 20}
    texts = [
        (i, generate_text(i, 60, lang), lang)
        for lang, count in doc_counts.items()
        for i in range(count)
    ]
    return language.fit_languages(
        table(
            spark,
            [*texts, *make_edge_case_rows(), (1, "123", "digits"), (2, None, "none")],
            3,
            True,
        )
    )


def test_predicts_language_of_unseen_documents_from_full_text(spark, model):
    texts = [
        (i, generate_text(f"unseen {i}", 8, lang), lang)
        for lang in SYLLABLES
        for i in range(30)
    ]
    texts.append(
        (99, f"{generate_text(1, 2000, 'aa')} {generate_text(1, 9000, 'bb')}", "bb")
    )
    assert (
        model.predict(table(spark, texts))
        .where("lang_pred != lang OR NOT score BETWEEN 0.01 AND 1")
        .isEmpty()
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions_df = model.predict(
        table(spark, [*make_edge_case_rows(), (1, "😀 → ½")], clashing=True)
    )
    undetermined = [(doc_id, 0) for doc_id in (-(2**63), 1, 9001, 9002, 9003)]
    assert (
        rows(
            predictions_df.where(~col("lang_pred").isin(*SYLLABLES)), "doc_id", "score"
        )
        == undetermined
    )
    assert_columns_preserved(predictions_df, "lang_pred", "score")
    assert model.predict(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("names", "expected"), [([], ("und", 0)), (["x"], ("x", 1)), (["y", "x"], ("x", 0))]
)
def test_predicts_with_zero_one_or_tied_languages(spark, names, expected):
    fitted_model = language.fit_languages(
        table(spark, [(1, "the same text", name) for name in names])
    )
    assert rows(
        fitted_model.predict(table(spark, [(1, "some text")])), "lang_pred", "score"
    ) == [expected]


def test_holdout_predictions_are_accurate_without_label_leakage(spark, store, datasets):
    documents_df = Store(spark, datasets["medium"]).read(DOCUMENTS)
    predictions_df = queries.language_id(spark, datasets["medium"])
    result_pdf = to_pandas(predictions_df.join(documents_df, "doc_id"))
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.98

    is_held_out = col("doc_id").isin(result_pdf.doc_id[result_pdf.held_out].tolist())
    relabeled_df = documents_df.withColumn(
        "lang", when(is_held_out, "leak").otherwise(col("lang"))
    )
    store.write(DOCUMENTS, relabeled_df.repartition(3))
    assert rows(queries.language_id(spark, store.root)) == rows(predictions_df)
