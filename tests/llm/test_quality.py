import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    sort_records,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)
from tests.support import get_physical_plan, rows
from tillworks.llm import frames, quality

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_tabular_text(seed):
    return generate_text(seed, 100).replace(" ", " | ")


def test_quality_metrics_match_brute_force_with_edge_cases(spark):
    rng = Random(0)
    repeated_phrase = generate_text("run", 15)
    fragments = ["a ", "a ", "b ", "\n", "<#> ", " \r\n", "é\n"]
    texts = make_edge_case_rows() + [
        *[(i, "".join(rng.choices(fragments, k=20 * i))) for i in range(20)],
        *[(100 + length, generate_text(1, length)) for length in (19, 20)],
        # The repeated-word ratio is exactly 30% in the first document and slightly higher in the second.
        *[
            (
                200 + length,
                f"{repeated_phrase} {generate_text(2, length)} {repeated_phrase}",
            )
            for length in (70, 69)
        ],
    ]
    quality_df = quality.assess_quality(table(spark, texts, clashing=True))
    assert rows(quality_df, *BASE_COLUMNS) == sort_records(
        brute_force_metrics(*row) for row in texts
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, -1])
def test_applies_per_group_quality_thresholds(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = [
        *[(i, generate_text(i, 20 + i), "aa", "news") for i in range(300)],
        *[(1000 + i, generate_tabular_text(i), "aa", None) for i in range(60)],
        *[(2000 + i, generate_tabular_text(i), None, "wiki") for i in range(50)],
        (-1, generate_tabular_text(1), "aa", "news"),
        (-2, generate_text(2, 100).upper(), "aa", "news"),
        # Small groups fall back to per-language thresholds, and rare languages to corpus-wide thresholds.
        (-3, generate_tabular_text(3), "aa", "rare"),
        (-4, generate_tabular_text(4), None, "rare"),
        (-5, generate_text(5, 100).upper(), "rare", "rare"),
    ]
    rejected_df = quality.assess_quality(table(spark, texts)).filter("NOT kept")
    assert {
        doc_id: rules[-1]
        for doc_id, rules in rows(rejected_df, "doc_id", "failed_rules")
    } == {
        -1: "symbols",
        -2: "capitals",
        -3: "symbols",
        -5: "capitals",
    }


def test_filter_preserves_columns_without_python_udfs_or_text_shuffle(spark):
    documents_df = table(
        spark,
        [*[(i, generate_text(i, 50)) for i in range(9)], (9, generate_tabular_text(1))],
        clashing=True,
    )
    filtered_df = quality.filter_by_quality(documents_df)
    assert filtered_df.columns == documents_df.columns and rows(
        filtered_df, "doc_id"
    ) == [(i,) for i in range(9)]
    assert not re.search(
        "Python|Arrow|hashpartitioning", get_physical_plan(filtered_df)
    )
    assert_columns_preserved(filtered_df)


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_rejects_all_rows_when_none_pass_base_rules(spark, texts):
    assert rows(quality.assess_quality(table(spark, texts)), "kept") == [
        (False,)
    ] * len(texts)
