import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.corpus import (
    assert_columns_preserved,
    sort_records,
    make_edge_case_rows,
    generate_text,
    replace_words,
    table,
)
from tests.support import rows
from tillworks.llm import decontamination
from tillworks.llm.tables import BENCHMARK

ITEM = generate_text("item", 40)
WINDOW = generate_text("window", 13)
SHORT = generate_text("short", 9)
BENCHMARK_ITEMS = [
    (5, ITEM),
    (4, ITEM),
    (6, WINDOW),
    (7, SHORT),
    (8, "again again"),
    (9, None),
    (10, ""),
    (3, "again " * 14),
]


def brute_force_contamination(doc_id, text):
    def hash_words(input_text):
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", (input_text or "").lower())]
        )

    doc_hashes = hash_words(text)
    leaked_positions = set()
    matched_item_ids = []
    for item_id, item in BENCHMARK_ITEMS:
        size = min(len(hash_words(item)), 13)
        if 8 <= size <= len(doc_hashes):
            mismatches = (
                sliding_window_view(doc_hashes, size)[:, None]
                != sliding_window_view(hash_words(item), size)
            ).sum(axis=2)
            for start in np.flatnonzero(
                mismatches.min(axis=1) <= (2 if size == 13 else 0)
            ):
                leaked_positions |= set(range(start, start + size))
                matched_item_ids.append(item_id)
    return (
        doc_id,
        bool(leaked_positions),
        len(leaked_positions),
        min(matched_item_ids, default=None),
    )


@pytest.mark.parametrize("broadcast_seeds", [decontamination.MAX_BROADCAST_SEEDS, 0])
def test_flags_exactly_the_windows_within_two_substitutions(
    spark, monkeypatch, broadcast_seeds
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_seeds)
    texts = [
        *[
            replace_words(WINDOW, *positions)
            for count in (0, 1, 2, 3)
            for positions in combinations(range(13), count)
        ],
        # Place the passage across a segment boundary at every offset.
        *[
            f"{generate_text(offset, offset)} {replace_words(WINDOW, 0, 12)}"
            for offset in range(242, 259)
        ],
        *[
            f"{generate_text(1, 5000)}\n{ITEM.upper().replace(' ', ', ')}!",
            replace_words(ITEM, *range(0, 40, 5)),
        ],
        *[
            SHORT,
            replace_words(SHORT, 8),
            WINDOW.partition(" ")[2],
            WINDOW.rpartition(" ")[0],
        ],
    ]
    texts = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, ITEM),
        (9009, ITEM),
        (9009, ITEM),
    ]
    documents_df = table(spark, texts, clashing=True)
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK.schema)
    flagged_df = decontamination.flag_contamination(documents_df, benchmark_df)
    expected = sort_records(brute_force_contamination(*row) for row in texts)
    assert (
        rows(flagged_df, "doc_id", "contaminated", "n_leaked_words", "leaked_item")
        == expected
    )
    assert_columns_preserved(flagged_df, "contaminated")


@pytest.mark.parametrize(("items", "kept"), [([(None, ITEM)], [2, 3]), ([], [1, 2, 3])])
def test_drops_only_contaminated_rows(spark, items, kept):
    documents_df = table(spark, [(1, ITEM), (2, WINDOW), (3, None)], clashing=True)
    benchmark_df = spark.createDataFrame(items, BENCHMARK.schema)
    clean_df = decontamination.drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns and rows(clean_df, "doc_id") == [
        (doc_id,) for doc_id in kept
    ]
    assert decontamination.drop_contaminated(table(spark, []), benchmark_df).isEmpty()


def test_rejects_seed_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="No mask fits"):
        decontamination.SpacedSeeds(masks=("######",))
