from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    MAX_DOC_ID,
    ascii_lower,
    assert_columns_preserved,
    sort_records,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import get_physical_plan, rows
from tillworks.llm import lines
from tillworks.llm.perfect_hash import PerfectHash

PROBE_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [lines.MAX_BROADCAST_BYTES, 0], ids=["in_place", "at_shards"]
)


def brute_force_line_dedup(texts):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    ranks_by_line, expected = defaultdict(set), []
    ranked_docs = [
        (doc_id, MAX_DOC_ID if doc_id is None else doc_id, text)
        for doc_id, text in texts
    ]
    for _, rank, text in ranked_docs:
        for line in (text or "").split("\n"):
            ranks_by_line[normalize_line(line)].add(rank)
    max_rank_by_line = {
        line: max(ranks)
        for line, ranks in ranks_by_line.items()
        if len(line) >= 20 and len(ranks) >= 3
    }
    for doc_id, rank, text in ranked_docs:
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in doc_lines
            if max_rank_by_line.get(normalize_line(line), rank) == rank
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return sort_records(expected)


@PROBE_STRATEGIES
def test_line_dedup_matches_brute_force_with_edge_cases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lines, "PROBES_PER_TASK", 30)
    monkeypatch.setattr(lines, "SHARD_LINES", 3)
    footer = "All of our pages end like this"
    texts = make_edge_case_rows() + [
        *[
            (i, f"{generate_text(i % 25, 8)}\n{generate_text(i, 9)}\n{footer}\n")
            for i in range(60)
        ],
        *[(100 + i, f"{'é' * 19}\n{'ü' * 20}\n\n{'äÄä'[i] * 25}") for i in range(3)],
        *[(200 + i // 2, "a line of only two documents\n" * 3) for i in range(4)],
        (300, f"\t{footer.upper()} \r\n\xa0{footer}"),
        (301, f"{footer}\n{footer}"),
        (None, generate_text(0, 8)),
    ]
    deduped_df = lines.remove_shared_lines(
        table(spark, texts, clashing=True), max_broadcast_bytes=broadcast_bytes
    )
    assert rows(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(texts)
    assert ("Exchange" in get_physical_plan(deduped_df)) == (broadcast_bytes == 0)
    assert_columns_preserved(deduped_df, "n_dropped")


@PROBE_STRATEGIES
@pytest.mark.parametrize(
    "texts", [[], [(1, "the only line that is long enough"), (2, None)]]
)
def test_input_without_shared_lines_is_unchanged(spark, texts, broadcast_bytes):
    deduped_df = lines.remove_shared_lines(
        table(spark, texts), max_broadcast_bytes=broadcast_bytes
    )
    assert rows(deduped_df, "doc_id", "text") == texts


@pytest.mark.parametrize("size", [0, 1, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(
        PerfectHash(perfect_hash.level_sizes, perfect_hash.bits).slots(keys)
    ) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 3.5 * size + 256
