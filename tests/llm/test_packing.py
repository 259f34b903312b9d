import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_edge_case_rows, generate_text, table
from tests.support import get_physical_plan, rows
from tillworks.llm import packing, queries, recipes
from tillworks.llm.tables import DOCUMENTS
from tillworks.sources.store import Store


def make_encoder(tokenizer_file):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_contiguous(spans, total_length=None):
    ends = np.cumsum([length for _, length in sorted(spans)])
    assert sorted(start for start, _ in spans) == [0, *ends[:-1]] and total_length in (
        None,
        ends[-1],
    )


def dense_differencing(lengths, n_windows):
    """Run the textbook Karmarkar-Karp differencing method, storing each partition as a dense list of loads."""
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(map(sum, zip(left, reversed(right)))))
    return [load for load in partitions[0] if load]


@pytest.mark.parametrize("count", [1, 2, 5, 17, 60])
def test_balance_windows_matches_karmarkar_karp_reference(count):
    lengths = Random(count).sample(range(1, 10**12), 50)
    windows = packing.balance_windows(lengths, count)
    assert sorted(window.load for window in windows) == dense_differencing(
        lengths, count
    )
    assert all(
        window.load == sum(lengths[i] for i in window.pieces) for window in windows
    )


@given(st.lists(st.integers(1, 200), max_size=60), st.integers(1, 64))
@settings(deadline=None, database=None, derandomize=True)
def test_assigns_each_token_to_one_window_within_capacity(doc_tokens, capacity):
    windows = packing.fill_windows(doc_tokens, capacity)
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    for row, n_tokens in enumerate(doc_tokens):
        assert_contiguous(
            [piece[1:] for window in windows for piece in window if piece.row == row],
            n_tokens,
        )


def test_adds_window_when_capacity_is_exceeded():
    assert len(packing.fill_windows([6, 4, 7, 3], 10)) == 2
    assert len(packing.fill_windows([7, 7, 6], 10)) == 3


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_document_tokens_round_trip_through_pieces_and_sequences(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(packing, "POOL_BYTES", 5000)
    texts = dict(
        [(i, generate_text(i, 7 * i)) for i in range(40)] + make_edge_case_rows()
    )
    texts[100] = (
        "It's ΟΔΟΣ é ́x <|endoftext|>a <|startoftext|> 2024... don't\x1cstop \x01 a\x01"
    )
    pieces_df = packing.pack_documents(
        table(spark, texts.items(), clashing=True), name, 1, 256, by_word
    )
    assert "Exchange" not in get_physical_plan(pieces_df)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(pieces_df, 256, pad_id=7).collect()
    }

    tokens_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert tokens_by_doc == dict(zip(texts, map(make_encoder(name), texts.values())))
    for sequence_id, sequence in sequences.items():
        assert_contiguous(spans_by_sequence[sequence_id], sequence.length)
        assert np.frombuffer(sequence.ids, "<u4")[sequence.length :].tolist() == [7] * (
            256 - sequence.length
        )


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark):
    for texts in ([], [(1, None)] * 3):
        pieces_df = packing.pack_documents(
            table(spark, texts, 1), "word_bpe_49k.json", 1, by_word=True
        )
        assert rows(pieces_df, "offset", "length", "doc_tokens") == [
            (offset, 1, 1) for offset in range(len(texts))
        ]


def test_packs_sample_corpus_with_low_padding(spark, datasets):
    encode = make_encoder("word_bpe_49k.json")
    tokens_by_doc = {
        row.doc_id: encode(row.text)
        for row in Store(spark, datasets["medium"]).read(DOCUMENTS).collect()
    }
    pieces = queries.packed_sequences(spark, datasets["medium"]).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    assert (
        sum(map(len, tokens_by_doc.values()))
        / (2048 * len({piece.sequence_id for piece in pieces}))
        > 0.99
    )


def test_sequence_assembly_does_not_recompute_packing(spark, tmp_path):
    table(spark, [(i, generate_text(i, 30)) for i in range(9)]).write.parquet(
        str(tmp_path / "texts")
    )
    sequences_df = packing.assemble_sequences(
        recipes.pack(spark.read.parquet(str(tmp_path / "texts")))
    )
    # Corrupt the input so that any recomputation of the packing step would fail.
    for part_file in tmp_path.glob("texts/*.parquet"):
        part_file.write_bytes(b"not parquet")
    encode = make_encoder(recipes.TOKENIZER_FILE)
    assert sum(row.length for row in sequences_df.collect()) == sum(
        len(encode(generate_text(i, 30))) for i in range(9)
    )
