"""Secret detection using regex patterns and a conditional random field (CRF) token tagger.

The CRF needs no manual labels. It is trained on corpus excerpts labelled by the patterns, and on the same excerpts
augmented with synthetic credentials and hard negatives.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tillworks.llm import arrays, secret_examples
from tillworks.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from tillworks.llm.frames import (
    doc_id_or_max,
    use_small_batches,
    text_or_empty,
    with_struct_fields,
)
from tillworks.llm.secret_features import (
    NUM_FEATURES,
    FILE_KINDS,
    classify_file_kinds,
    tokenize,
)


class Pattern(NamedTuple):
    """A regex whose last group, or whole match if it has none, is a secret of at least ``min_length`` characters."""

    kind: str
    expression: str
    min_length: int


# Credential assignments, cloud access keys, and long hexadecimal strings.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 16),
    Pattern("hex", r"[0-9a-f]{32,}", 32),
)
TAGGED = "tagged"
KINDS = [pattern.kind for pattern in PATTERNS] + [TAGGED]

# Size limits for training excerpts. The word and character limits apply to each side of the split point.
EXCERPT_WORDS = 6
EXCERPT_CHARS = 400
EXCERPT_TOKENS = 32
EXCERPTS_PER_DOCUMENT = 4


class Span(NamedTuple):
    """A full match. The secret value begins at ``value_start``, which follows the key name in an assignment."""

    kind: str
    start: int
    end: int
    value_start: int


class Excerpt(NamedTuple):
    """A training text split in two, with the file kind of its source document."""

    before: str
    after: str
    file_kind: int


@dataclass(frozen=True)
class SecretTagger:
    field: Crf

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add ``secrets``: structs of ``kind``, ``start`` and ``end`` (zero-based character offsets, end exclusive).

        Includes every full pattern match and, with kind ``tagged``, every CRF span not covered by a matched secret.
        The secret value begins at ``value_start``: after the key name in an assignment, otherwise at ``start``.
        Spans are sorted by start, then by kind in ``KINDS`` order.

        Only ``text`` is read and it is never truncated, so duplicate rows get the same result. Null or empty text
        has no secrets. Empty input gives empty output. Other columns are preserved, but an existing ``secrets``
        column is overwritten.
        """
        use_small_batches(documents)
        crf_params = documents.sparkSession.sparkContext.broadcast(
            (self.field.weights, self.field.transitions)
        )

        @arrow_udf(
            "secrets array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
        )
        def detect_secrets(texts: pa.Array) -> pa.Array:
            crf = Crf(*crf_params.value)
            secrets = [
                spans
                for rows in arrays.chunk_slices(texts)
                for spans in _find_secrets(texts[rows], crf)
            ]
            span_type = pa.struct(
                {"kind": pa.string()}
                | dict.fromkeys(["start", "end", "value_start"], pa.int64())
            )
            return pa.StructArray.from_arrays(
                [pa.array(secrets, pa.list_(span_type))], ["secrets"]
            )

        return with_struct_fields(documents, detect_secrets(text_or_empty()))


def fit_tagger(
    documents: DataFrame,
    max_documents: int = 1500,
    n_synthetic: int = 1500,
    seed: int = 0,
) -> SecretTagger:
    """Train a tagger on excerpts from a hash-based sample of at most ``max_documents`` documents.

    The excerpts are augmented with ``n_synthetic`` synthetic credentials and as many hard negatives.
    """
    ids = (
        documents.select(doc_id_or_max().alias("id"))
        .distinct()
        .orderBy(xxhash64("id", lit(seed)))
    )
    sample_df = documents.select(
        doc_id_or_max().alias("id"), text_or_empty().alias("text")
    )
    sample_df = sample_df.join(broadcast(ids.limit(max_documents)), "id")
    excerpts_df = sample_df.mapInArrow(
        _extract_excerpts, "before string, after string, file_kind bigint"
    ).distinct()
    excerpts_df = excerpts_df.orderBy(xxhash64(*excerpts_df.columns)).limit(
        EXCERPTS_PER_DOCUMENT * max_documents
    )
    excerpts = [Excerpt(*row) for row in excerpts_df.collect()] or [Excerpt("", "", 0)]

    examples = [(before + after, kind, []) for before, after, kind in excerpts]
    examples += _generate_synthetic_examples(excerpts, n_synthetic, Random(seed))
    return SecretTagger(fit_crf(*_build_tagged_sequences(examples), NUM_FEATURES))


def redact_secrets(mask: str = "[SECRET]") -> Column:
    """Return ``text`` with each group of overlapping ``secrets`` replaced by ``mask``. Key names are preserved."""

    def mask_span(acc: Column, span: Column) -> Column:
        between = substring("text", acc["end"] + 1, span["start"] - acc["end"])
        segment = when(span["start"] < acc["end"], "").otherwise(
            concat(between, lit(mask))
        )
        return struct(
            concat(acc["text"], segment).alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr("text", acc["end"] + 1))

    initial = struct(lit("").alias("text"), lit(0).cast("bigint").alias("end"))
    values = transform(
        "secrets",
        lambda span: struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    return aggregate(sort_array(values), initial, mask_span, append_remainder)


def match_patterns(texts: pa.Array) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per pattern, excluding secrets that are too short."""
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, expression, min_length in PATTERNS:
        # Prefilter with Arrow, which finds matching texts quickly but does not return match positions.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, expression)
        ).to_pylist():
            matches = re.finditer(expression, texts[row].as_py(), re.ASCII)
            spans = (
                Span(kind, *match.span(), match.start(match.re.groups))
                for match in matches
            )
            spans_by_row[row] += [
                span for span in spans if span.end - span.value_start >= min_length
            ]
    return spans_by_row


def _find_secrets(texts: pa.Array, crf: Crf) -> list[list[Span]]:
    tokens = tokenize(texts, classify_file_kinds(texts))
    tags = crf.decode(tokens.features, tokens.gaps)
    run_starts, run_ends = arrays.find_runs(
        tags != OUTSIDE, np.flatnonzero(tags == BEGIN)
    )
    tagged_spans = np.column_stack(
        [tokens.starts[run_starts], tokens.ends[run_ends - 1]]
    )
    bounds = np.searchsorted(run_starts, tokens.firsts)

    spans_by_row = match_patterns(texts)
    for row in np.flatnonzero(np.diff(bounds)):
        data, _ = arrays.flatten_bytes(texts[row : row + 1])
        byte_spans = tagged_spans[bounds[row] : bounds[row + 1]]
        char_spans = byte_spans - np.searchsorted(
            np.flatnonzero(arrays.between(data, "\x80", "\xbf")), byte_spans
        )
        covered = np.zeros(len(data), bool)
        for span in spans_by_row[row]:
            covered[span.value_start : span.end] = True
        candidates = (
            Span(TAGGED, start, end, start) for start, end in char_spans.tolist()
        )
        spans_by_row[row] += [
            span for span in candidates if not covered[span.start : span.end].all()
        ]
    return [
        sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
        for spans in spans_by_row
    ]


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract excerpts around each text's midpoint and its first few pattern matches."""
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in arrays.chunk_slices(batch["text"])
    ):
        excerpts = []
        for text, spans, kind in zip(
            texts.to_pylist(),
            match_patterns(texts),
            classify_file_kinds(texts).tolist(),
        ):
            for split_pos in [len(text) // 2, *(span.value_start for span in spans)][
                :EXCERPTS_PER_DOCUMENT
            ]:
                split_pos = max(text.rfind(space, 0, split_pos) for space in " \n") + 1
                before = text[max(split_pos - EXCERPT_CHARS, 0) : split_pos].split(" ")[
                    -EXCERPT_WORDS - 1 :
                ]
                after = text[split_pos : split_pos + EXCERPT_CHARS].split(" ")[
                    :EXCERPT_WORDS
                ]
                excerpts.append(
                    Excerpt(" ".join(before), " ".join(after), kind)._asdict()
                )
        yield pa.RecordBatch.from_pylist(excerpts)


def _generate_synthetic_examples(
    excerpts: list[Excerpt], count: int, rng: Random
) -> Iterator[tuple[str, int, list[Span]]]:
    """Yield excerpts with a credential or hard negative inserted, occasionally at the start or end of the text."""
    for _ in range(count):
        before, after, _ = rng.choice(excerpts)
        word = rng.choice(re.findall(r"\b[a-z]{3,12}\b", after) or ["example"])
        before, after = (
            context if rng.random() < 0.9 else "" for context in (before, after)
        )
        after = rng.choice([" ", " ", " ", ". ", ", "]) + after
        prefix, secret, suffix = secret_examples.generate_credential(rng)
        start = len(before + prefix)
        kind = rng.randrange(FILE_KINDS)
        yield before + prefix + secret + suffix + after, kind, [
            Span(TAGGED, start, start + len(secret), start)
        ]
        yield before + secret_examples.generate_hard_negative(
            rng, word
        ) + after, kind, []


def _build_tagged_sequences(
    examples: list[tuple[str, int, list[Span]]],
) -> tuple[np.ndarray, np.ndarray]:
    """Build fixed-length feature and BIO tag sequences, each starting with a padding token and right-padded."""
    texts, file_kinds, synthetic_spans = zip(*examples)
    tokens = tokenize(pa.array(texts), np.array(file_kinds))
    tags = np.zeros(len(tokens.gaps), np.int64)
    for row, (text, matched_spans) in enumerate(
        zip(texts, match_patterns(pa.array(texts)))
    ):
        token_indices = np.arange(tokens.firsts[row], tokens.firsts[row + 1])
        for span in synthetic_spans[row] or matched_spans:
            start, end = (
                len(text[:offset].encode()) for offset in (span.value_start, span.end)
            )
            tags[
                token_indices[
                    (tokens.ends[token_indices] > start)
                    & (tokens.starts[token_indices] < end)
                ]
            ] = INSIDE
    tags[(tags == INSIDE) & arrays.is_run_start(tags)] = BEGIN
    positions = np.minimum(
        tokens.firsts[:-1] + np.arange(-1, EXCERPT_TOKENS)[:, None],
        tokens.firsts[1:] - 1,
    )
    return np.stack(tokens.features)[:, positions], tags[positions]
