"""License notice detection with an exact set-similarity join (Xiao et al., 2008), using only built-in functions.

Texts are split into overlapping blocks of words. A block matches a template if it contains a given percentage of the
template's distinct words, in any order. Words are sorted by ascending corpus frequency, which lets three filters
prune nearly all blocks without false negatives:

- Prefix: a block allowed to miss k template words must contain one of the template's k + 1 rarest.
- Length: the block must contain at least as many template words as the minimum overlap.
- Position: enough words must follow the first shared word, in both sets, to reach the minimum overlap.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillworks.execution import create_small_df
from tillworks.llm.frames import (
    broadcast_if_small,
    document_key,
    let,
    stored,
    text_or_empty,
    with_struct_fields,
)
from tillworks.llm.license_notices import PHRASES, TEMPLATES

# Applied to lowercased text: matches runs of ASCII letters, digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Capped because the templates are embedded in the query plan and broadcast.
MAX_TEMPLATE_WORDS = 100_000

MENTIONS_TYPE = "array<struct<start: bigint, label: string>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = 90,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Find the licenses that each row mentions by phrase or quotes from a ``(label, text)`` template.

    Returns ``doc_id``, ``n_words``, phrase ``mentions`` (``start``, ``label``) and ``notices``: every block containing
    at least ``percent`` of a template's words (``start``, ``template`` index, ``label``, ``containment``).
    Starts are zero-based word offsets, and both lists are sorted. A block is twice as long as the longest template
    and overlaps the next by half, so a notice is always fully contained in some block.

    Null or empty texts have no words and no matches; long texts are not truncated. The ``percent`` threshold is
    inclusive. Duplicate rows get the same result. Empty input gives empty output, and other columns are
    ignored.
    """
    template_words = [re.findall(WORD, text.lower()) for _, text in templates]
    if (
        not 0 < percent <= 100
        or not all(template_words)
        or not 0 < sum(map(len, template_words)) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give a percent from 1 to 100, and templates with 1 to {MAX_TEMPLATE_WORDS} words in all."
        )
    word_order = _sort_by_frequency(
        documents, {word for words in template_words for word in words}
    )
    index = _build_prefix_index(
        [label for label, _ in templates], template_words, word_order, percent
    )
    prefix_words = sorted({entry["word"] for entry in index})
    stride = max(map(len, template_words))

    def scan_words(words: Column) -> Column:
        blocks = _candidate_blocks(words, stride, word_order, prefix_words).alias(
            "blocks"
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            _find_mentions(words, phrases),
            blocks,
        )

    texts = documents.select("doc_id", document_key().alias("document"), "text")
    scanned = stored(with_struct_fields(texts, let(_words(), scan_words)).drop("text"))
    notices = stored(
        _join_templates(scanned.select("document", inline("blocks")), index)
    )
    joined = scanned.join(
        broadcast_if_small(notices, size("notices")), "document", "left"
    )
    return joined.select(
        "doc_id", "n_words", "mentions", coalesce("notices", array()).alias("notices")
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD), 0)


def _sort_by_frequency(documents: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency. Other words cannot contribute to an overlap."""
    words = documents.select(explode(_words()).alias("word"))
    counts = dict(
        words.filter(col("word").isin(sorted(vocabulary)))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    labels: list[str],
    template_words: list[list[str]],
    word_order: list[str],
    percent: int,
) -> list[dict]:
    """Build an inverted index with one entry per word in each template's prefix."""
    word_rank = {word: pos for pos, word in enumerate(word_order)}
    index = []
    for template_id, (label, words) in enumerate(zip(labels, template_words)):
        tokens = sorted(set(words), key=word_rank.get)
        min_overlap = -(-percent * len(tokens) // 100)
        template = {
            "template": template_id,
            "label": label,
            "wanted": tokens,
            "needed": min_overlap,
        }
        index += [
            template | {"word": tokens[pos], "skipped": pos}
            for pos in range(len(tokens) - min_overlap + 1)
        ]
    return index


def _candidate_blocks(
    words: Column, stride: int, word_order: list[str], prefix_words: list[str]
) -> Column:
    """Return the blocks containing a prefix word, each with its ``start`` and template words (``held``), rarest first."""

    def slice_block(start: Column) -> Column:
        return F.slice(words, start + 1, 2 * stride)

    def has_prefix_word(tokens: Column) -> Column:
        return exists(tokens, lambda word: word.isin(prefix_words))

    def build_block_struct(start: Column) -> Column:
        sorted_vocabulary = split(lit(" ".join(word_order)), " ")
        return struct(
            start.alias("start"),
            array_intersect(sorted_vocabulary, slice_block(start)).alias("held"),
        )

    starts = sequence(lit(0), greatest(size(words) - stride - 1, lit(0)), lit(stride))
    candidate_starts = F.filter(
        starts, lambda start: has_prefix_word(slice_block(start))
    )
    return when(has_prefix_word(words), transform(candidate_starts, build_block_struct))


def _join_templates(blocks: DataFrame, index: list[dict]) -> DataFrame:
    schema = "word string, skipped int, template int, label string, wanted array<string>, needed int"
    prefixes = create_small_df(blocks.sparkSession, index, schema)
    probes = blocks.select("*", posexplode("held").alias("place", "word"))

    length_filter = size("held") >= col("needed")
    position_filter = least(
        size("held") - col("place"), size("wanted") - col("skipped")
    ) >= col("needed")
    is_first_match = ~arrays_overlap(F.slice("wanted", 1, col("skipped")), "held")
    candidates = probes.join(broadcast(prefixes), "word").filter(
        length_filter & position_filter & is_first_match
    )

    overlap = size(array_intersect("held", "wanted"))
    notice = struct(
        "start", "template", "label", (overlap / size("wanted")).alias("containment")
    )
    matches = candidates.filter(overlap >= col("needed"))
    return matches.groupBy("document").agg(
        sort_array(collect_set(notice)).alias("notices")
    )


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(phrase: str, label: str) -> Column:
        tokens = re.findall(WORD, phrase.lower())

        def match_at(word: Column, start: Column) -> Column:
            is_match = (word == tokens[0]) & (
                F.slice(words, start + 1, len(tokens)) == lit(tokens)
            )
            return when(
                is_match,
                struct(start.cast("bigint").alias("start"), lit(label).alias("label")),
            )

        return when(
            array_contains(words, tokens[0]), array_compact(transform(words, match_at))
        )

    mentions_by_phrase = array(*map(find_phrase, phrases, phrases.values())).cast(
        f"array<{MENTIONS_TYPE}>"
    )
    return sort_array(flatten(array_compact(mentions_by_phrase))).alias("mentions")
