"""Toxicity classification with a linear classifier chain (Read et al., 2011).

Each category has a logistic regression model over a text's words and stems, its style features, and the predicted
probabilities of all earlier categories. Training uses out-of-fold probabilities, so later models learn how reliable
the earlier ones are on unseen data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    lit,
    xxhash64,
)

from tillworks.llm import arrays
from tillworks.llm.frames import (
    stored,
    use_small_batches,
    text_or_empty,
    with_struct_fields,
)
from tillworks.llm.optimize import minimize
from tillworks.models.matrices import from_matrix

# L2 regularization strength, relative to the summed log loss.
REG_PARAM = 0.02

# Each model uses the words that are significant for its category. Few qualify when labels are scarce, so this many
# top-scoring words are also fitted as candidates, and kept if their weight reaches a fraction of the largest weight.
CANDIDATE_WORDS = 40
MIN_WEIGHT_SHARE = 0.4

# Each word's prefix is also used as a token, so the model generalizes to unseen inflections.
STEM_BYTES = 5

# Dense features: the intercept, log length, and the fractions of uppercase letters, symbols and doubled words.
STYLE_FEATURES = ("intercept", "length", "capitals", "signs", "doubled")


class Features(NamedTuple):
    """A design matrix of sparse word features in coordinate (COO) format, plus dense columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's logit. ``weights`` lists the vocabulary first and the dense columns last."""
        word_margins = np.bincount(
            self.rows, weights[self.columns] * self.values, len(self.dense)
        )
        return word_margins + self.dense @ weights[-self.dense.shape[1] :]

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.margins(weights)))

    def extended(self, column: np.ndarray) -> "Features":
        return self._replace(dense=np.column_stack([self.dense, column]))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain: the selected word hashes and the weights of each category, in chain order."""

    vocabulary: np.ndarray
    weights: dict[str, np.ndarray]

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add a ``p_<category>`` probability column for each category.

        Only ``text`` is read and it is never truncated, so duplicate rows get the same result. Text that is null or
        has no words scores 0. Empty input gives empty output. Other columns are preserved unless a result column
        overwrites them.
        """
        use_small_batches(documents)
        names = [f"p_{category}" for category in self.weights]

        @arrow_udf(", ".join(f"`{name}` double" for name in names))
        def score(texts: pa.Array) -> pa.Array:
            scores = np.vstack(
                [
                    self._probabilities(texts[rows])
                    for rows in arrays.chunk_slices(texts)
                ]
            )
            return pa.StructArray.from_arrays(list(scores.T), names)

        return with_struct_fields(documents, score(text_or_empty()))

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        features = _extract_features(texts, self.vocabulary)
        for weights in self.weights.values():
            features = features.extended(features.probabilities(weights))
        return features.dense[:, len(STYLE_FEATURES) :] * (
            features.dense[:, [STYLE_FEATURES.index("length")]] > 0
        )


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    max_words: int = 2_000,
    n_folds: int = 3,
) -> ToxicityChain:
    """Train a chain in ``categories`` order on ``labels``, which has a ``doc_id`` and a 0/1 column per category.

    Uses a hash-based sample of at most ``max_rows`` rows, with half reserved for positives of the last category.
    Each category contributes at most ``max_words`` words. Texts stay on the executors; only the sample's design
    matrix is collected. A null label excludes its row from that category, and rows with the same text and labels
    are deduplicated. A category without a positive example is never predicted.
    """
    if not categories or n_folds < 2:
        raise ValueError("A chain needs at least one category and two folds.")
    use_small_batches(documents)
    sample = _sample_labelled_documents(documents, labels, categories, max_rows)
    vocabulary, n_distinct_words = _select_vocabulary(
        sample, len(categories), max_words
    )
    features, targets = _build_design_matrix(sample, vocabulary, len(categories))
    fold_ids = np.arange(len(targets)) % n_folds
    weights = {}

    for category, target in zip(categories, targets.T):
        is_labelled = target >= 0
        weights[category] = _fit_link(
            features, target, is_labelled, len(vocabulary), n_distinct_words
        )
        if len(weights) < len(categories):
            out_of_fold = np.zeros(len(target))
            for held_out in (fold_ids == fold for fold in range(n_folds)):
                fold_weights = _fit_link(
                    features,
                    target,
                    is_labelled & ~held_out,
                    len(vocabulary),
                    n_distinct_words,
                )
                out_of_fold[held_out] = features.probabilities(fold_weights)[held_out]
            features = features.extended(out_of_fold)
    return ToxicityChain(vocabulary, weights)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Return a stratified sample of distinct ``text`` and ``targets`` rows, with missing labels encoded as -1."""
    targets = array(
        *[
            coalesce((col(name).cast("int") > 0).cast("int"), lit(-1))
            for name in categories
        ]
    )
    labelled_df = labels.select("doc_id", targets.alias("targets")).distinct()
    labelled_df = labelled_df.join(documents.select("doc_id").distinct(), "doc_id")
    positive = element_at("targets", -1) == 1
    strata = [
        labelled_df.filter(cond).orderBy(xxhash64("doc_id")).limit(max_rows // 2)
        for cond in (positive, ~positive)
    ]
    sample = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(DataFrame.union(*strata)), "doc_id"
    )
    return stored(
        sample.select(
            xxhash64("text", "targets").alias("draw"), "text", "targets"
        ).distinct()
    )


def _select_vocabulary(
    sample: DataFrame, n_categories: int, max_words: int
) -> tuple[np.ndarray, int]:
    """Return the words most strongly associated with any category, and the sample's distinct word count."""

    @arrow_udf("array<bigint>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        tokenized = (_tokenize(texts[rows]) for rows in arrays.chunk_slices(texts))
        return pa.array(
            [
                np.unique(doc)
                for words, offsets, _ in tokenized
                for doc in np.split(words, offsets[1:-1])
            ]
        )

    count_exprs = [
        count_if(col("targets")[index] == label).alias(f"{name}_{index}")
        for index in range(n_categories)
        for name, label in (("positive", 1), ("negative", 0))
    ]
    totals = sample.agg(*count_exprs).first()
    word_counts = stored(
        sample.select("targets", explode(distinct_words("text")))
        .groupBy("col")
        .agg(*count_exprs)
    )

    def select_top_words(index: int) -> DataFrame:
        names = f"positive_{index}", f"negative_{index}"
        z_score = _association_z_score(
            *map(col, names), *(totals[name] for name in names)
        )
        return (
            word_counts.filter(z_score > 0)
            .orderBy(z_score.desc(), "col")
            .limit(max_words)
            .select("col")
        )

    words = (
        reduce(DataFrame.union, map(select_top_words, range(n_categories)))
        .toArrow()["col"]
        .to_numpy()
    )
    return np.unique(words), word_counts.count()


def _association_z_score(
    positive_doc_freq: np.ndarray | Column,
    negative_doc_freq: np.ndarray | Column,
    positives: int,
    negatives: int,
) -> np.ndarray | Column:
    """Compute the z-score of a word's frequency in positive rows versus negative rows.

    The square root transform stabilizes the variance of the counts, so scores for rare words are not inflated.
    """
    positives = max(positives, 1)
    negatives = max(negatives, 1)
    difference = (positive_doc_freq / positives) ** 0.5 - (
        negative_doc_freq / negatives
    ) ** 0.5
    return 2 * difference / (1 / positives + 1 / negatives) ** 0.5


def _build_design_matrix(
    sample: DataFrame, vocabulary: np.ndarray, n_categories: int
) -> tuple[Features, np.ndarray]:
    def featurize_chunk(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, vocabulary)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        sparse = [
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (features.columns, features.values)
        ]
        return pa.StructArray.from_arrays(
            [*sparse, from_matrix(features.dense)], ["columns", "values", "dense"]
        )

    @arrow_udf("columns array<int>, values array<float>, dense array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [featurize_chunk(texts[rows]) for rows in arrays.chunk_slices(texts)]
        )

    table = (
        with_struct_fields(sample, featurize("text"))
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    columns, values, dense, targets = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("columns", "values", "dense", "targets")
    )
    rows = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(pc.list_value_length(table["columns"]).to_numpy())
    )
    return Features(
        rows, columns, values, dense.reshape(-1, len(STYLE_FEATURES))
    ), targets.reshape(-1, n_categories)


def _fit_link(
    features: Features,
    target: np.ndarray,
    train_mask: np.ndarray,
    words: int,
    n_distinct_words: int,
) -> np.ndarray:
    """Fit one classifier in the chain and return its weights. Feature selection also uses only the training rows."""
    class_masks = [train_mask & (target == 1), train_mask & (target == 0)]
    class_sizes = [int(mask.sum()) for mask in class_masks]
    if not class_sizes[0]:
        return np.where(np.arange(words + features.dense.shape[1]) == words, -np.inf, 0)

    doc_freqs = [
        np.bincount(features.columns, mask[features.rows], words)
        for mask in class_masks
    ]
    z_scores = _association_z_score(*doc_freqs, *class_sizes)
    # The maximum of n standard normal values is about sqrt(2 ln n), so few words pass this threshold by chance.
    significant = z_scores > np.sqrt(2 * np.log(max(n_distinct_words, 1)))
    candidates = np.isin(
        np.arange(words), np.argsort(-z_scores, kind="stable")[:CANDIDATE_WORDS]
    ) & (z_scores > 0)
    weights = _fit_logistic(features, target, train_mask, significant | candidates)
    pruned = (
        candidates
        & ~significant
        & (weights[:words] < MIN_WEIGHT_SHARE * weights[:words].max(initial=0))
    )
    return (
        _fit_logistic(
            features, target, train_mask, (significant | candidates) & ~pruned
        )
        if pruned.any()
        else weights
    )


def _fit_logistic(
    features: Features,
    target: np.ndarray,
    train_mask: np.ndarray,
    word_mask: np.ndarray,
) -> np.ndarray:
    entries = word_mask[features.columns] & train_mask[features.rows]
    n_words = len(word_mask)
    features = Features(
        features.rows[entries],
        features.columns[entries],
        features.values[entries],
        features.dense,
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.margins(weights)
        log_normalizers = np.logaddexp(0, margins)
        errors = train_mask * (np.exp(margins - log_normalizers) - target)
        word_gradient = np.bincount(
            features.columns, errors[features.rows] * features.values, n_words
        )
        gradient = np.append(word_gradient, errors @ features.dense)
        loss = train_mask @ (log_normalizers - target * margins)
        return (
            loss + REG_PARAM / 2 * (weights @ weights),
            gradient + REG_PARAM * weights,
        )

    return minimize(objective, n_words + features.dense.shape[1])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes of the lowercased words (letter runs) and stems, plus per-text offsets and ``STYLE_FEATURES``."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    is_letter = arrays.is_letter(data)
    starts, ends = arrays.find_runs(is_letter, offsets)
    words = arrays.span_hashes(data, starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    stems = ~arrays.span_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES))

    def density(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds)) / np.maximum(
            np.diff(bounds), 1
        )

    raw_data, raw_offsets = arrays.flatten_bytes(texts)
    style = [
        np.ones(len(texts)),
        np.log1p(np.diff(word_offsets)) / 10,
        density(arrays.between(raw_data, "A", "Z"), raw_offsets),
        density(~is_letter & ~arrays.is_space(data), offsets),
        density(
            ~arrays.is_run_start(words, arrays.offsets_to_row_indices(word_offsets)),
            word_offsets,
        ),
    ]
    return (
        np.column_stack([words, stems]).ravel().view(np.int64),
        2 * word_offsets,
        np.column_stack(style),
    )


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> Features:
    """Extract log-scaled term frequencies and dense style features."""
    words, offsets, style = _tokenize(texts)
    columns = (
        pc.index_in(words, pa.array(vocabulary, pa.int64())).fill_null(-1).to_numpy()
    )
    positions = np.flatnonzero(columns >= 0)
    width = max(len(vocabulary), 1)
    pairs, counts = np.unique(
        arrays.offsets_to_row_indices(offsets)[positions] * width + columns[positions],
        return_counts=True,
    )
    return Features(
        pairs // width,
        (pairs % width).astype(np.int32),
        np.log2(1 + counts, dtype=np.float32),
        style,
    )
