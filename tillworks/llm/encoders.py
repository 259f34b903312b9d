"""Encoders that convert texts to rows of little-endian 32-bit token ids inside Spark tasks."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm import arrays

# Approximate amount of text passed to the tokenizer per call.
ENCODE_CHUNK_BYTES = 2**13

# Delimiter between words that are encoded together, chosen because it rarely occurs in real text.
SEPARATOR = "\x01"

# Size limit for the cache of words and their token ids. Entries that would exceed it are not cached.
MAX_CACHE_BYTES = 48 * 2**20


class Encoder:
    """Encodes whole texts with a tokenizer loaded from a JSON ``definition``."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of each text, one chunk of texts at a time."""
        for row_slice in arrays.chunk_slices(texts, ENCODE_CHUNK_BYTES):
            id_lists = self._ids(texts[row_slice].to_pylist())
            ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
            yield arrays.to_binary_array(
                ids, arrays.lengths_to_offsets(list(map(len, id_lists)))
            )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class WordEncoder(Encoder):
    """Caching encoder for tokenizers that drop whitespace. Returns the same ids but only encodes uncached words."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        offsets = word_lists.offsets.to_numpy()
        words = word_lists.flatten().dictionary_encode()
        del word_lists
        ids_per_word = self._look_up(words.dictionary)
        for row_slice in arrays.chunk_slices(texts):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            ids, word_offsets = arrays.flatten_bytes(
                ids_per_word.take(words.indices[bounds[0] : bounds[-1]])
            )
            yield arrays.to_binary_array(ids, word_offsets[bounds - bounds[0]])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding any cache misses."""
        word_indices = pc.index_in(self.known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(uncached_words)
        )
        updated_cache = pa.concat_batches(
            [self.known, *self._encode_words(uncached_words)]
        )
        if updated_cache.nbytes <= MAX_CACHE_BYTES:
            self.known = updated_cache
        return updated_cache["ids"].take(cache_indices)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.RecordBatch]:
        """Encode each chunk of words as one string, which costs a third less than encoding them individually."""
        (separator_ids,) = self._ids([SEPARATOR])
        for chunk in (
            words[row_slice]
            for row_slice in arrays.chunk_slices(words, ENCODE_CHUNK_BYTES)
        ):
            (ids,) = np.array(
                self._ids([f" {SEPARATOR} ".join([*chunk.to_pylist(), ""])]), "<u4"
            )
            ends = np.flatnonzero(np.isin(ids, separator_ids))
            if len(separator_ids) == 1 and len(ends) == len(chunk):
                ids_per_word = arrays.to_binary_array(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
            else:
                ids_per_word = pa.concat_arrays(list(super().encode(chunk)))
            yield pa.record_batch({"word": chunk, "ids": ids_per_word})
