"""Words of a batch of texts as arrays, for the operators that work on them inside tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# What a row weighs besides its text, so that a slice of tiny texts is bounded too.
ROW_BYTES = 512


def iter_slice_bounds(
    texts: pa.Array, max_bytes: int = 2**21
) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of whole texts that are no longer than `max_bytes` plus one text.

    Working arrays take tens of bytes per byte of text, which is too much for a whole batch.
    """
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    cuts = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    yield from itertools.pairwise([0, *cuts.tolist(), len(texts)] if len(texts) else [])
    # Or both allocators would keep the batch's freed memory for as long as the worker lives.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = 2**21
) -> Iterator[pa.Array]:
    """The texts of all batches in order, in bounded slices, with nulls as empty texts."""
    for texts in batches:
        for start, stop in iter_slice_bounds(texts, max_bytes):
            yield texts[start:stop].fill_null("")


@dataclass(frozen=True)
class Words:
    """All words of some texts. Those of text i are `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        lists = pc.ascii_split_whitespace(texts)
        parts = lists.flatten()
        # White space at either end of a text leaves an empty part.
        is_word = pc.binary_length(parts).to_numpy() > 0
        words = parts.filter(is_word).dictionary_encode()
        offsets = np.append(0, np.cumsum(is_word))[lists.offsets.to_numpy()]
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def vocabulary_hashes(self) -> np.ndarray:
        """64 bits for each distinct word, the same in every batch."""
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )


class WordEncoder:
    """Turns words into token ids, and remembers the results so that few words are encoded twice.

    `encode` maps an array of distinct words to a list of ids for each. The memory is bounded: when
    it is full, its newer half goes, since the frequent words were among the first to be seen.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_words: int = 1_000_000
    ):
        self.encode, self.max_words = encode, max_words
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, words: Words) -> pa.ListArray:
        """The ids of each text, which are those of its words one after the other."""
        if len(self.known) > self.max_words or self.known.nbytes > 32 * self.max_words:
            half = len(self.known) // 2
            self.known, self.known_ids = self.known[:half], self.known_ids[:half]

        vocabulary = words.vocabulary.cast(pa.string())
        codes = pc.index_in(self.known, value_set=vocabulary).fill_null(-1).to_numpy()
        places = np.full(len(vocabulary), -1)
        places[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self.known) + np.arange(len(new))
            new_words = vocabulary.take(new)
            self.known = pa.concat_arrays([self.known, new_words])
            self.known_ids = pa.concat_arrays([self.known_ids, self.encode(new_words)])
            # Or Arrow would keep the old copies' memory for as long as the worker lives.
            pa.default_memory_pool().release_unused()

        ids = self.known_ids.take(places).take(words.codes)
        return pa.ListArray.from_arrays(
            ids.offsets.to_numpy()[words.offsets], ids.values
        )
