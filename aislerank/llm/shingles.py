"""Convert texts to sets of word shingles for similarity comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislerank.functions.hashing import GOLDEN_RATIO
from aislerank.llm.words import Words

SHINGLE_WORDS = 5


def compute_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than five words yields a single shingle; a text with no words yields none.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.vocabulary_hashes()[words.codes]
    lengths = np.diff(words.offsets)
    words_remaining = np.repeat(words.offsets[1:], lengths) - np.arange(len(hashes))
    padded = np.pad(hashes, (0, SHINGLE_WORDS))
    shingles = np.zeros_like(hashes)
    for shift in range(SHINGLE_WORDS):
        shifted_hashes = padded[shift : shift + len(hashes)] * (words_remaining > shift)
        shingles = shingles * GOLDEN_RATIO + shifted_hashes

    shingle_sets = []
    for start, length in zip(words.offsets.tolist(), lengths.tolist()):
        text_shingles = np.sort(
            shingles[start : start + max(length - SHINGLE_WORDS + 1, min(length, 1))]
        )
        shingle_sets.append(
            np.concatenate(
                [
                    text_shingles[:1],
                    text_shingles[1:][text_shingles[1:] != text_shingles[:-1]],
                ]
            )
        )
    return shingle_sets
