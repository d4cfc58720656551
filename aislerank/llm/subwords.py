"""SentencePiece encoding and decoding for BPE models, using suffix-array matching.

The distinct segments of a batch are concatenated and indexed by a suffix array. A binary search
per piece gives the range of all its occurrences, which form the edges of a lattice over the text.
The edges are sorted by position and relaxed from left to right.

Summing scores along a path, as unigram models do, would not reproduce a BPE model's ids. Instead,
a sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that BPE encodes the pair's concatenation as the same two pieces. Exactly one
edge into each position therefore extends the encoding of the prefix before that edge, and the
result matches standard pairwise merging.
"""

import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor

from aislerank.llm.words import WordEncoder, Words, iter_text_slices

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
NO_MERGE = np.iinfo(np.int32).max
# Prime, because pair keys are mapped to cache slots modulo this size.
PAIR_CACHE_SLOTS = 2_097_143
# Validation text that encodes differently under any other model type or normalisation.
PROBE_TEXT = " Tokenizers  shouldn't ﬁnd 2,718 unrelated\tＡnswers\nin Straße 😀\x07 "


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary stored as arrays, with literal spaces in place of `SPACE_MARKER`.

    Each matchable piece has one row of merge history: the rank of each merge that builds it, and
    its first and last symbol before that merge. The entry after the last merge has rank `NO_MERGE`.
    """

    texts: pa.Array
    unknown_id: int
    byte_ids: np.ndarray
    alphabet: np.ndarray
    piece_ids: np.ndarray
    spellings: np.ndarray
    step_ranks: np.ndarray
    first_symbols: np.ndarray
    last_symbols: np.ndarray
    merge_keys: np.ndarray
    merge_ranks: np.ndarray


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece BPE model that has byte fallback and does not normalise its input.

    Args:
        path: model file on the driver. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    Raises:
        ValueError: if the model is of any other kind.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    vocab_size = processor.get_piece_size()
    texts = []
    ids = {}
    byte_ids = {}
    for piece_id in range(vocab_size):
        piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        if processor.is_byte(piece_id):
            byte_ids[int(piece[1:-1], 16)] = piece_id
            texts.append(bytes.fromhex(piece[3:-1]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            texts.append(processor.decode([piece_id]).encode())
        else:
            ids[piece] = piece_id
            texts.append(piece.encode())
    if len(byte_ids) < 256 or any(
        " " in piece.lstrip(" ") or "\n" in piece for piece in ids
    ):
        raise ValueError(
            f"{path} has no byte fallback, or pieces that reach across words"
        )

    # Equal scores share a rank; ties are broken in favour of the leftmost merge.
    ranks = np.unique(
        [-processor.get_score(i) for i in range(vocab_size)], return_inverse=True
    )[1]
    rank_by_piece = {piece: int(ranks[piece_id]) for piece, piece_id in ids.items()}
    width = max(map(len, ids))
    merge_history = np.full((3, vocab_size, width), NO_MERGE, np.int32)
    merges, matchable = {}, []
    for piece, piece_id in ids.items():
        for split in range(1, len(piece)):
            if piece[:split] in ids and piece[split:] in ids:
                merges[ids[piece[:split]] * vocab_size + ids[piece[split:]]] = (
                    rank_by_piece[piece]
                )
        symbols, steps = list(piece), []
        while all(symbol in ids for symbol in symbols):
            pair_ranks = [
                rank_by_piece.get(a + b, NO_MERGE)
                for a, b in itertools.pairwise(symbols)
            ]
            best_rank = min(pair_ranks, default=NO_MERGE)
            steps.append((best_rank, ids[symbols[0]], ids[symbols[-1]]))
            if best_rank == NO_MERGE:
                break
            pos = pair_ranks.index(best_rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        # Skip pieces that BPE cannot build from their own characters; no encoding contains them.
        if steps and len(symbols) == 1:
            merge_history[:, piece_id, : len(steps)] = np.transpose(steps)
            matchable.append(piece)

    matchable.sort()
    alphabet = np.array(sorted(ord(piece) for piece in matchable if len(piece) == 1))
    code_points = np.array(matchable, f"U{width}").view(np.uint32).reshape(-1, width)
    length_mask = (
        np.arange(width) < np.array([len(piece) for piece in matchable])[:, None]
    )
    merge_keys = np.array(sorted(merges) + [vocab_size**2])
    model = PieceModel(
        pa.array(texts, pa.large_binary()),
        processor.unk_id(),
        np.array([byte_ids[value] for value in range(256)], np.int32),
        alphabet,
        np.array([ids[piece] for piece in matchable], np.int32),
        ((np.searchsorted(alphabet, code_points) + 1) * length_mask).astype(np.uint16),
        *merge_history,
        merge_keys,
        np.array([merges.get(key, NO_MERGE) for key in merge_keys.tolist()], np.int32),
    )
    if PieceEncoder(model).encode(pa.array([PROBE_TEXT])).to_pylist() != [
        processor.encode(PROBE_TEXT)
    ]:
        raise ValueError(f"{path} is not a BPE model, or it normalises its input")
    return model


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by their first `depth` symbols, which must be positive.

    Uses prefix doubling, except that each round packs as many ranks as fit into one sort key.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    sorted_depth = 1
    while True:
        bits = int(ranks.max()).bit_length()
        n_packed = min(63 // bits, -(-depth // sorted_depth))
        padded = np.pad(ranks, (0, n_packed * sorted_depth))
        keys = np.zeros_like(ranks)
        for offset in range(0, n_packed * sorted_depth, sorted_depth):
            keys = keys << bits | padded[offset : offset + len(ranks)]
        order = np.argsort(keys)
        sorted_depth *= n_packed
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0)


class PieceEncoder:
    """Per-task encoder that caches segment encodings and pair compatibility across batches."""

    def __init__(self, model: PieceModel):
        self.model = model
        # Characters outside the alphabet sort last and match no piece.
        self.symbol_of = np.full(0x110000, len(model.alphabet) + 1, np.uint16)
        self.symbol_of[model.alphabet] = np.arange(1, len(model.alphabet) + 1)
        self.cached_pairs = np.full(PAIR_CACHE_SLOTS, -1)
        self.segments = WordEncoder(self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids.

        No piece spans a newline or extends from a word into the spaces after it. Texts are split
        into segments at those boundaries, and each distinct segment is encoded only once.
        """
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        texts = pc.binary_join_element_wise(prefix, texts, "")
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, offsets[-1])

        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | (data[:-1] == ord("\n"))
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), data_buffer
        )
        segments = segments.dictionary_encode()
        return self.segments(
            Words(
                segments.dictionary,
                segments.indices.to_numpy(),
                np.searchsorted(bounds, offsets),
            )
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        joined = "".join(segments.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.append(0, np.cumsum(pc.utf8_length(segments).to_numpy()))
        starts, ends, pieces = self._find_edges(self.symbol_of[code_points], bounds)
        token_ends, tokens = self._relax(starts, ends, pieces, len(code_points))

        # Byte fallback: encode out-of-vocabulary characters as the ids of their UTF-8 bytes.
        is_unknown = tokens < 0
        unknown = code_points[token_ends[is_unknown] - 1]
        widths = np.ones(len(tokens), np.intp)
        widths[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown, side="right"
        )
        ids = np.repeat(tokens, widths)
        utf8_bytes = np.frombuffer(
            unknown.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids < 0] = self.model.byte_ids[utf8_bytes]
        offsets = np.append(0, np.cumsum(widths))[
            np.searchsorted(token_ends, bounds, side="right")
        ]
        return pa.ListArray.from_arrays(offsets, ids)

    def _find_edges(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece occurrence that lies within one segment."""
        patterns = self.model.spellings
        width = self.model.spellings.shape[1]
        suffixes = build_suffix_array(symbols, width).astype(np.int32)

        def to_bytes(rows: np.ndarray) -> np.ndarray:
            return rows.astype(">u2", order="C").view(f"S{2 * width}").ravel()

        prefixes = to_bytes(
            sliding_window_view(np.pad(symbols, (0, width)), width)[suffixes]
        )
        is_present = (
            np.bincount(np.append(symbols, 0), minlength=len(self.model.alphabet) + 1)
            > 0
        )
        candidates = np.flatnonzero(is_present[patterns].all(axis=1))
        patterns = patterns[candidates]
        lows = np.searchsorted(prefixes, to_bytes(patterns))
        highs = np.searchsorted(
            prefixes, to_bytes(np.where(patterns > 0, patterns, 0xFFFF)), "right"
        )

        counts = highs - lows
        starts = suffixes[
            np.arange(counts.sum()) + np.repeat(highs - counts.cumsum(), counts)
        ]
        ends = starts + np.repeat((patterns > 0).sum(axis=1, dtype=np.int32), counts)
        pieces = np.repeat(self.model.piece_ids[candidates], counts)
        in_segment = (
            ends <= np.repeat(bounds[1:].astype(np.int32), np.diff(bounds))[starts]
        )
        return starts[in_segment], ends[in_segment], pieces[in_segment]

    def _relax(
        self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray, n_symbols: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ends and ids of the edges on the BPE path, with id -1 for unmatched characters.

        The lattice splits into independent sublattices at positions that no edge spans. All
        sublattices are relaxed together, advancing one position per vectorised step.
        """
        positions = np.arange(n_symbols + 1)
        n_opened = np.bincount(starts + 1, minlength=n_symbols + 1)
        is_boundary = (
            np.cumsum(n_opened - np.bincount(ends, minlength=n_symbols + 1)) == 0
        )
        depths = (positions - np.maximum.accumulate(positions * is_boundary))[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]

        last_piece = np.full(n_symbols + 1, -1, np.int32)
        last_start = positions - 1
        depth_offsets = np.append(0, np.cumsum(np.bincount(depths))).tolist()
        for low, high in itertools.pairwise(depth_offsets):
            edges = np.arange(low, high)
            if low > 0:
                edges = edges[
                    self._stay_apart(last_piece[starts[low:high]], pieces[low:high])
                ]
            last_piece[ends[edges]], last_start[ends[edges]] = (
                pieces[edges],
                starts[edges],
            )

        on_path = is_boundary.copy()
        frontier = np.flatnonzero(is_boundary)[1:]
        while len(frontier):
            frontier = last_start[frontier]
            frontier = frontier[~on_path[frontier]]
            on_path[frontier] = True
        token_ends = np.flatnonzero(on_path)[1:]
        return token_ends, last_piece[token_ends]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces."""
        vocab_size = len(self.model.texts)
        keys = left.astype(np.int64) * vocab_size + right
        # Direct-mapped cache: each slot holds its latest pair key, with the result in the low bit.
        cached = self.cached_pairs[keys % PAIR_CACHE_SLOTS]
        misses = np.flatnonzero(cached >> 1 != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            entries = new_keys << 1 | self._replay_merges(
                *np.divmod(new_keys, vocab_size)
            )
            self.cached_pairs[new_keys % PAIR_CACHE_SLOTS] = entries
            cached[misses] = entries[inverse]
        return cached & 1 == 1

    def _replay_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in rank order, returning True if none crosses the boundary."""
        model = self.model
        width = self.model.step_ranks.shape[1]
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left, right = left * width, right * width
        while len(active_pairs):
            keys = model.last_symbols.take(left).astype(np.int64) * len(model.texts)
            keys += model.first_symbols.take(right)
            pos = np.searchsorted(model.merge_keys, keys)
            cross_rank = np.where(
                model.merge_keys[pos] == keys, model.merge_ranks[pos], NO_MERGE
            )
            left_rank = model.step_ranks.take(left)
            right_rank = model.step_ranks.take(right)
            merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_compatible[active_pairs[merges_across]] = False
            is_active = ~merges_across & (np.minimum(left_rank, right_rank) < NO_MERGE)
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            left = left[is_active]
            right = right[is_active]
            active_pairs = active_pairs[is_active]
        return is_compatible


def decode_ids(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    """Decode each list of ids to text, stripping the leading space added during encoding."""
    values = ids.flatten().fill_null(-1).to_numpy()
    values = np.where(
        (values >= 0) & (values < len(model.texts)), values, model.unknown_id
    )
    offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy()))
    parts = pa.LargeListArray.from_arrays(offsets, model.texts.take(values))
    joined = pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).to_pylist()
    return pa.array(
        [text.removeprefix(b" ").decode(errors="replace") for text in joined],
        pa.string(),
    )


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add `ids` (matching SentencePiece) and `round_trips` (whether they decode back to the text).

    Every text round-trips unless it contains `SPACE_MARKER`, which decodes to a space. Null and
    empty texts produce no ids, and empty input returns no rows. Rows are encoded independently,
    and each text must fit in the memory of a single task.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("ids array<int>, round_trips boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(PieceModel(**broadcast_model.value))
        for texts in iter_text_slices(batches):
            ids = encoder.encode(texts)
            round_trips = pc.equal(decode_ids(encoder.model, ids), texts)
            yield pa.StructArray.from_arrays(
                [ids, round_trips], names=["ids", "round_trips"]
            )

    encoded = encode("text")
    return documents.withColumns(
        {"ids": encoded["ids"], "round_trips": encoded["round_trips"]}
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add a `text` column decoded from `ids`.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-range ids
    decode to the unknown piece, and invalid UTF-8 bytes to the replacement character.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), 1024):
                yield decode_ids(
                    PieceModel(**broadcast_model.value), ids[start : start + 1024]
                )

    return encoded.withColumn("text", decode(col("ids").cast("array<int>")))


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document and report whether its ids decode back to the original text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(documents, load_piece_model(model_path)).select(
        "doc_id", "ids", size("ids").alias("n_tokens"), "round_trips"
    )
