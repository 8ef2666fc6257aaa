"""SentencePiece encoding and decoding, using a Viterbi search shared across words with a common prefix.

Each task splits a block of texts into words at space markers and sorts the distinct words missing from its worker's
cache. Sorted order is a depth-first traversal of their trie: the forward scores of the common prefix stay on a stack,
and only the new characters are searched.

A unigram model scores a transition by its piece's log-probability. BPE scores are merge ranks, which are not additive.
For BPE, a transition instead costs 0 if merging keeps the previous and current pieces separate, and is invalid
otherwise. Exactly one path has only valid transitions, and it matches the model's own encoding.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from math import inf
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flagfall.llm.blocks import (
    Words,
    slice_by_size,
    sizes_to_offsets,
    release_freed_memory,
    concat_word_encodings,
    to_string_list,
    text_blocks,
    with_computed_columns,
)
from flagfall.llm.memory import WordCache, cache_per_worker
from flagfall.llm.text import null_to_empty

SPACE_MARKER = "▁"

_UNKNOWN_PENALTY = 10.0
_STEP_CACHE_SIZE = 1 << 19
_WORD_CACHE_BYTES = 1 << 24
_ENCODE_BLOCK_BYTES = 6 << 20
_EXPAND_CHUNK_BYTES = 1 << 19
_UNPACK_BATCH_WORDS = 1 << 12
_DECODE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a SentencePiece model. `mark` normalizes texts and replaces spaces with `SPACE_MARKER`."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    mark: Callable[[list[str]], list[str]]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a BPE or unigram `.model` without user-defined symbols. Raises ValueError if a piece spans words."""
        processor = SentencePieceProcessor(model_file=path)
        ids, byte_ids, surfaces = {}, [], []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                ids[piece] = piece_id
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in ids):
            raise ValueError(f"{path} has pieces that reach across words.")
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        is_bpe = all(score.is_integer() for score in scores.values())
        return cls(
            ids,
            scores,
            surfaces,
            byte_ids,
            processor.unk_id(),
            is_bpe,
            processor.normalize,
        )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `piece_ids` for the full `text`, and a `round_trip` flag for whether they decode to exactly that text.

    Null and empty texts have no ids. An out-of-vocabulary character falls back to its bytes, or to one unknown id if
    the model has no byte pieces. A literal `SPACE_MARKER` decodes as a space, so `round_trip` is false for its text.
    Ties between paths are broken in favor of the longer last piece. All rows (including duplicates) and columns are
    preserved; existing `piece_ids` and `round_trip` columns are replaced. Runs as a single scan without a shuffle.
    """
    get_worker_state = cache_per_worker(
        docs.sparkSession,
        lambda: (
            WordCache(SharedPrefixSearch(model).encode, _WORD_CACHE_BYTES),
            _Decoder(model),
        ),
    )

    def encode_blocks(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        word_cache, decoder = get_worker_state()
        for block in text_blocks(batches, _ENCODE_BLOCK_BYTES):
            for texts, ids in _encode_in_chunks(block, model, word_cache):
                yield ids, pc.equal(decoder.decode(ids), texts)
            release_freed_memory()

    return with_computed_columns(
        docs,
        null_to_empty("text"),
        encode_blocks,
        "piece_ids array<int>, round_trip boolean",
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace `text`, decoded from `piece_ids`. All rows and other columns are preserved.

    A null or empty list decodes to an empty string. Null ids and control ids produce no output, an out-of-vocabulary
    id decodes as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        decoder = _Decoder(model)
        for ids in batches:
            yield (decoder.decode(ids),)

    ids = F.coalesce(F.array_compact(F.col("piece_ids").cast("array<long>")), F.array())
    return with_computed_columns(encoded_df, ids, decode_batches, "text string")


class SharedPrefixSearch:
    """A per-worker Viterbi search that caches recent lattice transitions."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._openings = {
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        }
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._forget()

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of each word. Words must already be normalized by `PieceModel.mark`."""
        if (
            sum(map(len, (*self._moves.values(), *self._steps.values())))
            > _STEP_CACHE_SIZE
        ):
            self._forget()
        order = pc.sort_indices(words).to_numpy()
        reversed_ids = self._ids_backwards
        ids, offsets = array("i"), array("i", [0])
        # One entry per trie level: the best forward score, that path's last piece, and the outgoing transitions.
        stack = [(0.0, "", self._moves[""])]
        prev_word = ""
        neg_inf = -inf
        index_batches = (
            order[start : start + _UNPACK_BATCH_WORDS]
            for start in range(0, len(order), _UNPACK_BATCH_WORDS)
        )
        for word in chain.from_iterable(
            to_string_list(words.take(indices)) for indices in index_batches
        ):
            prefix_length = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_length += 1
            del stack[prefix_length + 1 :]
            for char in word[prefix_length:]:
                transitions, candidates = stack[-1][2][char]
                best_score, best_piece = neg_inf, char
                for piece, stack_offset, transition_scores in candidates:
                    score, prev_piece, _ = stack[stack_offset]
                    score += transition_scores[prev_piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if score == 0.0:
                            break  # Scores are never positive, so 0 is optimal.
                stack.append((best_score, best_piece, transitions))
            depth, prev_word = len(word), word
            while depth:
                piece = stack[depth][1]
                ids.extend(reversed_ids[piece])
                depth -= len(piece)
            offsets.append(len(ids))
        # Backtracking emits each path in reverse. Reversing everything fixes that, and puts words in descending order.
        encodings_desc = pa.ListArray.from_arrays(
            len(ids) - np.array(offsets)[::-1], np.array(ids)[::-1]
        )
        return encodings_desc.take(np.argsort(order[::-1]))

    def _forget(self) -> None:
        score_transition = self._bpe_step if self._model.is_bpe else self._unigram_step
        self._moves = _Memo(
            lambda state: _Memo(lambda char: self._arrive(state + char))
        )
        self._steps = _Memo(
            lambda piece: _Memo(lambda prev_piece: score_transition(prev_piece, piece))
        )
        self._history, self._ids_backwards = _Memo(self._merge_history), _Memo(
            self._find_ids_backwards
        )

    def _arrive(self, text: str) -> tuple[dict, list[tuple]]:
        """Return the next state's transitions and the candidate pieces that end `text`, longest first.

        The next state is the longest suffix of `text` that is a prefix of some piece.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        state = next(suffix for suffix in suffixes if suffix in self._openings)
        candidates = [
            intern(suffix)
            for suffix in suffixes
            if len(suffix) == 1 or suffix in self._model.ids
        ]
        return self._moves[state], [
            (piece, -len(piece), self._steps[piece]) for piece in candidates
        ]

    def _find_ids_backwards(self, piece: str) -> array:
        model = self._model
        if piece in model.ids or not model.byte_ids:
            return array("i", [model.ids.get(piece, model.unknown_id)])
        return array("i", [model.byte_ids[byte] for byte in reversed(piece.encode())])

    def _unigram_step(self, _prev_piece: str, piece: str) -> float:
        return self._model.scores.get(piece, self._unknown_score)

    def _bpe_step(self, prev_piece: str, piece: str) -> float:
        """Replay both pieces' merges in priority order, returning -inf if a merge across their boundary comes first."""
        left = self._history[prev_piece]
        right = self._history[piece]
        if right[-1][1] != piece:
            return -inf
        i = j = 0
        while prev_piece:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left[i],
                right[j],
            )
            boundary_score = self._model.scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return -inf
            if left_score == right_score == -inf:
                break
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return 0.0

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each stage of merging `piece` in isolation."""
        symbols, history = list(piece), []
        while symbols:
            scores = [
                self._model.scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return history


class _Memo(dict):
    """A dict that memoizes a function, so a cache hit costs only a dictionary lookup."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class _Decoder:
    def __init__(self, model: PieceModel):
        self._size = len(model.surfaces)
        self._unknown_id = model.unknown_id
        self._visible = np.array([bool(surface) for surface in model.surfaces])
        # Each text's first piece uses a second copy of the table, without the leading space added by encoding.
        first_surfaces = list(model.surfaces)
        if model.mark(["a"])[0].startswith(SPACE_MARKER):
            for piece_id in model.ids.values():
                first_surfaces[piece_id] = first_surfaces[piece_id].removeprefix(b" ")
        self._surfaces = pa.array(model.surfaces + first_surfaces, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        chunks = slice_by_size(
            pc.list_value_length(id_lists).to_numpy(), _DECODE_BATCH_SIZE
        )
        return pa.chunked_array(
            [self._decode_part(id_lists[chunk]) for chunk in chunks], pa.string()
        ).combine_chunks()

    def _decode_part(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        is_visible = self._visible[ids]
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += self._size
        # A multi-byte character never spans a control id, so decode the segments between control ids separately.
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
        segments = _as_text(
            pc.binary_join(
                pa.ListArray.from_arrays(boundaries, self._surfaces.take(ids)), b""
            )
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), segments), ""
        )


def _encode_in_chunks(
    block: pa.Array, model: PieceModel, word_cache: WordCache
) -> Iterator[tuple]:
    """Yield consecutive chunks of a block with their piece ids. Words from all chunks are encoded in one search.

    Normalized texts and ids use several times the memory of the input, so they are materialized one chunk at a time.
    """
    chunks = list(text_blocks([block], _EXPAND_CHUNK_BYTES))
    chunk_words = [
        _split_at_markers(pa.array(model.mark(to_string_list(texts)), pa.string()))
        for texts in chunks
    ]
    all_words = pa.concat_arrays(
        [words.distinct for words in chunk_words]
    ).dictionary_encode()
    release_freed_memory()
    encodings = word_cache.recall(all_words.dictionary)
    start = 0
    release_freed_memory()
    for texts, words in zip(chunks, chunk_words):
        yield texts, concat_word_encodings(
            words, encodings.take(all_words.indices.slice(start, len(words.distinct)))
        )
        start += len(words.distinct)


def _as_text(encoded: pa.BinaryArray) -> pa.StringArray:
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            data.decode(errors="surrogateescape") for data in encoded.to_pylist()
        )
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped],
            pa.string(),
        )


def _split_at_markers(texts: pa.StringArray) -> Words:
    """Split normalized texts before each run of space markers, without copying their bytes."""
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    first_byte, second_byte, third_byte = SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first_byte)
        & (data[1:-1] == second_byte)
        & (data[2:] == third_byte)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data_buffer
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(offsets, text_offsets),
    )
