"""SentencePiece encoding and decoding.

An Aho-Corasick automaton built from the vocabulary scans each text once. At each position, its
output links list the pieces that end there, and each is used to update that position's best score
(Viterbi).

Unigram scores are the pieces' log probabilities. BPE scores are merge priorities, so summing them
is meaningless. However, a sequence of pieces is the BPE encoding of its text if and only if no
adjacent pair would be merged differently in isolation (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). A BPE transition therefore scores 0 for a compatible pair and negative
infinity otherwise, so the same search produces ids that match the ``sentencepiece`` library.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from repeatscan.llm import ragged
from repeatscan.llm.texts import Kernel, map_texts, to_struct_array, with_struct_fields

_SPACE_MARK = "▁"

# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# Larger batches need fewer passes over the segment cache but use more memory.
_MAX_BATCH_BYTES = 2 << 20
# Per-task cache limits: the number of piece-pair scores, and the bytes of encoded segments.
_CACHE_ENTRIES = 1 << 18
_SOLVED_BYTES = 24 << 20
# Hash width for character pairs. A collision only results in a longer segment.
_PAIR_BITS = 22

# Maps each invalid byte, as escaped by "surrogateescape", to one replacement character.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` columns, without BOS/EOS tokens and without a shuffle.

    Null and empty texts produce no pieces. An out-of-vocabulary character is encoded as its UTF-8
    bytes if the model has byte fallback, and as the unknown piece otherwise. User-defined pieces
    are matched first (leftmost-longest) and are never split.

    Args:
        model_file: Path to a unigram or BPE model. Read only by the submitting process.

    Raises:
        ValueError: If the model type is unsupported or any piece is marked as unused.
    """
    model = read_piece_model(model_file)
    ids = map_texts(
        text, lambda: PieceEncoder(model).encode, "array<int>", _MAX_BATCH_BYTES
    )
    return docs.withColumn("piece_ids", ids).withColumn(
        "n_pieces", size("piece_ids").cast("long")
    )


def decode_pieces(
    df: DataFrame,
    model_file: str,
    ids: Column | str = "piece_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode a column of piece ids into a text column.

    The result is the normalized text, with U+2581 replaced by a space. Null and empty lists decode
    to an empty string, control pieces are dropped, and invalid bytes become U+FFFD. Null and
    out-of-vocabulary ids are treated as the unknown piece.
    """
    model = read_piece_model(model_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(model)
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for batch_slice in ragged.iter_batch_slices(lengths + 1, 1 << 19):
                yield decoder.decode(batch[batch_slice])

    return df.withColumn(output, arrow_udf(decode, "string")(ids))


def encode_and_decode(
    docs: DataFrame, model_file: str, text: str = "text"
) -> DataFrame:
    """Fuse ``encode_pieces`` and ``decode_pieces`` to use one Python worker per task, not two."""
    model = read_piece_model(model_file)

    def make_kernel() -> Kernel:
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            counts = ids.value_lengths().cast(pa.int64())
            return to_struct_array(
                piece_ids=ids, n_pieces=counts, decoded=decoder.decode(ids)
            )

        return round_trip

    result_type = "piece_ids array<int>, n_pieces long, decoded string"
    return with_struct_fields(
        docs, map_texts(text, make_kernel, result_type, _MAX_BATCH_BYTES)
    )


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model data needed for encoding and decoding.

    Attributes:
        content: The serialized model, used by the ``sentencepiece`` normalizer.
        scores: The score of each normal piece.
        user_defined: Pieces that are never split or merged, longest first.
        surfaces, first_surfaces: The decoded bytes for each id, mid-text and at the start of a
            text respectively.
    """

    content: bytes
    is_bpe: bool
    byte_fallback: bool
    unknown_id: int
    ids: dict[str, int]
    scores: dict[str, float]
    user_defined: list[str]
    surfaces: list[bytes]
    first_surfaces: list[bytes]


def read_piece_model(model_file: str) -> PieceModel:
    """Load a SentencePiece model from a local file."""
    content = Path(model_file).read_bytes()
    model = ModelProto.FromString(content)
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if any(piece.type == piece_types.UNUSED for piece in model.pieces):
        raise ValueError("unused pieces are not supported")

    def get_surface(piece: ModelProto.SentencePiece, strip_prefix: str = "") -> bytes:
        if piece.type == piece_types.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        if piece.type == piece_types.UNKNOWN:
            return trainer.unk_surface.encode()
        if piece.type == piece_types.CONTROL:
            return b""
        return piece.piece.removeprefix(strip_prefix).replace(_SPACE_MARK, " ").encode()

    dummy_prefix = _SPACE_MARK * (
        normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
    )
    user_defined = [
        piece.piece for piece in model.pieces if piece.type == piece_types.USER_DEFINED
    ]
    return PieceModel(
        content=content,
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        byte_fallback=trainer.byte_fallback,
        unknown_id=[piece.type for piece in model.pieces].index(piece_types.UNKNOWN),
        ids={piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)},
        scores={
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == piece_types.NORMAL
        },
        user_defined=sorted(user_defined, key=len, reverse=True),
        surfaces=[get_surface(piece) for piece in model.pieces],
        first_surfaces=[get_surface(piece, dummy_prefix) for piece in model.pieces],
    )


class PieceAutomaton:
    """An Aho-Corasick automaton. State 0 is the root (the empty string).

    Attributes:
        moves: The transitions of each state, as a map from character to next state.
        piece: The piece matched at each state, or the empty string.
        failure: Failure links: the state of the longest proper suffix that is a prefix of a piece.
        output: Output links: the state of the longest proper suffix that is a piece, or 0.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        self.moves: list[dict[str, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for character in piece:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.piece.append("")
            self.piece[state] = piece

        self.failure = [0] * len(self.moves)
        self.output = [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            for character, child in self.moves[state].items():
                suffix = self.failure[child] = self.step(self.failure[state], character)
                self.output[child] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming ``character``."""
        while state and character not in self.moves[state]:
            state = self.failure[state]
        return self.moves[state].get(character, 0)


class PieceEncoder:
    """Per-task text encoder. The ``sentencepiece`` library is used only for normalization."""

    def __init__(self, model: PieceModel) -> None:
        self._model, self._scores = model, model.scores
        self._normalize = SentencePieceProcessor(model_proto=model.content).normalize
        self._automaton = PieceAutomaton(model.scores)
        self._user_defined = re.compile("|".join(map(re.escape, model.user_defined)))
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        if model.is_bpe:
            self._step_score = lru_cache(_CACHE_ENTRIES)(self._merge_score)
        else:
            self._step_score = self._unigram_score

        self._inside_a_piece = np.zeros(1 << _PAIR_BITS, bool)
        pairs = _code_points(
            "".join(a + b for piece in model.scores for a, b in pairwise(piece))
        )
        self._inside_a_piece[_hash_pairs(pairs[0::2], pairs[1::2])] = True
        self._forget_segments()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text.

        If two adjacent characters never appear together in a piece, every segmentation has a
        boundary between them. Texts are split at these boundaries, mostly into words, and each
        distinct segment is encoded once.
        """
        normalized = [self._normalize(text) for text in texts.to_pylist()]
        text_offsets = ragged.lengths_to_offsets([len(text) for text in normalized])
        code_points = _code_points("".join(normalized))
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[
            _hash_pairs(code_points[:-1], code_points[1:])
        ]
        is_boundary[text_offsets] = True
        for start, end in self._user_defined_spans(normalized, text_offsets):
            is_boundary[start:end] = False
            is_boundary[start] = is_boundary[end] = True
        boundaries = np.flatnonzero(is_boundary)

        # Segments are stored as UTF-8, where every non-continuation byte starts a character.
        data = np.frombuffer("".join([*normalized, "\0"]).encode(), np.uint8)
        segments = ragged.to_binary(
            data, np.flatnonzero(data & 0xC0 != 0x80)[boundaries]
        )
        ids, offsets = ragged.from_lists(self._solve(segments))
        offsets = offsets[np.searchsorted(boundaries, text_offsets)]

        # Collapse consecutive unknown characters into a single unknown piece.
        is_unknown = ids == self._model.unknown_id
        keep_mask = np.append(~(is_unknown & np.roll(is_unknown, 1)), True)
        keep_mask[offsets] = True
        return ragged.to_lists(
            ids[keep_mask[:-1]],
            ragged.lengths_to_offsets(ragged.row_sums(keep_mask, offsets)),
        )

    def _user_defined_spans(
        self, texts: list[str], offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._model.user_defined:
            return []
        return [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, offsets.tolist())
            for match in self._user_defined.finditer(text)
        ]

    def _solve(self, segments: pa.Array) -> pa.ListArray:
        """Return the piece ids of each segment, running the search only on cache misses."""
        num_cached = len(self._segments)
        dict_encoded = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        uncached = dict_encoded.dictionary[num_cached:]
        order = pc.sort_indices(uncached).to_numpy()
        paths = self._best_paths(
            uncached.take(order).cast(pa.large_string()).to_pylist()
        )
        paths = pa.array(paths, self._paths.type, size=len(uncached)).take(
            np.argsort(order)
        )
        self._segments, self._paths = dict_encoded.dictionary, pa.concat_arrays(
            [self._paths, paths]
        )
        piece_ids = self._paths.take(dict_encoded.indices[num_cached:])
        if self._segments.nbytes + self._paths.nbytes > _SOLVED_BYTES:
            self._forget_segments()
        return piece_ids

    def _forget_segments(self) -> None:
        """Reset the segment cache to the user-defined pieces, which need no search."""
        pieces = self._model.user_defined
        ids = self._model.ids
        self._segments = pa.array(pieces, pa.large_binary())
        self._paths = pa.array([[ids[piece]] for piece in pieces], pa.list_(pa.int32()))

    def _best_paths(self, segments: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids on each segment's Viterbi path.

        The trellis is reused for any prefix shared with the previous segment.
        """
        automaton = self._automaton
        step_score = self._step_score
        scores = self._scores
        state_pieces = automaton.piece
        output_links = automaton.output
        # One entry per prefix: (best score, last piece on that path, automaton state).
        trellis, prev_segment = [(0.0, "", 0)], ""
        for segment in segments:
            prefix_length = 0
            for current_char, prev_char in zip(segment, prev_segment):
                if current_char != prev_char:
                    break
                prefix_length += 1
            del trellis[prefix_length + 1 :]
            prev_segment, state = segment, trellis[-1][2]

            for character in segment[prefix_length:]:
                state = automaton.step(state, character)
                best_score, best_piece = -inf, character
                match = state if state_pieces[state] else output_links[state]
                while match:
                    piece = state_pieces[match]
                    score, prev_piece, _ = trellis[-len(piece)]
                    score += step_score(prev_piece, piece)
                    if score > best_score:
                        best_score, best_piece = score, piece
                    # Transition scores are never positive, so a path scoring 0 is already optimal.
                    match = output_links[match] if best_score else 0
                if character not in scores:
                    score, prev_piece, _ = trellis[-1]
                    score += step_score(prev_piece, character)
                    if score > best_score:
                        best_score, best_piece = score, character
                trellis.append((best_score, best_piece, state))
            yield self._trace_back(trellis)

    def _trace_back(self, trellis: list[tuple[float, str, int]]) -> list[int]:
        model = self._model
        ids = []
        end = len(trellis) - 1
        while end:
            piece = trellis[end][1]
            end -= len(piece)
            if piece in model.scores:
                ids.append(model.ids[piece])
            elif model.byte_fallback:
                ids += [model.ids[f"<0x{byte:02X}>"] for byte in piece.encode()[::-1]]
            else:
                ids.append(model.unknown_id)
        return ids[::-1]

    def _unigram_score(self, _prev_piece: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_score(self, prev_piece: str, piece: str) -> float:
        """Return 0 if BPE on the concatenated pieces reproduces the same pair, otherwise -inf."""
        get_priority = self._scores.get
        symbols = list(prev_piece + piece)
        priorities = [
            get_priority(left + right, -inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        boundary = len(prev_piece) - 1
        while (max_priority := max(priorities, default=-inf)) > -inf:
            merge_index = priorities.index(max_priority)
            if merge_index == boundary:
                return -inf
            boundary -= merge_index < boundary
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del priorities[merge_index]
            for i in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(priorities))
            ):
                priorities[i] = get_priority(symbols[i] + symbols[i + 1], -inf)
        return 0.0 if symbols[-1] == piece else -inf


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint32(4099) + second) & np.uint32((1 << _PAIR_BITS) - 1)


class PieceDecoder:
    """Decodes lists of ids by looking up and concatenating the bytes of each piece."""

    def __init__(self, model: PieceModel) -> None:
        self._forms = pa.array(model.surfaces + model.first_surfaces, pa.binary())
        self._visible = np.array([bool(surface) for surface in model.surfaces])
        self._unknown_id = model.unknown_id

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded text for each list of ids."""
        vocab_size = len(self._visible)
        offsets = ragged.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids >= vocab_size)] = self._unknown_id

        visible_indices = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        joined = pc.binary_join(ragged.to_lists(self._forms.take(ids), offsets), b"")
        return pa.array(
            map(_decode_utf8, joined.to_pylist()), pa.string(), size=len(joined)
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_SURROGATE_REPLACEMENTS)
