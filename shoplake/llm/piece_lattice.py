"""A SentencePiece model as a lattice in which the encoding of a text is the best max-plus path.

The edges are the pieces that occur in the text. In a unigram model an edge weighs its piece's score. In a
byte-pair model a step weighs 0 if the two pieces stay apart and minus infinity if not, which leaves one path:
the one that merging would produce.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import compress, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shoplake.llm.arrays import (
    LazyLookupTable,
    Tokens,
    binary_array,
    byte_view,
    list_array,
    sort_by_length_desc,
    lengths_to_offsets,
)
from shoplake.llm.merges import is_valid_token_pair
from shoplake.llm.tasks import iter_slices

# Constants of the model format: the sign for a space, and what an unknown character costs beyond the worst piece.
_SPACE_SYMBOL = "▁"
_UNKNOWN_PENALTY = 10
_NUM_CODE_POINTS = 0x110000
# Weights are whole numbers, so that sums do not depend on the order in which matrices are combined.
_WEIGHT_SCALE = 1 << 16
_PREFIX_BATCH_SIZE = 1 << 20

Span = tuple[int, int]


class TextSegment(NamedTuple):
    """A text with the edges by which paths enter and leave it. An empty span stands for a start or an end."""

    text: str
    entries: tuple[Span, ...]
    exits: tuple[Span, ...]


class PieceLattice:
    """Encoding, decoding and transfer matrices for one model.

    An edge is labelled with its piece's id, or with ``size`` plus the code point of a character that is no
    piece. Label 0 stands for the start of a text.
    """

    def __init__(self, model: bytes):
        # Generated message classes cannot travel with a task, so the module is imported where it is used.
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        training = proto.trainer_spec
        self._normalizing = proto.normalizer_spec
        self._merging = training.model_type == training.BPE
        unusual = any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in proto.pieces
        )
        if (
            unusual
            or not training.byte_fallback
            or not (self._merging or training.model_type == training.UNIGRAM)
        ):
            raise ValueError(
                "the model must be a unigram or byte-pair model with byte fallback and no user symbols"
            )
        self._processor = SentencePieceProcessor(model_proto=model)
        self.size = len(proto.pieces)
        self._texts = [
            (
                piece.piece.replace(_SPACE_SYMBOL, " ")
                if piece.type == piece.NORMAL
                else ""
            )
            for piece in proto.pieces
        ]
        self.longest = max(map(len, self._texts))
        self._byte_ids = [
            self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]

        scores = np.array([piece.score for piece in proto.pieces])
        self._ranks = {
            text: -score for text, score in zip(self._texts, scores.tolist()) if text
        }
        self._weights = np.round(
            np.append(scores, scores.min() - _UNKNOWN_PENALTY) * _WEIGHT_SCALE
        )
        self._apart = LazyLookupTable(self._stay_apart, slots=2_097_143)

        ids = {text: piece for piece, text in enumerate(self._texts) if text}
        stems = sorted(
            {text[:length] for text in ids for length in range(1, len(text) + 1)}
        )
        node_of = {stem: node for node, stem in enumerate(stems)} | {"": -1}
        self._trie = pd.Index(
            [node_of[stem[:-1]] * _NUM_CODE_POINTS + ord(stem[-1]) for stem in stems]
        )
        self._piece_at = np.array([ids.get(stem, -1) for stem in stems] + [-1])
        # No piece spans the place before a character if no piece holds the two bytes that meet there.
        self._free_cut = np.tile(np.arange(256) >> 6 != 2, 256)
        self._free_cut[
            [
                a << 8 | b
                for text in map(str.encode, ids)
                for a, b in zip(text, text[1:])
            ]
        ] = False

        surfaces = [text.encode() for text in self._texts]
        surfaces[self._processor.unk_id()] = training.unk_surface.encode()
        for byte, piece in enumerate(self._byte_ids):
            surfaces[piece] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Texts as the model sees them, with plain spaces."""
        if (
            self._normalizing.precompiled_charsmap
            or self._normalizing.remove_extra_whitespaces
        ):
            texts = pa.array(
                map(self._processor.normalize, texts.to_pylist()), pa.string()
            )
        elif self._normalizing.add_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, _SPACE_SYMBOL, " ")

    def encode(self, normalized: pa.Array) -> pa.ListArray:
        """The ids of each text. Texts fall apart where no piece can span, and equal parts are solved once."""
        data, bounds = byte_view(normalized)
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = self._free_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        parts = Tokens.of(binary_array(data, cuts), np.searchsorted(cuts, bounds))
        distinct = parts.distinct.cast(pa.large_string())
        paths = [
            self._best_paths(distinct[some])
            for some in iter_slices(distinct, _PREFIX_BATCH_SIZE // 8)
        ]
        return _joined(
            pa.chunked_array(paths, pa.list_(pa.int32()))
            .combine_chunks()
            .take(parts.codes),
            parts.offsets,
        )

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """The text of each list of ids; null if the list is null or holds a null or an id of no piece."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0))
        surfaces = self._surfaces.take(
            pa.array(flat, mask=(flat < 0) | (flat >= self.size))
        )
        texts = pc.if_else(
            ids.is_valid(), pc.binary_join(list_array(surfaces, offsets), b""), None
        ).to_pylist()
        return [
            None if text is None else self._as_text(text, flat[start:])
            for text, start in zip(texts, offsets)
        ]

    def edges_across(self, text: str, cut: int) -> tuple[Span, ...]:
        """The states at a cut: the edges that cover the character after it."""
        starts = range(max(0, cut - self.longest + 1), cut + 1)
        stops = range(cut + 1, len(text) + 1)[: self.longest]
        spans = product(starts, stops)
        return tuple(
            (start, stop)
            for start, stop in spans
            if stop - start == 1 or text[start:stop] in self._ranks
        )

    def transfers(self, chunks: Sequence[TextSegment]) -> list[np.ndarray]:
        """For each chunk, the weight of the best path from each entry on through each exit, up to a constant."""
        ends = [self._ends(chunk) for chunk in chunks]
        distinct = list(dict.fromkeys(stretch for own in ends for stretch in own))
        matrices = {}
        turns = (
            np.cumsum(
                [len(stretch.text) * len(stretch.entries) for stretch in distinct]
            )
            // _PREFIX_BATCH_SIZE
        )
        for turn in np.unique(turns):
            stretches = list(compress(distinct, turns == turn))
            matrices.update(zip(stretches, self._matrices(stretches)))
        return [sum(matrices[stretch] for stretch in own) for own in ends]

    def _ends(self, chunk: TextSegment) -> list[TextSegment]:
        """The chunk without what lies between its first and its last free cut, where all paths agree."""
        text, entries, exits = chunk
        between = range(
            max(stop for _, stop in entries) + 1, min(start for start, _ in exits)
        )
        first, last = (
            next((at for at in places if self._is_free(text, at)), 0)
            for places in (between, between[::-1])
        )
        if not first:
            return [chunk]
        shifted = tuple((start - last, stop - last) for start, stop in exits)
        return [
            TextSegment(text[:first], entries, ((first, first),)),
            TextSegment(text[last:], ((0, 0),), shifted),
        ]

    def _matrices(self, stretches: Sequence[TextSegment]) -> Iterator[np.ndarray]:
        lanes = [
            (text[start:stop], text[stop:])
            for text, entries, _ in stretches
            for start, stop in entries
        ]
        before = np.array([self._label(entry) for entry, _ in lanes])
        offsets, weights, last, _ = self._forward(
            pa.array([rest for _, rest in lanes], pa.string()), before
        )
        first_lanes = lengths_to_offsets(
            [len(stretch.entries) for stretch in stretches]
        )
        for (text, entries, exits), first_lane in zip(stretches, first_lanes):
            entered = np.array([stop for _, stop in entries])
            matrix = np.full((len(entries), len(exits)), -np.inf)
            for column, (start, stop) in enumerate(exits):
                rows = np.flatnonzero(entered <= start)
                at = offsets[first_lane + rows] + start - entered[rows]
                step = (
                    self._step(
                        last[at], np.full(len(rows), self._label(text[start:stop]))
                    )
                    if stop > start
                    else 0
                )
                matrix[rows, column] = weights[at] + step
            yield matrix

    def _forward(
        self, texts: pa.Array, before: np.ndarray | int = 0
    ) -> tuple[np.ndarray, ...]:
        """The Viterbi pass over many texts side by side.

        Returns offsets and, for every prefix from the empty one on, its best weight and its last label and width.
        """
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        points = np.frombuffer(
            byte_view(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        points = np.insert(points, lengths_to_offsets(lengths)[:-1], 0)
        offsets = lengths_to_offsets(lengths + 1)
        weights = np.full(len(points), -np.inf)
        last = np.zeros(len(points), int)
        widths = np.zeros(len(points), int)
        weights[offsets[:-1]], last[offsets[:-1]] = 0, before
        order, left = sort_by_length_desc(lengths)
        firsts = offsets[order]
        # Each edge that has begun but may still grow: its text, where it began, and its node in the trie.
        lane = origin = node = np.zeros(0, int)
        for step, active in enumerate(left):
            going = np.flatnonzero((node >= 0) & (lane < active))
            lane = np.concatenate([lane[going], np.arange(active)])
            origin = np.concatenate([origin[going], firsts[:active] + step])
            end = firsts[lane] + step + 1
            node = self._trie.get_indexer(
                np.append(node[going], np.full(active, -1)) * _NUM_CODE_POINTS
                + points[end]
            )
            label = self._piece_at[node]
            label[-active:] = np.where(
                label[-active:] < 0, self.size + points[end[-active:]], label[-active:]
            )
            whole = np.flatnonzero(label >= 0)
            start = origin[whole]
            end = end[whole]
            label = label[whole]
            offered = weights[start] + self._step(last[start], label)
            np.maximum.at(weights, end, offered)
            # Longer edges come first, so writing in reverse lets them win a tie.
            best = np.flatnonzero(offered == weights[end])[::-1]
            last[end[best]], widths[end[best]] = label[best], end[best] - start[best]
        return offsets, weights, last, widths

    def _best_paths(self, texts: pa.Array) -> pa.ListArray:
        offsets, _, last, widths = self._forward(texts)
        on_path = np.zeros(len(last), bool)
        at = offsets[1:] - 1
        while len(at := at[widths[at] > 0]):
            on_path[at] = True
            at = at - widths[at]
        path = Tokens.of(pa.array(last[on_path]), lengths_to_offsets(on_path)[offsets])
        ids = pa.array(
            map(self._ids, path.distinct.to_numpy().tolist()), pa.list_(pa.int32())
        )
        return _joined(ids.take(path.codes), path.offsets)

    def _step(self, before: np.ndarray, label: np.ndarray) -> np.ndarray:
        if self._merging:
            return np.where(
                self._apart[before * (self.size + _NUM_CODE_POINTS) + label],
                0.0,
                -np.inf,
            )
        return self._weights[np.minimum(label, self.size)]

    def _stay_apart(self, pair: int) -> bool:
        left, right = map(self._text, divmod(pair, self.size + _NUM_CODE_POINTS))
        return is_valid_token_pair(
            left, right, lambda one, other: self._ranks.get(one + other, math.inf)
        )

    def _is_free(self, text: str, at: int) -> bool:
        return self._free_cut[text[at - 1].encode()[-1] << 8 | text[at].encode()[0]]

    def _text(self, label: int) -> str:
        return self._texts[label] if label < self.size else chr(label - self.size)

    def _label(self, text: str) -> int:
        if text in self._ranks:
            return self._processor.piece_to_id(text.replace(" ", _SPACE_SYMBOL))
        return self.size + ord(text) if text else 0

    def _ids(self, label: int) -> list[int]:
        return (
            [label]
            if label < self.size
            else [self._byte_ids[byte] for byte in self._text(label).encode()]
        )

    def _as_text(self, joined: bytes, ids: np.ndarray) -> str:
        """Drop the space that encoding put in front, and give one U+FFFD for each byte that is not UTF-8."""
        if not joined:
            return ""
        first = next(
            piece for piece in map(int, ids) if not self._processor.is_control(piece)
        )
        joined = joined[
            self._normalizing.add_dummy_prefix and self._texts[first].startswith(" ") :
        ]
        try:
            return joined.decode()
        except UnicodeDecodeError:
            return joined.decode(errors="surrogateescape").translate(
                dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
            )


def _joined(lists: pa.ListArray, groups: np.ndarray) -> pa.ListArray:
    """Each group of consecutive lists as one list."""
    return list_array(lists.flatten(), lists.offsets.to_numpy()[groups])
