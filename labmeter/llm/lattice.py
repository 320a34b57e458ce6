"""Build and sample the segmentation lattice of a SentencePiece vocabulary (Kudo, ACL 2018).

A segmentation has a probability proportional to the product of its pieces' weights. Forward filtering
sums the weights of all segmentations of each prefix; backward sampling then draws the last piece in
proportion to its share of that sum, then the one before it, and so on.

The lattice is over UTF-8 bytes, with a plain space for the marker U+2581. A literal marker in the text
therefore matches no piece, is encoded with byte fallback, and is preserved by decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from labmeter.llm.batches import (
    to_binary_array,
    as_byte_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    find_run_starts,
)

_MARKER = "\u2581"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SEGMENTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """Array representation of a SentencePiece model's vocabulary.

    ``trie`` lists the transitions ``256 * node + byte`` ordered by target node, excluding the root 0,
    and ``node_piece`` is the id of the piece that ends at each node. ``joined`` flags the byte pairs
    that are adjacent in at least one piece.
    """

    surfaces: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    trie: pd.Index
    node_piece: np.ndarray
    joined: np.ndarray
    prefix: bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a unigram or BPE model with byte fallback. The model's normalisation is lossy and is not applied."""
        model = SentencePieceProcessor(model_file=path)
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            dtype=np.int32,
        )
        if not all(map(model.is_byte, byte_pieces.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")

        surfaces = [b""] * len(model)
        transitions = {}
        node_piece = []
        adjacent_pairs = np.zeros(1 << 16, dtype=bool)
        for piece in range(len(model)):
            if (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
                or model.is_byte(piece)
            ):
                continue
            surface = surfaces[piece] = (
                model.id_to_piece(piece).replace(_MARKER, " ").encode()
            )
            node = 0
            for byte in surface:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            node_piece += [-1] * (len(transitions) - len(node_piece))
            node_piece[node - 1] = piece
            adjacent_pairs[
                [256 * first + second for first, second in zip(surface, surface[1:])]
            ] = True
        for byte, piece in enumerate(byte_pieces):
            surfaces[piece] = bytes([byte])

        prefix = b" " if model.encode("a", out_type=str)[0].startswith(_MARKER) else b""
        return cls(
            pa.array(surfaces),
            _log_probabilities(model),
            byte_pieces,
            pd.Index(list(transitions)),
            np.array(node_piece, dtype=np.int32),
            adjacent_pairs,
            prefix,
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample a segmentation of each binary text, with piece probabilities raised to the power ``alpha``.

        Every random number is a function of the text's seed and a byte position in it, so a text's
        result does not depend on the rest of the batch.
        """
        prefixed_texts = [
            self.prefix + text if text else b"" for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(prefixed_texts), dtype=np.uint8)
        offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
        boundaries = self._cuts(data, offsets)
        segment_counts = np.diff(np.searchsorted(boundaries, offsets))
        segment_seeds = np.repeat(
            seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * _GOLDEN_RATIO,
            segment_counts,
        )
        piece_by_end = np.full(len(data) + 1, -1, dtype=np.int32)
        for start in range(0, len(segment_seeds), _SEGMENTS_PER_BATCH):
            batch_boundaries = boundaries[start : start + _SEGMENTS_PER_BATCH + 1]
            segments = to_binary_array(data, batch_boundaries).dictionary_encode()
            lattice = _Lattice(self, segments.dictionary, alpha)
            batch_seeds = segment_seeds[start : start + _SEGMENTS_PER_BATCH]
            for ends, pieces in lattice.sample(
                segments.indices.to_numpy(), batch_boundaries[1:], batch_seeds
            ):
                piece_by_end[ends] = pieces
        ends = np.flatnonzero(piece_by_end >= 0)
        return to_list_array(
            piece_by_end[ends], np.diff(np.searchsorted(ends, offsets, side="right"))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes, skipping control, null and unknown ids."""
        pieces = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(pieces, mask=(pieces < 0) | (pieces >= len(self.surfaces)))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded = pc.binary_join(
            to_list_array(self.surfaces.take(valid_ids).fill_null(b""), lengths),
            pa.scalar(b""),
        )
        return pa.array(
            [text.removeprefix(self.prefix) for text in decoded.to_pylist()],
            pa.binary(),
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the character boundaries that no piece can span, such as the start of a word.

        Every segmentation splits at these positions, so the segments between them can be sampled
        independently, and identical segments share one lattice.
        """
        is_split = np.zeros(len(data) + 1, dtype=bool)
        is_split[1:-1] = ~self.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ) & _is_utf8_start_byte(data[1:])
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)


class _Lattice:
    """The concatenated lattices of a batch of segments, after forward filtering.

    Node ``i`` is the position after byte ``i``. Its incoming edges start at ``first_edge[i]``, longest
    piece first, and ``shares`` holds their cumulative probabilities.
    """

    def __init__(self, vocabulary: Vocabulary, segments: pa.Array, alpha: float):
        sizes = pc.binary_length(segments).to_numpy()
        segment_offsets = lengths_to_offsets(sizes)
        data = as_byte_array(segments)
        self.last_node = segment_offsets[1:] - 1
        self.depth = np.arange(1, len(data) + 1) - np.repeat(
            segment_offsets[:-1], sizes
        )

        edges = _edges_by_length(vocabulary, data, np.repeat(sizes, sizes) - self.depth)
        in_degree = np.zeros(len(data), dtype=np.int64)
        for nodes, _ in edges:
            in_degree[nodes] += 1
        # Sort the nodes by depth so that each step of the forward pass covers a contiguous range of edges.
        by_depth = np.argsort(
            self.depth.astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        by_depth = by_depth[in_degree[by_depth] > 0]
        offsets = lengths_to_offsets(in_degree[by_depth])
        self.first_edge = np.empty(len(data), dtype=np.int64)
        self.first_edge[by_depth] = offsets[:-1]

        self.pieces = np.empty(offsets[-1], np.int32)
        self.lengths = np.empty(offsets[-1], np.int64)
        sources = np.empty(offsets[-1], np.int64)
        cursors = self.first_edge + in_degree
        for length, (nodes, pieces) in enumerate(edges, start=1):
            slots = cursors[nodes] = cursors[nodes] - 1
            self.pieces[slots], self.lengths[slots] = pieces, length
            sources[slots] = np.where(self.depth[nodes] == length, -1, nodes - length)
        self.shares = self._filter(
            alpha * vocabulary.log_probabilities[self.pieces],
            sources,
            by_depth,
            offsets,
        )

    def _filter(
        self,
        log_weights: np.ndarray,
        sources: np.ndarray,
        by_depth: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Run the forward pass in log space and return each edge's cumulative probability in units of 2^-32."""
        # The extra last entry is a sentinel for the start of every segment.
        forward = np.zeros(len(self.depth) + 1)
        probabilities = np.empty(len(log_weights))
        depth_offsets = [*find_run_starts(self.depth[by_depth]).tolist(), len(by_depth)]
        for low, high in zip(depth_offsets, depth_offsets[1:]):
            edges = slice(offsets[low], offsets[high])
            starts = offsets[low:high] - offsets[low]
            counts = offsets[low + 1 : high + 1] - offsets[low:high]
            terms = forward[sources[edges]] + log_weights[edges]
            max_terms = np.maximum.reduceat(terms, starts)
            terms = np.exp(terms - max_terms.repeat(counts))
            totals = np.add.reduceat(terms, starts)
            forward[by_depth[low:high]] = max_terms + np.log(totals)
            probabilities[edges] = terms / totals.repeat(counts)

        # Integer sums are exact, so a node's probabilities do not depend on the nodes stored before it.
        prefix_sums = lengths_to_offsets((probabilities * 2**32).astype(np.int64))
        cumulative = prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(
            np.diff(offsets)
        )
        cumulative[offsets[1:] - 1] = 2**32
        return cumulative

    def sample(
        self, segment_indices: np.ndarray, ends: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple]:
        """Sample backward from the segments' ``ends``, yielding end positions and piece ids at each step."""
        nodes = self.last_node[segment_indices]
        while len(nodes):
            draws = (mix64(seeds + ends.view(np.uint64) * _GOLDEN_RATIO) >> 32).view(
                np.int64
            )
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(self.shares[edges] <= draws)
            while len(pending):
                edges[pending] += 1
                pending = pending[self.shares[edges[pending]] <= draws[pending]]
            yield ends, self.pieces[edges]
            lengths = self.lengths[edges]
            active = np.flatnonzero(self.depth[nodes] > lengths)
            nodes = (nodes - lengths)[active]
            ends = (ends - lengths)[active]
            seeds = seeds[active]


def _edges_by_length(
    vocabulary: Vocabulary, data: np.ndarray, remaining_bytes: np.ndarray
) -> list[tuple]:
    """Return the last-byte positions and ids of the pieces found in ``data``, grouped by length from 1.

    ``remaining_bytes`` counts the bytes after each position in its segment. A character that is not
    itself a piece gets a byte fallback edge for each of its bytes.
    """
    is_start = _is_utf8_start_byte(data)
    is_start[0], is_start[1:] = True, is_start[1:] | (remaining_bytes[:-1] == 0)
    positions = np.flatnonzero(is_start)
    char_widths = np.diff(positions, append=len(data))
    is_piece = np.zeros(len(positions), dtype=bool)

    edges = []
    char_indices = np.arange(len(positions))
    nodes = np.zeros(len(positions), dtype=np.int64)
    while len(positions):
        transitions = vocabulary.trie.get_indexer(256 * nodes + data[positions])
        pieces = np.where(transitions >= 0, vocabulary.node_piece[transitions], -1)
        matched = np.flatnonzero(pieces >= 0)
        edges.append((positions[matched], pieces[matched]))
        is_piece[
            char_indices[matched][char_widths[char_indices[matched]] == len(edges)]
        ] = True
        active = np.flatnonzero((transitions >= 0) & (remaining_bytes[positions] > 0))
        positions = positions[active] + 1
        char_indices = char_indices[active]
        nodes = transitions[active] + 1

    fallback_positions = np.flatnonzero(np.repeat(~is_piece, char_widths))
    fallback_edges = (
        fallback_positions,
        vocabulary.byte_pieces[data[fallback_positions]],
    )
    edges[0] = tuple(map(np.concatenate, zip(edges[0], fallback_edges)))
    return edges


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _log_probabilities(model: SentencePieceProcessor) -> np.ndarray:
    """Return each piece's log probability. Unigram scores are used as is. BPE scores are integers that
    only rank merges by frequency, so probabilities are estimated from piece order using Zipf's law.
    """
    scores = np.array([model.get_score(piece) for piece in range(len(model))])
    if not np.array_equal(scores, scores.round()):
        return scores
    zipf = 1 / np.arange(1, len(scores) + 1)
    return np.log(zipf / zipf.sum())
