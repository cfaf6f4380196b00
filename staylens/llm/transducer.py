"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

The transducer is the normaliser followed by the closure of a trie of the pieces, with a byte-fallback arc for
any other character. Composing it with a text gives a lattice over the text's positions, and the encoding is
that lattice's shortest path in the tropical semiring (min, +).

In a unigram model a piece's weight is its negated score. The scores of a BPE model are merge ranks, which are
not additive along a path. However, a sequence of pieces is the BPE encoding if and only if no adjacent pair
would merge across its boundary (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). For BPE
the transducer therefore tracks the previous piece, and arcs that cannot follow it have infinite weight.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from staylens.llm.blocks import lengths_to_offsets

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# Size of the input alphabet: all Unicode code points.
NUM_SYMBOLS = 0x110000
NO_PIECE = -1
# Unigram penalty for an unknown character, added to the weight of the rarest piece.
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 19


@dataclass(frozen=True)
class Transducer:
    """A compiled model. Trie arc number `a` is keyed by its state and symbol and leads to state `a + 1`."""

    adds_prefix: bool
    squeezes_blanks: bool
    trie: dict[int, int]
    emitted: np.ndarray
    weights: list[float]
    unknown_id: int
    byte_ids: np.ndarray
    surfaces: list[bytes]
    merge_ranks: dict[str, float] | None
    # For each byte pair, true if no arc spans the boundary between them, so every path splits there.
    breaks: np.ndarray


def _find_break_points(pieces: Iterable[str]) -> np.ndarray:
    breaks = np.ones((256, 256), bool)
    breaks[:, 0x80:0xC0] = False
    for left_byte, right_byte in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        breaks[left_byte, right_byte] = False
    return breaks.ravel()


def compile_model(serialized: bytes) -> Transducer:
    """Compile a serialized unigram or BPE model. Raises ValueError for unsupported features."""
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    spec = model.trainer_spec
    normalizer = model.normalizer_spec
    if (
        spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not spec.byte_fallback
    ):
        raise ValueError(
            "Only unigram and BPE models with byte fallback are supported."
        )
    marks_word_starts = (
        normalizer.escape_whitespaces and not spec.treat_whitespace_as_suffix
    )
    if normalizer.precompiled_charsmap or not marks_word_starts:
        raise ValueError(
            "Only normalisers that just squeeze, prefix and mark blanks are supported."
        )
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("User-defined and unused pieces are not supported.")

    arcs: dict[int, int] = {}
    emitted = {}
    costs = {}
    surfaces = []
    byte_ids = np.zeros(256, np.int32)
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece_types.BYTE:
            surfaces.append(bytes([int(piece.piece[1:-1], 16)]))
            byte_ids[ord(surfaces[-1])] = piece_id
        elif piece.type == piece_types.NORMAL:
            text, state = piece.piece.replace(SPACE_MARKER, " "), 0
            for character in text:
                state = arcs.setdefault(
                    state * NUM_SYMBOLS + ord(character), len(arcs) + 1
                )
            emitted[state], costs[text] = piece_id, -piece.score
            surfaces.append(text.encode())
        else:
            surfaces.append(
                spec.unk_surface.encode() if piece.type == piece_types.UNKNOWN else b""
            )

    is_bpe = spec.model_type == TrainerSpec.BPE
    weights = [1.0 if is_bpe else -piece.score for piece in model.pieces]
    weights[spec.unk_id] = max(weights) + UNKNOWN_PENALTY
    return Transducer(
        adds_prefix=normalizer.add_dummy_prefix,
        squeezes_blanks=normalizer.remove_extra_whitespaces,
        trie=arcs,
        emitted=np.array(
            [emitted.get(state, NO_PIECE) for state in range(len(arcs) + 1)], np.int32
        ),
        weights=weights,
        unknown_id=spec.unk_id,
        byte_ids=byte_ids,
        surfaces=surfaces,
        merge_ranks=costs if is_bpe else None,
        breaks=_find_break_points(costs),
    )


def _trace_boundary_symbols(
    text: str, ranks: dict[str, float]
) -> tuple[list, list] | None:
    """Trace a piece's first and last symbols through its BPE merges, or return None if it is unreachable.

    Each symbol is paired with the maximum rank applied up to and including the merge that consumes it.
    """
    symbols = list(text)
    first_trace = [[symbols[0], -math.inf]]
    last_trace = [[symbols[-1], -math.inf]]
    while len(symbols) > 1:
        rank, pos = min(
            (ranks.get(a + b, math.inf), pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == math.inf:
            return None
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        for trace, symbol in ((first_trace, symbols[0]), (last_trace, symbols[-1])):
            trace[-1][1] = max(trace[-1][1], rank)
            if symbol != trace[-1][0]:
                trace.append([symbol, -math.inf])
    first_trace[-1][1] = last_trace[-1][1] = math.inf
    return first_trace, last_trace


def make_arc_weight_fn(transducer: Transducer) -> Callable[[int], float]:
    """Return a function that maps `prev_piece * vocab_size + piece` to the weight of that transition.

    BPE has too many such arcs to precompute, so their weights are computed lazily and cached.
    """
    ranks = transducer.merge_ranks
    weights = transducer.weights
    vocab_size = len(transducer.surfaces)
    if ranks is None:
        return lambda pair_key: weights[pair_key % vocab_size]

    @cache
    def get_boundary_symbols(piece: int) -> tuple[list, list] | None:
        is_special = piece in (NO_PIECE, transducer.unknown_id)
        return (
            ([], [])
            if is_special
            else _trace_boundary_symbols(transducer.surfaces[piece].decode(), ranks)
        )

    @lru_cache(PAIR_CACHE_SIZE)
    def arc_weight(pair_key: int) -> float:
        """Replay both pieces' merges in rank order; return infinity if a cross-boundary merge applies first."""
        left = get_boundary_symbols(pair_key // vocab_size)
        right = get_boundary_symbols(pair_key % vocab_size)
        if left is None or right is None:
            return math.inf
        tails, heads, i, j = left[1], right[0], 0, 0
        while i < len(tails) and j < len(heads):
            (tail, tail_max_rank), (head, head_max_rank) = tails[i], heads[j]
            boundary_rank = ranks.get(tail + head, math.inf)
            if boundary_rank < tail_max_rank and boundary_rank <= head_max_rank:
                return math.inf
            i, j = (i + 1, j) if tail_max_rank <= head_max_rank else (i, j + 1)
        return weights[pair_key % vocab_size]

    return arc_weight


def shortest_path(
    transducer: Transducer, text: str, weight: Callable[[int], float]
) -> list[int]:
    """Encode one normalised text as piece ids using Viterbi search.

    One state per position is enough: unigram weights do not depend on the previous piece, and under BPE only
    one finite-weight path reaches each position. Ties are broken in favour of the longer last piece.
    """
    best = [(0.0, 0, NO_PIECE)] + [(math.inf, 0, NO_PIECE)] * len(text)
    for start in range(len(text)):
        (distance, _, prev_piece), state = best[start], 0
        for end in range(start + 1, len(text) + 1):
            state = transducer.trie.get(state * NUM_SYMBOLS + ord(text[end - 1]), 0)
            piece = transducer.emitted.item(state)
            if piece == NO_PIECE and end == start + 1:
                piece = transducer.unknown_id
            if piece != NO_PIECE:
                path_cost = distance + weight(
                    prev_piece * len(transducer.surfaces) + piece
                )
                best[end] = min(best[end], (path_cost, start, piece))
            if not state:
                break
    ids, end = [], len(text)
    while end:
        _, end, piece = best[end]
        if piece == transducer.unknown_id:
            ids += map(transducer.byte_ids.item, reversed(text[end].encode()))
        else:
            ids.append(piece)
    return ids[::-1]


class Lattice:
    """A vectorised `shortest_path` search over the prefix tree of many short texts.

    Texts with a common prefix share nodes, and all nodes at the same depth are expanded together.
    """

    def __init__(
        self, transducer: Transducer, weight: Callable[[int], float], max_nodes: int
    ) -> None:
        self.machine, self.weight = transducer, weight
        self.arcs = pd.Index(
            np.fromiter(transducer.trie, np.int64, len(transducer.trie))
        )
        self.distance = np.zeros(max_nodes)
        self.last_piece, self.came_from, self.symbol = np.zeros(
            (3, max_nodes), np.int32
        )
        self.last_piece[0] = NO_PIECE
        # Per frontier node (`deepest`) and lookback length: the partial piece's trie state and start node.
        self.deepest = np.zeros(1, np.int32)
        self.states, self.origins = np.zeros((2, 1, 1), np.int32)

    def extend(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each of the given frontier nodes by one symbol and return the resulting nodes."""
        codes, edges = pd.factorize(parents.astype(np.int64) * NUM_SYMBOLS + symbols)
        parents, symbols = np.divmod(edges, NUM_SYMBOLS)
        nodes = np.arange(len(edges), dtype=np.int32) + self.deepest[-1] + 1
        states, origins = (
            table[parents - self.deepest[0]] for table in (self.states, self.origins)
        )

        row, lookback = np.nonzero(states >= 0)
        next_states = (
            self.arcs.get_indexer(
                states[row, lookback].astype(np.int64) * NUM_SYMBOLS + symbols[row]
            )
            + 1
        )
        pieces = self.machine.emitted[next_states]
        pieces[(lookback == 0) & (pieces == NO_PIECE)] = self.machine.unknown_id
        has_piece = pieces != NO_PIECE
        self.distance[nodes], self.symbol[nodes] = np.inf, symbols
        self._relax(
            origins[row[has_piece], lookback[has_piece]],
            nodes[row[has_piece]],
            pieces[has_piece],
        )

        states[row, lookback] = np.where(next_states > 0, next_states, -1)
        max_length = lookback[next_states > 0].max(initial=-1) + 1
        self.states = np.column_stack([np.zeros_like(nodes), states[:, :max_length]])
        self.origins, self.deepest = (
            np.column_stack([nodes, origins[:, :max_length]]),
            nodes,
        )
        return nodes[codes]

    def _relax(self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray) -> None:
        prev_pieces = self.last_piece[starts].astype(np.int64)
        codes, pair_keys = pd.factorize(
            prev_pieces * len(self.machine.surfaces) + pieces
        )
        path_costs = (
            self.distance[starts]
            + np.fromiter(map(self.weight, pair_keys.tolist()), float)[codes]
        )
        np.minimum.at(self.distance, ends, path_costs)
        is_best = path_costs == self.distance[ends]
        self.last_piece[ends[is_best]], self.came_from[ends[is_best]] = (
            pieces[is_best],
            starts[is_best],
        )

    def outputs(self, final_nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids along the shortest path to each final node, as a ragged array."""
        steps = [(np.arange(len(final_nodes)), final_nodes)]
        while (predecessors := self.came_from[steps[-1][1]]).any():
            steps.append(
                (steps[-1][0][predecessors > 0], predecessors[predecessors > 0])
            )
        path_ids, nodes = map(np.concatenate, zip(*reversed(steps), strict=True))
        nodes, path_offsets = nodes[
            np.argsort(path_ids, kind="stable")
        ], lengths_to_offsets(np.bincount(path_ids))
        ids = self.last_piece[nodes]
        counts = np.ones(len(nodes), np.int64)
        is_unknown = ids == self.machine.unknown_id
        utf8_bytes = [
            chr(symbol).encode() for symbol in self.symbol[nodes[is_unknown]].tolist()
        ]
        counts[is_unknown] = list(map(len, utf8_bytes))
        ids = np.repeat(ids, counts)
        ids[np.repeat(is_unknown, counts)] = self.machine.byte_ids[
            np.frombuffer(b"".join(utf8_bytes), np.uint8)
        ]
        return ids, lengths_to_offsets(counts)[path_offsets]


def shortest_paths(
    transducer: Transducer, texts: list[str], weight: Callable[[int], float]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode normalised, non-empty texts as a ragged array of piece ids."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = lengths_to_offsets(lengths)
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    lattice = Lattice(transducer, weight, len(symbols) + 1)
    nodes = np.zeros(len(texts), np.int32)
    active = np.arange(len(texts))
    for depth in range(lengths.max(initial=0)):
        active = active[lengths[active] > depth]
        nodes[active] = lattice.extend(nodes[active], symbols[starts[active] + depth])
    return lattice.outputs(nodes)
