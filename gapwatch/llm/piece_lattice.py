"""SentencePiece segmentation lattice with a forward Viterbi pass and backward A* search.

The forward pass computes the best score from the start to every position. A* searches from the end
using those scores as an exact heuristic, so it completes paths in descending score order
(Nagata, 1994; Kudo, "Subword regularization", 2018).
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from gapwatch.llm import arrays

# Scores are quantized to multiples of this unit, so sums are order-independent and ties are exact.
SCORE_UNIT = 2.0**-16
NO_ALTERNATIVE = (1 << 31) - 1

_UNREACHABLE_SCORE = -(1 << 60)
_SPACE_MARK = "▁"
# One vectorized step costs about as much as this many iterations of a plain Python loop.
_MIN_LANES = 24


class Vocabulary:
    """Pieces and scores of a SentencePiece model with byte fallback.

    Unigram model scores are log probabilities. A BPE model only ranks its pieces, so their log
    probabilities are derived from the ranks using Zipf's law.
    """

    def __init__(self, model_proto: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = range(sp.vocab_size())
        self.no_piece = sp.unk_id()
        self.byte_ids = np.array(
            [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if self.no_piece in self.byte_ids:
            raise ValueError("the model must have byte fallback")

        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        regular = {
            piece: sp.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        id_to_bytes = regular | {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in ids], pa.large_binary()
        )
        self.scores = _quantize_scores(np.array([sp.get_score(piece) for piece in ids]))
        self.scores[self.no_piece] = _UNREACHABLE_SCORE
        self._build_trie(regular)

    def _build_trie(self, pieces: dict[int, bytes]) -> None:
        """Build the byte trie and flag the byte pairs that occur within a piece in `bridged`.

        Node 0 is the dead state and node 1 is the root.
        """
        prefixes = {
            text[:end] for text in pieces.values() for end in range(len(text) + 1)
        }
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes), start=1)}
        self.children = np.zeros(
            (len(nodes) + 1, 256), dtype=np.min_scalar_type(len(nodes))
        )
        self.bridged = np.zeros((256, 256), dtype=bool)
        for prefix, node in nodes.items():
            if prefix:
                self.children[nodes[prefix[:-1]], prefix[-1]] = node
            if len(prefix) > 1:
                self.bridged[prefix[-2], prefix[-1]] = True
        self.bridged[:, 0x80:0xC0] = True
        self.piece_at = np.full(
            len(nodes) + 1, self.no_piece, np.min_scalar_type(len(self.scores))
        )
        self.piece_at[[nodes[text] for text in pieces.values()]] = list(pieces)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to text, stripping the leading space added by encoding."""
        pieces, offsets = arrays.flatten_lists(ids)
        pieces = pieces.fill_null(self.no_piece).to_numpy()
        pieces = np.where(
            (pieces >= 0) & (pieces < len(self.scores)), pieces, self.no_piece
        )
        data, piece_offsets = arrays.strings_to_bytes(self._spellings.take(pieces))
        texts = arrays.bytes_to_strings(data, piece_offsets[offsets])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = texts.view(pa.large_binary()).to_pylist()
            texts = pa.array(
                [text.decode(errors="replace") for text in raw], pa.large_string()
            )
        trimmed = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), trimmed, texts)


class Lattice:
    """Segmentation lattice and Viterbi forward scores for a batch of non-empty texts.

    Arrays have one row per byte, representing the position after that byte. `_pieces` has one
    column per piece length, holding the id of the piece that ends at that position.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary) -> None:
        data, self._bounds = arrays.strings_to_bytes(texts)
        self._vocabulary = vocabulary
        self._pieces = self._matching_pieces(data)
        self._forward = np.zeros(len(data), dtype=np.int64)
        self._best_length = np.zeros(len(data), dtype=np.int64)
        self._detour = np.zeros(len(data), dtype=np.int64)
        longest_first = np.argsort(-np.diff(self._bounds))
        for text_idx in longest_first[:_MIN_LANES]:
            self._forward_alone(text_idx)
        self._forward_in_lockstep(longest_first[_MIN_LANES:])

    def _matching_pieces(self, data: np.ndarray) -> np.ndarray:
        vocabulary = self._vocabulary
        has_next = np.ones(len(data), dtype=bool)
        has_next[self._bounds[1:] - 1] = False
        columns = []
        pos = np.arange(len(data))
        nodes = vocabulary.children[1].take(data)
        while len(pos):
            columns.append(
                np.full(len(data), vocabulary.no_piece, vocabulary.piece_at.dtype)
            )
            columns[-1][pos] = vocabulary.piece_at.take(nodes)
            active = np.flatnonzero((nodes > 0) & has_next.take(pos))
            pos = pos.take(active) + 1
            nodes = vocabulary.children.take(
                nodes.take(active) * np.int64(256) + data.take(pos)
            )
        columns += [np.full_like(columns[0], vocabulary.no_piece)] * (4 - len(columns))
        pieces = np.column_stack(columns)

        # Fall back to byte pieces for out-of-vocabulary characters.
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        lengths = np.diff(char_offsets)
        is_unknown = pieces[char_offsets[1:] - 1, lengths - 1] == vocabulary.no_piece
        fallback_pos = arrays.concat_ranges(
            char_offsets[:-1][is_unknown], lengths[is_unknown]
        )
        pieces[fallback_pos, 0] = vocabulary.byte_ids[data[fallback_pos]]
        return pieces

    def _forward_alone(self, text_idx: int) -> None:
        """Run scalar Viterbi on one long text that would be a straggler in the vectorized pass."""
        rows = slice(self._bounds[text_idx], self._bounds[text_idx + 1])
        pieces = self._pieces[rows]
        forward = [0] + [_UNREACHABLE_SCORE] * len(pieces)
        second_best = forward.copy()
        best_length = [0] * len(forward)
        ends, cols = np.nonzero(pieces != self._vocabulary.no_piece)
        scores = self._vocabulary.scores[pieces[ends, cols]]
        for end, length, score in zip(
            *map(memoryview, (ends + 1, cols + 1, scores)), strict=True
        ):
            total = forward[end - length] + score
            if total > forward[end]:
                forward[end], second_best[end], best_length[end] = (
                    total,
                    forward[end],
                    length,
                )
            elif total > second_best[end]:
                second_best[end] = total
        self._forward[rows], self._best_length[rows] = forward[1:], best_length[1:]
        self._detour[rows] = self._forward[rows] - second_best[1:]

    def _forward_in_lockstep(self, longest_first: np.ndarray) -> None:
        """Run Viterbi vectorized across the given texts, advancing one byte per step."""
        starts = self._bounds[longest_first]
        lengths = np.diff(self._bounds)[longest_first]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        history = np.zeros((len(starts), 1), dtype=np.int64)
        for step, n_active in enumerate(active_counts.tolist()):
            pos = starts[:n_active] + step
            history = history[:n_active, : self._pieces.shape[1]]
            totals = history + self._vocabulary.scores.take(
                self._pieces[pos, : history.shape[1]]
            )
            lanes = np.arange(n_active)
            best_idx = totals.argmax(axis=1)
            best_scores = self._forward[pos] = totals[lanes, best_idx]
            self._best_length[pos] = best_idx + 1
            totals[lanes, best_idx] = _UNREACHABLE_SCORE
            self._detour[pos] = best_scores - totals[lanes, totals.argmax(axis=1)]
            history = np.column_stack([best_scores, history])

    def best_paths(self) -> pa.StructArray:
        """Return each text's best path: `ids`, `score` and `detour` (margin over second best)."""
        on_path = np.zeros(len(self._forward), dtype=bool)
        pos = self._bounds[1:] - 1
        starts = self._bounds[:-1]
        while len(pos):
            on_path[pos] = True
            pos = pos - self._best_length[pos]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        ends = np.flatnonzero(on_path)
        bounds = ends.searchsorted(self._bounds)
        ids = self._pieces[ends, self._best_length[ends] - 1].astype(np.int32)
        return arrays.make_struct_array(
            ids=arrays.make_list_array(ids, bounds),
            score=self._forward[self._bounds[1:] - 1],
            detour=np.minimum(
                np.minimum.reduceat(self._detour[ends], bounds[:-1]), NO_ALTERNATIVE
            ),
        )

    def n_best(self, text_idx: int, n: int) -> list[tuple[int, list[int]]]:
        """Return the scores and ids of up to `n` best paths for one text, using backward A*.

        The heuristic is exact, so every partial path can reach its estimated score and the queue
        can be pruned to the number of paths still needed.
        """
        rows = slice(self._bounds[text_idx], self._bounds[text_idx + 1])
        heuristic = [0, *self._forward[rows].tolist()]
        pieces = self._pieces[rows]
        scores = self._vocabulary.scores
        no_piece = self._vocabulary.no_piece
        counter = count()
        # Break ties by the position closest to the start to avoid expanding every tied path.
        queue = [(-heuristic[-1], len(pieces), next(counter), 0, None)]
        results = []
        while queue := sorted(queue)[: n - len(results)]:
            _, pos, _, score, path = queue.pop(0)
            if pos == 0:
                results.append((score, _linked_path_to_ids(path)))
                continue
            for length, piece in enumerate(pieces[pos - 1, :pos].tolist(), start=1):
                if piece != no_piece:
                    start = pos - length
                    total = score + scores.item(piece)
                    estimated_score = total + heuristic[start]
                    queue.append(
                        (-estimated_score, start, next(counter), total, (piece, path))
                    )
        return results


def _linked_path_to_ids(path: tuple | None) -> list[int]:
    ids = []
    while path:
        piece, path = path
        ids.append(piece)
    return ids


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    if (scores == np.round(scores)).all():
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return np.round(scores / SCORE_UNIT).astype(np.int64)
