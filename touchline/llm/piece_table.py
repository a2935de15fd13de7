"""Build the vocabulary lookup table that the lattice joins substrings against.

Each lattice edge is bit-packed into one integer, its *code*. From high to low bits, it holds the edge's end position,
its length and its piece's row index in this table. Codes stored in the table have an end position of 0.
"""

import math
from bisect import bisect_left
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa

from touchline.llm.pieces import PieceModel

END_SHIFT = 32
LENGTH_SHIFT = 24

_SCHEMA = pa.schema(
    {"piece": pa.string(), "id": pa.int32(), "score": pa.float64()}
    | dict.fromkeys(["code", "left", "right", "precedes"], pa.int64())
)


class _Merge(NamedTuple):
    """The merge that forms a piece. It is the same in every text, as merges outside the piece do not affect it.

    Both parts must be formed first, so its effective priority, ``due``, is the lowest score of any merge in the piece.
    """

    due: float
    score: float
    left: str
    right: str


def build_piece_table(model: PieceModel) -> pa.Table:
    """Return ``piece``, ``id``, ``score`` and ``code`` for every piece the encoder can produce.

    For a BPE model, single characters come first, followed by merged pieces from lowest to highest priority. Merged
    pieces also have the codes of their ``left`` and ``right`` parts, and ``precedes``: the number of leading rows
    they take priority over when two merges compete for the same symbol.
    """
    last_merges = (
        {piece: _find_last_merge(piece, model) for piece in model.pieces}
        if model.by_merges
        else {}
    )
    merges = dict(
        sorted(
            ((piece, merge) for piece, merge in last_merges.items() if merge),
            key=lambda item: item[1],
        )
    )
    base_pieces = [
        piece for piece in model.pieces if len(piece) == 1 or not model.by_merges
    ]
    codes = {
        piece: len(piece) << LENGTH_SHIFT | index
        for index, piece in enumerate([*base_pieces, *merges])
    }
    priorities = [(merge.due, merge.score) for merge in merges.values()]

    def build_row(piece: str) -> dict:
        piece_id, score = model.pieces[piece]
        row = {"piece": piece, "id": piece_id, "score": score, "code": codes[piece]}
        if merge := merges.get(piece):
            # Ties on ``due`` resolve leftmost first, so a competing merge can apply before the right part is formed.
            tied_with_right = (
                merge.right in merges and merges[merge.right].due == merge.due
            )
            row["precedes"] = len(base_pieces) + bisect_left(
                priorities, (merge.due, -math.inf if tied_with_right else score)
            )
            row["left"], row["right"] = (
                codes[merge.left] - (len(merge.right) << END_SHIFT),
                codes[merge.right],
            )
        return row

    return pa.Table.from_pylist(list(map(build_row, codes)), _SCHEMA)


def _find_last_merge(piece: str, model: PieceModel) -> _Merge | None:
    """Run BPE on a piece and return its last merge, or None if it is a single character or never fully merges."""
    symbols = list(piece)
    min_score = math.inf
    last_merge = None
    while len(symbols) > 1:
        scores = [
            model.pieces.get(left + right, (None, -math.inf))[1]
            for left, right in pairwise(symbols)
        ]
        if (best_score := max(scores)) == -math.inf:
            return None
        index = scores.index(best_score)
        min_score = min(min_score, best_score)
        last_merge = _Merge(min_score, best_score, *symbols[index : index + 2])
        symbols[index : index + 2] = [last_merge.left + last_merge.right]
    return last_merge
