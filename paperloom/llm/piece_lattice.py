"""Find the best segmentation of words into pieces using joins and higher-order aggregates.

Each word's substrings are exploded and joined to the piece table. The matches are the edges of its lattice.
They are grouped by word and folded into a Viterbi trellis, which holds the surviving edge for each position.
A second fold backtracks through the survivors to recover the best path.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A piece's text, id and score.
Piece = tuple[str, int, float]


def find_best_paths(
    words: DataFrame, pieces: Sequence[Piece], is_bpe: bool
) -> DataFrame:
    """Return ``(word, ids)`` for distinct words, broadcasting the piece table. Every character must be a piece."""
    piece_table = pa.Table.from_pylist(
        _build_merge_table(pieces) if is_bpe else _build_score_table(pieces)
    )
    max_piece_length = max(len(piece) for piece, _, _ in pieces)
    substrings = (
        words.selectExpr("word", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(stop - {max_piece_length}, 0), stop - 1)) AS start",
        )
        .selectExpr("*", "substring(word, start + 1, stop - start) AS piece")
    )
    edges = substrings.join(
        F.broadcast(words.sparkSession.createDataFrame(piece_table)), "piece"
    )
    edge = F.struct("stop", "start", *piece_table.column_names[1:])
    lattices = edges.groupBy("word").agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )

    empty_edges = F.array().cast(lattices.schema["edges"].dataType.simpleString())
    trellis = F.aggregate(
        "edges", empty_edges, _merge_step if is_bpe else _likelihood_step
    )
    path = F.aggregate(F.reverse(trellis), empty_edges, _backtrack_step)
    return lattices.select("word", path["id"].cast("array<int>").alias("ids"))


def _backtrack_step(path: Column, survivor: Column) -> Column:
    extends_path = (F.size(path) == 0) | (F.get(path, 0)["start"] == survivor["stop"])
    return F.when(extends_path, F.array_prepend(path, survivor)).otherwise(path)


def _build_score_table(pieces: Sequence[Piece]) -> list[dict]:
    return [
        {"piece": piece, "id": piece_id, "score": score}
        for piece, piece_id, score in pieces
    ]


def _likelihood_step(trellis: Column, edge: Column) -> Column:
    """Update a unigram trellis, keeping the edge with the highest cumulative log probability at each position."""
    path_score = (
        F.coalesce(F.get(trellis, edge["start"] - 1)["score"], F.lit(0.0))
        + edge["score"]
    )
    is_better = F.coalesce(
        path_score > F.get(trellis, edge["stop"] - 1)["score"], F.lit(True)
    )
    updated_trellis = F.array_append(
        F.slice(trellis, 1, edge["stop"] - 1), edge.withField("score", path_score)
    )
    return F.when(is_better, updated_trellis).otherwise(trellis)


def _merge_step(trellis: Column, edge: Column) -> Column:
    """Update a BPE trellis using transition rules. BPE scores only rank merges, so summing them is meaningless.

    Keeps the longest edge whose left half is, at the time of its merge, the last piece before its right half.
    """
    prev_index = F.get(trellis, edge["start"] + edge["left_size"].cast("int") - 1)[
        "place"
    ]
    is_valid = (edge["left_size"] == 0) | prev_index.between(
        edge["first_place"], edge["last_place"]
    )
    return F.when(
        (F.size(trellis) < edge["stop"]) & is_valid, F.array_append(trellis, edge)
    ).otherwise(trellis)


def _build_merge_table(pieces: Sequence[Piece]) -> list[dict]:
    """Return the pieces reachable by BPE merges, each with the range of survivors that permit its merge.

    Pieces form a forest in which a piece's parent is its right half and children are ordered latest merge first.
    At every merge step, a text's last piece is an ancestor of its final last piece. With ``place`` as the
    preorder index, the survivors that were still a piece's left half at the time of its merge therefore form
    a contiguous range starting at that left half.
    """
    scores = {piece: score for piece, _, score in pieces}
    merges = {
        piece: parts
        for piece in scores
        if len(parts := _find_last_merge(piece, scores)) == 2
    }
    children = defaultdict(list)
    for piece in sorted(merges, key=scores.get):
        children[merges[piece][1]].append(piece)
    preorder, subtree_end = {}, {}

    def index_subtree(piece: str) -> None:
        preorder[piece] = len(preorder)
        for child in children[piece]:
            index_subtree(child)
        subtree_end[piece] = len(preorder) - 1

    for character in (piece for piece in scores if len(piece) == 1):
        index_subtree(character)

    rows = []
    for piece, piece_id, score in pieces:
        left = merges[piece][0] if piece in merges else piece
        if piece in preorder and left in preorder:
            n_later_merges = bisect_left(children[left], score, key=scores.get)
            last_index = (
                subtree_end[children[left][n_later_merges - 1]]
                if n_later_merges
                else preorder[left]
            )
            rule = {
                "left_size": len(left) * (piece in merges),
                "first_place": preorder[left],
                "last_place": last_index,
            }
            rows.append(
                {"piece": piece, "id": piece_id, "place": preorder[piece]} | rule
            )
    return rows


def _find_last_merge(piece: str, scores: dict[str, float]) -> list[str]:
    """Merge a piece's characters, highest score then leftmost first, until two parts remain or no merge applies."""
    parts = list(piece)
    while len(parts) > 2:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        best_index = pair_scores.index(max(pair_scores))
        if pair_scores[best_index] == -math.inf:
            break
        parts[best_index : best_index + 2] = [parts[best_index] + parts[best_index + 1]]
    return parts
