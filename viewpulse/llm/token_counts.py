"""Token counts that follow edits without encoding whole texts again.

A text is cut into pre-tokens, within which the tokenizer works, and runs of pre-tokens form the
leaves of a segment tree of character and token counts.  Cutting depends only on what follows, so after
an edit it is done again from just before the edit until it meets an old leaf boundary; the leaves
beyond keep their counts, and only the sums above the touched leaves change.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
LEAF = 64
KNOWN_PIECES = 400_000
TREE = "array<int>"
_PIECE = regex.compile(PATTERN)


@lru_cache(maxsize=2)
def piece_counter(ranks_path: str) -> Callable[[str], int]:
    """Token count of one pre-token; counts of recent ones are remembered."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lru_cache(maxsize=KNOWN_PIECES)(lambda piece: len(encode(piece)))


def _sums(leaves: np.ndarray) -> np.ndarray:
    """A tree in heap order: node i sums nodes 2i and 2i + 1, the leaves are the second half."""
    half = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros(2 * half, dtype=np.int32)
    tree[half:half + len(leaves)] = leaves
    for node in range(half - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _set(tree: np.ndarray, leaf: int, value: int) -> None:
    """Change a leaf and the sums above it."""
    node = len(tree) // 2 + leaf
    change = value - tree[node]
    while node:
        tree[node] += change
        node //= 2


def _leaf_at(tree: np.ndarray, place: int) -> tuple[int, int]:
    """The leaf that holds character ``place``, and where it begins."""
    node, begin = 1, 0
    while node < len(tree) // 2:
        node *= 2
        if place >= begin + tree[node]:
            begin += int(tree[node])
            node += 1
    return node - len(tree) // 2, begin


def build_tree(text: str, count: Callable[[str], int]) -> tuple[np.ndarray, np.ndarray]:
    """Trees of the characters and of the tokens of a text."""
    pieces = _PIECE.findall(text)
    groups = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)] or [[]]
    return (_sums(np.array([sum(map(len, g)) for g in groups])), _sums(np.array([sum(map(count, g)) for g in groups])))


def apply_edit(text: str, chars: np.ndarray, tokens: np.ndarray, start: int, end: int, new: str,
               count: Callable[[str], int]) -> tuple[str, int]:
    """Replace ``text[start:end]``, bring the trees up to date, and tell how many characters were encoded."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    edited, shift = text[:start] + new + text[end:], len(new) - (end - start)
    first, begin = _leaf_at(chars, max(start - 2, 0)) if text else (0, 0)
    leaves = chars[len(chars) // 2:]
    last, border = first, begin + int(leaves[first])
    at, fresh = begin, 0
    for piece in _PIECE.finditer(edited, begin):
        while last + 1 < len(leaves) and (border < end or border + shift < at):
            last += 1
            border += int(leaves[last])
        if at > begin and border >= end and at == border + shift:
            break
        fresh += count(piece.group())
        at = piece.end()
    else:
        last = len(leaves) - 1
    for leaf in range(first, last + 1):
        _set(chars, leaf, at - begin if leaf == first else 0)
        _set(tokens, leaf, fresh if leaf == first else 0)
    return edited, at - begin


def _trees(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    count = piece_counter(ranks_path)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            built = [build_tree(text or "", count) for text in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array([int(t[1]) for _, t in built], pa.int64()), pa.array([c for c, _ in built], pa.list_(pa.int32())),
                 pa.array([t for _, t in built], pa.list_(pa.int32()))], names=[*part.schema.names[:-1], "n_tokens", "char_tree", "token_tree"])


def _edited(batches: Iterator[pa.RecordBatch], ranks_path: str, keep: int) -> Iterator[pa.RecordBatch]:
    count = piece_counter(ranks_path)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            rows = []
            for text, chars, tokens, edits in zip(*(c.to_pylist() for c in part.columns[keep:])):
                text, chars, tokens, encoded = text or "", np.array(chars, np.int32), np.array(tokens, np.int32), 0
                for edit in edits or ():
                    text, more = apply_edit(text, chars, tokens, edit["start"], edit["end"], edit["new"] or "", count)
                    encoded += more
                rows.append((text, int(tokens[1]), encoded, chars, tokens))
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns[:keep], *[pa.array(list(c), t) for c, t in zip(zip(*rows), kinds)]],
                                             names=[*part.schema.names[:keep], "text", "n_tokens", "encoded_chars", "char_tree", "token_tree"])


def _ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _fields(frame: DataFrame, columns: tuple[str, ...]) -> str:
    return "".join(f"`{c}` {frame.schema[c].dataType.simpleString()}, " for c in columns)


def with_token_trees(frame: DataFrame, keep: tuple[str, ...] = ("doc_id", "text"), ranks_path: str | None = None) -> DataFrame:
    """The ``keep`` columns with ``n_tokens`` and the trees ``char_tree`` and ``token_tree`` of ``text``.

    A null text counts as empty.  ``ranks_path`` is a tokenizer's rank file that every machine has; by
    default the multilingual one in the folder that TOKENIZER_DIR names.
    """
    return frame.select(*keep, F.col("text").alias("_text")).mapInArrow(
        partial(_trees, ranks_path=_ranks_path(ranks_path)), f"{_fields(frame, keep)}n_tokens long, char_tree {TREE}, token_tree {TREE}")


def recount_edited(frame: DataFrame, keep: tuple[str, ...] = ("doc_id",), ranks_path: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` in order and update its counts.

    ``frame`` has ``text``, its trees and ``edits``, an array of ``start, end, new`` in characters.
    Returns the ``keep`` columns, the edited ``text``, ``n_tokens``, ``encoded_chars`` (how much was
    encoded again) and the new trees.  Positions beyond the text mean its end; null edits change nothing.
    """
    return frame.select(*keep, "text", "char_tree", "token_tree", "edits").mapInArrow(
        partial(_edited, ranks_path=_ranks_path(ranks_path), keep=len(keep)),
        f"{_fields(frame, keep)}text string, n_tokens long, encoded_chars long, char_tree {TREE}, token_tree {TREE}")
