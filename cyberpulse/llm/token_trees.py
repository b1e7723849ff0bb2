"""Token counts that follow edits without encoding whole texts again.

A byte-level tokenizer first splits text into pre-tokens (words, numbers,
marks, blanks) and encodes each alone.  Every document keeps a segment tree:
its leaves hold the characters and tokens of some dozens of pre-tokens, and
every inner node the sums of its two children.  An edit encodes the leaves that
it touches, with as much text around them as the split can look at, and updates
the sums above them.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from cyberpulse.llm.pseudonyms import replace

LEAF = 48           # pre-tokens in a leaf of a new tree
LOOKAHEAD = 4       # characters after its start that the split of a pre-token may depend on
STRETCH = 512       # characters after an edit that are looked at first
PIECES_KEPT = 500_000
# How the byte-level vocabulary splits text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PieceCounter(dict):
    """Token counts of pre-tokens; starts afresh when full."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs})
        self.pattern = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> int:
        if len(self) >= PIECES_KEPT:
            self.clear()
        self[piece] = count = len(self.encoding.encode_ordinary(piece))
        return count


@functools.lru_cache(maxsize=1)
def piece_counter(ranks: bytes) -> PieceCounter:
    return PieceCounter(ranks)


class TokenTree:
    """Sums of characters (row 0) and tokens (row 1); node 1 is the root and
    node ``i`` has the children ``2 * i`` and ``2 * i + 1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = sums.shape[1] // 2

    @classmethod
    def build(cls, text: str, counter: PieceCounter) -> "TokenTree":
        pieces = counter.pattern.findall(text)
        used = max(1, -(-len(pieces) // LEAF))
        leaves = 1 << (used - 1).bit_length()
        sums = np.zeros((2, 2 * leaves), dtype=np.int64)
        if pieces:
            starts = np.arange(0, len(pieces), LEAF)
            for row, measure in enumerate((len, counter.__getitem__)):
                values = np.fromiter(map(measure, pieces), np.int64, len(pieces))
                sums[row, leaves:leaves + used] = np.add.reduceat(values, starts)
        level = leaves
        while level > 1:
            sums[:, level // 2:level] = sums[:, level:2 * level:2] + sums[:, level + 1:2 * level:2]
            level //= 2
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place - start >= self.sums[0, node] and self.sums[0, node + 1]:
                start += int(self.sums[0, node])
                node += 1
        return node - self.leaves, start

    def edit(self, old_length: int, start: int, end: int, added: int, read, counter: PieceCounter) -> int:
        """Bring the sums up to date after ``start`` to ``end`` became ``added`` characters.

        ``read(a, b)`` gives the characters ``a`` to ``b`` of the text after the edit.
        Returns how many of them were encoded.
        """
        first, begin = self.find(max(0, start - LOOKAHEAD))
        shift = added - (end - start)
        last, after = self.find(end) if end < old_length else (self.leaves, old_length)
        if after < end:     # the leaf holding the edit's end is touched
            after += int(self.sums[0, self.leaves + last])
            last += 1
        pieces, at, new_length, stretch = [], begin, old_length + shift, end - begin + added + STRETCH
        # Go on until a pre-token starts where an untouched leaf does.
        while at < new_length:
            text = read(at, at + stretch)
            stop, offset = len(text) - 2 * (at + stretch < new_length), at
            for match in counter.pattern.finditer(text):
                place = offset + match.start()
                while last < self.leaves and after + shift < place:
                    after += int(self.sums[0, self.leaves + last])
                    last += 1
                if place == after + shift and self.leaves > last > first:
                    break
                if match.end() > stop:      # it may go on behind the stretch
                    place = -1
                    break
                pieces.append(match[0])
                at = offset + match.end()
            else:
                continue
            if place >= 0:
                break
            stretch *= 2
        else:
            last = self.leaves
        used = slice(self.leaves + first, self.leaves + last)
        width = last - first
        cuts = np.arange(width + 1) * len(pieces) // width
        for row, measure in enumerate((len, counter.__getitem__)):
            values = np.concatenate(([0], np.cumsum(np.fromiter(map(measure, pieces), np.int64, len(pieces)))))
            self.sums[row, used] = np.diff(values[cuts])
        low, high = used.start // 2, (used.stop - 1) // 2
        while low:
            nodes = np.arange(low, high + 1)
            self.sums[:, nodes] = self.sums[:, 2 * nodes] + self.sums[:, 2 * nodes + 1]
            low, high = low // 2, high // 2
        return at - begin


def build_trees(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the column ``tree``: each text's character and token sums.

    ``ranks`` is the content of a byte-level vocabulary's rank file.  A null
    text has a null tree, an empty one a tree of zeros.  An existing column
    named ``tree`` is replaced.
    """
    docs = docs.drop("tree")
    names = [*docs.columns, "tree"]
    at = names.index(text)

    def convert(batches):
        counter = piece_counter(ranks)
        for batch in batches:
            trees = [None if t is None else TokenTree.build(t, counter).sums.ravel() for t in batch.column(at).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(trees, pa.list_(pa.int64()))], names=names)

    return docs.mapInArrow(convert, docs.limit(0).selectExpr("*", "cast(null as array<bigint>) tree").schema)


def update_trees(edited: DataFrame, ranks: bytes) -> DataFrame:
    """Follow the edits of every document in its tree.

    ``edited`` has ``doc_id``, the ``original`` text, the ``edits`` made to it
    (an array of structs with ``start``, ``end`` and ``new``, in order and apart)
    and the ``tree`` of the original.  Returns ``doc_id``, ``tokens_before``,
    ``tokens_after``, ``chars_encoded`` (characters that had to be encoded
    again) and the new ``tree``.  All but the id are null for a null text.
    """
    def follow(original, edits, tree, counter):
        if original is None or tree is None:
            return None, None, None, None
        tree = TokenTree(np.array(tree, dtype=np.int64).reshape(2, -1))
        before, encoded, length = tree.tokens, 0, len(original)
        edits = edits or []
        text = replace(original, [(None, e["start"], e["end"], e["new"]) for e in edits])
        behind = len(text)      # where the part of the new text that is done so far starts
        kept = length           # and the part of the original that it stands for
        for edit in reversed(edits):      # from the end, so that earlier places stay right
            start, end, new = edit["start"], edit["end"], edit["new"]
            behind -= kept - end + len(new)
            kept = start

            def read(a, b, start=start, behind=behind):
                return original[a:min(b, start)] + text[behind + max(0, a - start):max(behind, behind + b - start)]

            encoded += tree.edit(length, start, end, len(new), read, counter)
            length += len(new) - (end - start)
        return before, tree.tokens, encoded, tree.sums.ravel()

    def convert(batches):
        counter = piece_counter(ranks)
        for batch in batches:
            rows = [follow(*values, counter) for values in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))]
            yield pa.record_batch(
                [batch.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)),
                 pa.array([r[3] for r in rows], pa.list_(pa.int64()))],
                names=["doc_id", "tokens_before", "tokens_after", "chars_encoded", "tree"])

    return edited.selectExpr("cast(doc_id as long) doc_id", "original", "edits", "tree").mapInArrow(
        convert, "doc_id long, tokens_before long, tokens_after long, chars_encoded long, tree array<bigint>")
