"""Splits many Han runs at once into their most probable dictionary words.

The rule is that of ``segment.make_splitter``.  All runs of a batch lie end to end in
one array of characters, and every step works on all of them together, so the time
per character does not depend on how texts are cut into rows.  Words are returned as
slices of the batch's own bytes; no string is made per word.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters that are split at a time, which bounds the memory of a task.
CHARS_AT_ONCE = 50_000
# Bytes of text whose Han runs are found at a time, for the same reason.
BYTES_AT_ONCE = 2_000_000
# Two scores closer than this count as equal (log sums are computed in floating point).
SCORE_TOLERANCE = 1e-9
# Bits that hold a character's code point.
CHAR_BITS = 21
# Bits of the digests that tell which steps may exist.
DIGEST_BITS = 18

# The characters of the Unicode script Han, as Java's \p{IsHan} knows them.
HAN_RANGES = (
    (0x2E80, 0x2E99), (0x2E9B, 0x2EF3), (0x2F00, 0x2FD5), (0x3005, 0x3005), (0x3007, 0x3007), (0x3021, 0x3029),
    (0x3038, 0x303B), (0x3400, 0x4DBF), (0x4E00, 0x9FFC), (0xF900, 0xFA6D), (0xFA70, 0xFAD9), (0x16FF0, 0x16FF1),
    (0x20000, 0x2A6DD), (0x2A700, 0x2B734), (0x2B740, 0x2B81D), (0x2B820, 0x2CEA1), (0x2CEB0, 0x2EBE0),
    (0x2F800, 0x2FA1D), (0x30000, 0x3134A))
OTHER, HAN, ASCII_ALNUM = range(3)
KINDS = np.zeros(0x110000, np.uint8)
for _first, _last in HAN_RANGES:
    KINDS[_first:_last + 1] = HAN
KINDS[[c for c in range(128) if chr(c).isalnum()]] = ASCII_ALNUM


class WordTrie:
    """A dictionary as sorted steps from prefix to prefix, with the score of each prefix that is a word."""

    def __init__(self, freqs: dict[str, int], total: int):
        nodes, steps = {"": 0}, []
        for word in freqs:
            for k in range(1, len(word) + 1):
                if word[:k] not in nodes:
                    nodes[word[:k]] = len(nodes)
                    steps.append(nodes[word[:k - 1]] << CHAR_BITS | ord(word[k - 1]))
        self.unknown = -math.log(total) if total > 0 else 0.0
        self.scores = np.full(len(nodes), -np.inf)
        for word, freq in freqs.items():
            if freq > 0:
                self.scores[nodes[word]] = math.log(freq) + self.unknown
        order = np.argsort(np.array(steps, np.int64))
        self.steps, self.ends = np.array(steps, np.int64)[order], order + 1
        # The first step is looked up by the character alone; 0 stands for no step.
        self.first = np.zeros(max((ord(word[0]) for word in freqs if word), default=0) + 2, np.int64)
        roots = self.steps < 1 << CHAR_BITS
        self.first[self.steps[roots]] = self.ends[roots]
        # Most later steps do not exist, which a table of marks by digest tells sooner than the search.
        self.marks = np.zeros(1 << DIGEST_BITS, bool)
        self.marks[self._digests(self.steps)] = True

    @staticmethod
    def _digests(keys: np.ndarray) -> np.ndarray:
        return (keys * 0x9E3779B97F4A7C1 >> 40) & (1 << DIGEST_BITS) - 1

    def word_starts(self, chars: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Where words start.  ``left`` counts the characters to the end of each one's run, itself included."""
        size = len(chars)
        node = self.first[np.minimum(chars, len(self.first) - 1)]
        score = self.scores[node]
        scores, reach = [np.where((node > 0) & (score > -np.inf), score, self.unknown)], np.arange(1, size + 1)
        at = np.flatnonzero((node > 0) & (left > 1))
        node = node[at]
        while len(at):
            key = node << CHAR_BITS | chars[at + len(scores)]
            known = np.flatnonzero(self.marks[self._digests(key)])
            key, at = key[known], at[known]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            found = self.steps[step] == key
            at, node = at[found], self.ends[step[found]]
            scores.append(np.full(size, -np.inf))
            scores[-1][at] = self.scores[node]
            words = at[self.scores[node] > -np.inf]
            reach[words] = words + len(scores)
            more = left[at] > len(scores)
            at, node = at[more], node[more]

        # No word crosses from one piece into the next, so pieces are split independently.
        first = np.concatenate([[True], np.maximum.accumulate(reach)[:-1] <= np.arange(1, size)])
        piece = np.cumsum(first) - 1
        ends = np.append(np.flatnonzero(first)[1:], size)
        to_end = ends[piece] - np.arange(size)
        # From the end of all pieces to their start: the best score of the rest, and its first word's length.
        slot = np.arange(size) + piece
        best, length = np.zeros(size + len(ends)), np.ones(size, np.int64)
        order = np.argsort(to_end.astype(np.uint16) if to_end.max() < 1 << 16 else to_end, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(np.bincount(to_end)[1:])])
        for far, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), start=1):
            own = order[a:b]
            top = scores[0][own] + best[slot[own] + 1]
            for n in range(2, min(far, len(scores)) + 1):
                score = scores[n - 1][own] + best[slot[own] + n]
                better = score > top - SCORE_TOLERANCE
                top = np.where(better, score, top)
                length[own[better]] = n
            best[slot[own]] = top

        starts, here = np.zeros(size, bool), np.flatnonzero(first)
        while len(here):
            starts[here] = True
            after = here + length[here]
            here = after[after < ends[piece[here]]]
        return starts

    def _starts(self, chars: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where words start in runs that lie end to end; ``edges`` are the bounds of the runs."""
        left = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(chars))
        starts, a = np.zeros(len(chars), bool), 0
        while a < len(chars):
            b = int(max(edges[np.searchsorted(edges, a + CHARS_AT_ONCE, "right") - 1], a + left[a]))
            starts[a:b] = self.word_starts(chars[a:b], left[a:b])
            a = b
        return starts

    def split(self, runs: pa.ListArray) -> pa.ListArray:
        """The words of every array of runs, in order; null gives null."""
        values = runs.flatten().cast(pa.string())
        per_row = np.concatenate([[0], np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        chars, begins, data, edges = _characters(values)
        starts = self._starts(chars, edges)
        words = pa.StringArray.from_buffers(
            int(starts.sum()), pa.py_buffer(np.append(begins[:-1][starts], begins[-1]).astype(np.int32)), data)
        before = np.concatenate([[0], np.cumsum(starts)])
        return pa.ListArray.from_arrays(pa.array(before[edges[per_row]].astype(np.int32)), words,
                                        mask=runs.is_null() if runs.null_count else None)

    def split_texts(self, texts: pa.StringArray, strip_ascii: bool = False, shortest: int = 1,
                    longest: int | None = None) -> pa.ListArray:
        """The words of ``shortest`` to ``longest`` characters in the Han runs of every text, in order; null gives null.

        With ``strip_ascii`` runs go on across ASCII letters and digits, as if these were deleted first.
        """
        bytes_before = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        total = int(bytes_before[-1]) if len(texts) else 0
        cuts = np.searchsorted(bytes_before, np.arange(BYTES_AT_ONCE, total, BYTES_AT_ONCE))
        cuts = np.unique(np.concatenate([[0], cuts, [len(texts)]])).tolist()
        parts = [self._split_part(texts.slice(a, b - a), strip_ascii, shortest, longest) for a, b in pairwise(cuts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))

    def _split_part(self, texts: pa.StringArray, strip_ascii: bool, shortest: int, longest: int | None) -> pa.ListArray:
        chars, _, _, rows = _characters(texts)
        kind = KINDS[chars]
        han = np.flatnonzero(kind == HAN)
        # Two Han characters are in one run when their text and the number of characters that end runs are the same.
        ended = np.cumsum(kind == OTHER if strip_ascii else kind != HAN)[han] + np.repeat(np.arange(len(texts)), np.diff(rows))[han]
        edges = np.concatenate([[0], np.flatnonzero(np.diff(ended)) + 1, [len(han)]]) if len(han) else np.zeros(1, np.int64)
        chars = chars[han]
        first = np.flatnonzero(self._starts(chars, edges))
        length = np.diff(np.append(first, len(chars)))
        kept = (length >= shortest) & (length <= (longest or len(chars)))
        first, length = first[kept], length[kept]
        # Only the characters of kept words are encoded.
        ends = np.cumsum(length)
        chars = chars[np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
        data = chars.astype(np.uint32).tobytes().decode("utf-32-le").encode()
        words = pa.StringArray.from_buffers(
            len(first), pa.py_buffer(_byte_positions(chars)[np.concatenate([[0], ends])].astype(np.int32)), pa.py_buffer(data))
        before = np.searchsorted(han[first], rows)
        return pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), words, mask=texts.is_null() if texts.null_count else None)


def _byte_positions(chars: np.ndarray) -> np.ndarray:
    """Where each character begins in UTF-8, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))])


def _characters(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.Buffer, np.ndarray]:
    """All characters of the texts, their places in the bytes, the bytes, and the character at which each text begins."""
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.int64), np.zeros(1, np.int64), pa.py_buffer(b""), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    chars = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
    begins = _byte_positions(chars)
    return chars, begins, data, np.searchsorted(begins, offsets - offsets[0])
