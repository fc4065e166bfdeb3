"""Encode texts into the ids of a SentencePiece BPE model, and decode ids into text.

Method: vectorised merge rounds.  A batch of texts is cut into words at its
spaces, and every different word is encoded once.  The characters of all words
lie in one flat numpy array.  Each round finds the smallest pair rank of every
word by a segmented minimum, merges that pair at all its places in the word,
leftmost first, and closes the gaps; words without a pair left drop out.  The
number of rounds follows the longest chain of merges in one word, not the text.

Ids are packed as little-endian unsigned 32-bit integers, the form in which
training loaders map token files into memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import in_small_batches, read

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
# Bytes of text worked on at a time; arrays of several times this size are held beside them.
SLICE_BYTES = 2_000_000
NONE = np.iinfo("i4").max  # the rank of a pair that is no piece
CODE_POINTS = 0x110000


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many slices, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def slices(lengths: np.ndarray) -> list[tuple[int, int]]:
    """Cut a batch into runs of rows (start, end) of about SLICE_BYTES each."""
    part = np.cumsum(lengths) // SLICE_BYTES
    cuts = (np.flatnonzero(part[1:] != part[:-1]) + 1).tolist()
    return list(zip([0, *cuts], [*cuts, len(part)], strict=True)) if len(part) else []


class PieceCodec:
    """The pieces, merge ranks and special ids of one model file.

    Takes BPE models that leave texts as they are (no normalisation), put a
    space before a text and fall back to bytes for unknown characters.  Their
    pieces have a space only in front, and pieces of equal score are runs of
    spaces.  Any other model raises a ``ValueError``.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as stored

        model = stored.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kind = stored.ModelProto.SentencePiece
        names = [p.piece for p in model.pieces]
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        spaces = {len(p): i for p, i in normal.items() if not p.strip(SPACE)}
        ordered = sorted((i for p, i in normal.items() if p.strip(SPACE)), key=lambda i: -model.pieces[i].score)
        scores = [model.pieces[i].score for i in ordered]
        rules, training = model.normalizer_spec, model.trainer_spec
        if not (training.model_type == training.BPE and training.byte_fallback and rules.add_dummy_prefix
                and not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
                and not any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces)
                and all(a > b for a, b in zip(scores, scores[1:]))
                and max(model.pieces[i].score for n, i in spaces.items() if n > 1) < scores[-1]
                and not any(SPACE in names[i][1:] for i in ordered)):
            raise ValueError(f"{path} is not a byte-fallback BPE model without normalisation")

        # A symbol is a piece, or a character that is none (numbered after the pieces).
        self.size = len(names)
        self.begin, self.end = (next(i for i, n in enumerate(names) if n == mark) for mark in ("<s>", "</s>"))
        self.char_symbol = np.arange(CODE_POINTS, dtype="i8") + self.size
        for piece, i in normal.items():
            if len(piece) == 1:
                self.char_symbol[ord(piece)] = i
        self.space = int(self.char_symbol[ord(SPACE)])
        self.rank_piece = np.array(ordered, "i8")

        def symbol(part: str) -> int | None:
            return int(self.char_symbol[ord(part)]) if len(part) == 1 else normal.get(part)

        pairs: dict[int, int] = {}
        for rank, i in enumerate(ordered):
            for cut in range(1, len(names[i])):
                left, right = symbol(names[i][:cut]), symbol(names[i][cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), "i8")
        self.pair_ranks = np.array([pairs[k] for k in sorted(pairs)], "i4")
        # Characters that stand side by side in some piece; words are cut between all others.
        self.neighbours = np.unique([ord(a) << 32 | ord(b) for i in ordered for a, b in zip(names[i], names[i][1:])])

        # How runs of spaces merge: row n holds the pieces of a run of n, each where it starts.
        self.longest = max(spaces)
        self.space_runs = np.full((self.longest + 1, self.longest), -1, "i8")
        for n in range(1, self.longest + 1):
            run: list[int] = []
            for _ in range(n):
                length = 1
                while run and run[-1] + length in spaces:  # all rank equal, so the leftmost pair goes first
                    length += run.pop()
                run.append(length)
            self.space_runs[n, np.cumsum([0, *run[:-1]])] = [spaces[length] for length in run]

        self.byte_id = np.array([names.index(f"<0x{b:02X}>") for b in range(256)], "i8")
        said = [n.replace(SPACE, " ").encode() for n in names]
        for i, p in enumerate(model.pieces):
            if p.type == kind.CONTROL:
                said[i] = b""
            elif p.type == kind.UNKNOWN:
                said[i] = training.unk_surface.encode()
            elif p.type == kind.BYTE:
                said[i] = bytes([int(p.piece[3:5], 16)])
        self.said = np.frombuffer(b"".join(said), "u1")
        self.said_length = np.array([len(s) for s in said], "i8")
        self.said_start = np.cumsum(self.said_length) - self.said_length
        self.is_control = np.array([p.type == kind.CONTROL for p in model.pieces])
        self.starts_with_space = np.array([n.startswith(SPACE) for n in names])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each pair of symbols makes, or NONE."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NONE)

    def merge(self, points: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of many words and the position of each one's first character.

        ``points`` are the code points of all words, ``first`` marks where words start.
        """
        result = np.full(len(points), -1, "i8")
        symbols, places = self.char_symbol[points], np.arange(len(points))
        keys = points[:-1].astype("i8") << 32 | points[1:]
        known = self.neighbours[np.minimum(np.searchsorted(self.neighbours, keys), len(self.neighbours) - 1)] == keys
        word = np.cumsum(first | np.r_[True, ~known])
        ranks = np.full(len(points), NONE, "i4")  # of a symbol and the next one in its word
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(word)]))
            live = lowest < NONE
            if not live.all():
                result[places[~live]] = symbols[~live]
                symbols, places, word, ranks, lowest = (a[live] for a in (symbols, places, word, ranks, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            # Where such pairs overlap, every second one of a row of them merges.
            order = np.arange(len(at))
            row_start = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], order, 0))
            at = at[(order - row_start) % 2 == 0]
            at, merged = self._until_better_pair(at, symbols, word, ranks)
            symbols[at] = merged
            stays, touched = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
            stays[at + 1], touched[at] = False, True
            symbols, places, word, ranks, touched = (a[stays] for a in (symbols, places, word, ranks, touched))
            again = np.flatnonzero(touched | np.r_[touched[1:], False])
            ranks[again] = NONE
            again = again[again + 1 < len(word)]
            again = again[word[again] == word[again + 1]]
            ranks[again] = self._ranks(symbols[again], symbols[again + 1])
        kept = np.flatnonzero(result >= 0)
        return result[kept], kept

    def _until_better_pair(self, at, symbols, word, ranks) -> tuple[np.ndarray, np.ndarray]:
        """Of the merges at ``at``, those before a merge makes a pair that must go first.

        Merging one pair at a time would turn to such a pair at once, so the
        rest of that word waits for the next round.
        """
        rank = ranks[at]
        merged = self.rank_piece[rank]
        beside = np.full(len(at), NONE, "i4")
        has_next = np.flatnonzero((at + 2 < len(word)) & (word[np.minimum(at + 2, len(word) - 1)] == word[at]))
        beside[has_next] = self._ranks(merged[has_next], symbols[at[has_next] + 2])
        has_last = np.flatnonzero((at > 0) & (word[at - 1] == word[at]))
        last = symbols[at[has_last] - 1]
        follows = (has_last > 0) & (at[has_last - 1] == at[has_last] - 2)
        last[follows] = merged[has_last[follows] - 1]
        beside[has_last] = np.minimum(beside[has_last], self._ranks(last, merged[has_last]))
        better = beside < rank
        if not better.any():
            return at, merged
        before = np.cumsum(better) - better
        words = word[at]
        go = before == before[np.searchsorted(words, words)]
        return at[go], merged[go]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, begin and end ids included, and the number of each text's ids."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        ids, counts = self._encode_words(words.dictionary)
        index = words.indices.to_numpy(zero_copy_only=False)
        per_word = counts[index]
        flat = ids[ragged((np.cumsum(counts) - counts)[index], per_word)]
        n_words = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype("i8")
        text_of = np.repeat(np.repeat(np.arange(len(texts)), n_words), per_word)
        filled = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)  # an empty text has no space before it
        flat, text_of = self._merge_spaces(flat[filled[text_of]], text_of[filled[text_of]])
        sizes = np.bincount(text_of, minlength=len(texts)) + 2
        ends = np.cumsum(sizes)
        out = np.empty(sizes.sum(), "<u4")
        out[np.arange(len(flat)) + 2 * text_of + 1] = flat
        out[ends - sizes], out[ends - 1] = self.begin, self.end
        return out, sizes

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word with a space before it, and the number of ids of each."""
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype("i8") + 1
        joined = SPACE + SPACE.join(words.to_pylist()) if len(words) else ""
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        first = np.zeros(len(points), bool)
        first[np.cumsum(lengths) - lengths] = True
        symbols, places = self.merge(points, first)
        word = np.repeat(np.arange(len(words)), lengths)[places]
        # Characters that are no piece become the ids of their UTF-8 bytes.
        unknown = symbols >= self.size
        point = symbols - self.size
        n = np.where(unknown, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000), 1)
        nth = ragged(np.zeros(len(n), "i8"), n)
        symbols, point, word, width, unknown = (np.repeat(a, n) for a in (symbols, point, word, n, unknown))
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[width]
        bits = point >> 6 * (width - 1 - nth)
        byte = np.where(nth == 0, lead | bits, 0x80 | bits & 0x3F)
        ids = np.where(unknown, self.byte_id[np.where(unknown, byte, 0)], symbols)
        return ids, np.bincount(word, minlength=len(words))

    def _merge_spaces(self, ids: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the spaces that stand side by side after all other merges."""
        blank = ids == self.space
        begins = np.flatnonzero(blank & ~np.r_[False, blank[:-1] & (text_of[1:] == text_of[:-1])])
        ends = np.flatnonzero(blank & ~np.r_[blank[1:] & (text_of[1:] == text_of[:-1]), False]) + 1
        n = ends - begins
        begins, n = begins[n > 1], n[n > 1]
        if not len(n):
            return ids, text_of
        at = ragged(begins, n)
        within, total = at - np.repeat(begins, n), np.repeat(n, n)
        full = within // self.longest < total // self.longest
        ids[at] = self.space_runs[np.where(full, self.longest, total % self.longest), within % self.longest]
        return ids[ids >= 0], text_of[ids >= 0]

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of consecutive id sequences, given all ids in one array and each one's size."""
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        said = np.flatnonzero(~self.is_control[ids])
        ids, text_of = ids[said], text_of[said]
        start, length = self.said_start[ids], self.said_length[ids]
        leading = np.r_[True, text_of[1:] != text_of[:-1]][:len(ids)] & self.starts_with_space[ids]
        start, length = start + leading, length - leading  # the space that encoding put before the text
        data = self.said[ragged(start, length)].tobytes()
        ends = np.cumsum(np.bincount(text_of, length, minlength=len(sizes)).astype("i8"))
        return [_text(data[a:b]) for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist(), strict=True)]


def _text(data: bytes) -> str:
    """UTF-8 bytes as text; every byte that fits nowhere becomes U+FFFD."""
    text = ""
    while True:
        try:
            return text + data.decode()
        except UnicodeDecodeError as error:
            text += data[:error.start].decode() + "�"
            data = data[error.start + 1:]


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def default_piece_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the packed ids of each whole text with begin and end ids.

    A null text counts as empty and has just those two.  Every row gives one
    row, so repeated rows repeat and an empty table stays empty.  Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    path = model_path or default_piece_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = pc.fill_null(pc.binary_length(whole.column(1)), 0).to_numpy(zero_copy_only=False)
            for start, end in slices(lengths.astype("i8")):
                batch = whole.slice(start, end - start)
                ids, sizes = piece_codec(path).encode(batch.column(1))
                offsets = pa.py_buffer(np.r_[0, np.cumsum(sizes * 4)].astype("i4"))
                packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["doc_id", "ids"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``text``, decoded from the packed ids in ``ids``; null ids give an empty text."""
    path = model_path or default_piece_model()

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        packed = [i or b"" for i in ids]
        sizes = np.array([len(i) // 4 for i in packed], "i8")
        texts: list[str] = []
        for start, end in slices(sizes * 4):
            own = np.frombuffer(b"".join(packed[start:end]), "<u4").astype("i8")
            texts += piece_codec(path).decode(own, sizes[start:end])
        return pd.Series(texts, dtype=object)

    return encoded.withColumn("text", decode("ids"))


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and digests of the ids and the text."""
    decoded = decode_pieces(encode_pieces(read(spark, base_dir, "documents")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
