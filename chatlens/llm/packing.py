"""Pack tokenized documents into fixed-length training sequences.

Method: shortest-pack-first over the histogram of piece lengths.  Documents are
tokenized and cut into pieces of at most ``max_tokens``.  The histogram of piece
lengths, which has at most ``max_tokens`` bars however large the corpus is, is
packed longest length first: each length goes to the emptiest packs that still
have room, and whole groups of equal packs are moved at once by updating the
count of their pattern.  Each length then owns a list of slots, and the piece of
rank r within its length takes slot r.  Ranks come from counts per bucket of
pieces, so no task ever sorts all pieces of one length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.common import in_small_batches, read, saved

MAX_TOKENS = 1024
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
# Pieces of one length are ranked in buckets of about this many rows.
ROWS_PER_BUCKET = 500
RANK_BITS = 44
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# White space as the split pattern knows it, in runs long enough to exhaust the engine's matcher.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(maxsize=2)
def _encoder(tokenizer_path: str):
    """The byte-level BPE of a tokenizer file, run by the faster of the two BPE engines.

    The vocabulary is read straight from the file, without building the slower
    engine's tables in every worker.  Ids are the merge ranks, so both engines
    give the same ids (the tests compare them).  Where a text holds the string of
    one of the file's added tokens, it is cut there and gets that token's id.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(tokenizer_path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def encode_text(encoder, text: str) -> list[int]:
    """The ids of a whole text, added tokens included.

    A long run of white space is encoded as the one word it is to the split
    pattern, without matching it: all of the run at the end of a text or before
    an added token, else all but its last character, which goes with what follows.
    """
    ids: list[int] = []
    start = 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end()
        if end < len(text) and not text.startswith(tuple(encoder.special_tokens_set), end):
            end -= 1
        ids += encoder.encode(text[start:blank.start()], allowed_special="all", disallowed_special=())
        ids += encoder._encode_single_piece(text[blank.start():end])
        start = end
    return ids + encoder.encode(text[start:], allowed_special="all", disallowed_special=())


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS,
                    end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``max_tokens`` ids of each document's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every
    document ends with ``end_id``, so a null or empty text is one piece of one
    id.  ``keep_ids`` adds the ids themselves (array<int>).  Repeated rows give
    repeated pieces.
    """
    schema = PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encode_text, _encoder(tokenizer_path))
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), max_tokens):
                    piece = ids[start:start + max_tokens]
                    row = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    rows.append((*row, piece.astype("i4")) if keep_ids else row)
                if len(rows) >= 20_000:
                    yield to_batch(rows)
                    rows = []
            if rows:
                yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [part.split()[0] for part in schema.split(", ")]
        types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * keep_ids
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_histogram(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> dict[int, list[tuple]]:
    """Place every length of ``histogram`` and list the slots of each length.

    Returns, per length, tuples (first rank, first sequence, pieces per
    sequence, offset of the first one): the pieces ranked from ``first rank`` on
    fill consecutive sequences of one pattern.  Groups of equal packs are kept
    as one pattern with a count, so the work depends on the number of lengths,
    not on the number of pieces.
    """
    by_space: dict[int, list[list]] = defaultdict(list)  # space left -> [count, ((length, times), ...)]
    done: list[tuple[int, tuple]] = []

    def put(count: int, pattern: tuple, space: int) -> None:
        if count and space:
            by_space[space].append([count, pattern])
        elif count:
            done.append((count, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = max((s for s, groups in by_space.items() if s >= length and groups), default=0)
            if not space:  # no pack has room: open new ones, each filled as far as it goes
                times = max_tokens // length
                put(left // times, ((length, times),), max_tokens - times * length)
                put(int(left % times > 0), ((length, left % times),), max_tokens - left % times * length)
                break
            group = by_space[space][-1]
            # The emptiest packs stay the emptiest until another group has more room.
            others = max((s for s, groups in by_space.items() if s < space and groups), default=0)
            times = min(space // length, max(1, -(-(space - others) // length)), left)
            moved = min(group[0], left // times)
            group[0] -= moved
            if not group[0]:
                by_space[space].pop()
            put(moved, (*group[1], (length, times)), space - times * length)
            left -= moved * times
    slots: dict[int, list[tuple]] = defaultdict(list)
    taken: dict[int, int] = defaultdict(int)
    sequence = 0
    for count, pattern in [*done, *(tuple(g) for groups in by_space.values() for g in groups)]:
        offset = 0
        for length, times in pattern:
            slots[length].append((taken[length], sequence, times, offset))
            taken[length] += count * times
            offset += times * length
        sequence += count
    return dict(slots)


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a saved table of pieces.

    ``pieces`` is read three times, so pass a table, not a plan that tokenizes.
    Sequences are filled without gaps from offset 0.  Equal pieces (repeated
    documents) take any of their slots.  An empty table stays empty.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # One sorted table of all slots, keyed by length and first rank together.
    slots = np.array([(n << RANK_BITS | first, n, first, *rest)
                      for n, own in sorted(pack_histogram(histogram, max_tokens).items())
                      for first, *rest in own], "i8").reshape(-1, 6)
    buckets = F.array(*[F.lit(max(1, histogram.get(n, 0) // ROWS_PER_BUCKET))
                        for n in range(max_tokens + 1)])
    keyed = pieces.withColumn("_bucket", F.pmod(
        F.xxhash64("doc_id", "start"), F.get(buckets, F.col("length").cast("int"))))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = saved(keyed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
                  .select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")),
                  "pack-ranks")
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start", "ids_crc32")

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() << RANK_BITS | rank.to_numpy()
        _, n, first_rank, sequence, times, offset = slots[np.searchsorted(slots[:, 0], key, side="right") - 1].T
        k = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": sequence + k // times, "offset": offset + k % times * n})

    ranked = (keyed.withColumn("_rank", F.row_number().over(within) - 1)
              .join(first, ["length", "_bucket"])
              .withColumn("_slot", slot("length", F.col("_first") + F.col("_rank"))))
    return ranked.select(*pieces.columns, "_slot.sequence_id", "_slot.offset")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None,
                   max_tokens: int = MAX_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack whole documents: one row per piece with its place in a sequence."""
    pieces = tokenize_pieces(docs, tokenizer_path or default_tokenizer(), max_tokens, keep_ids=keep_ids)
    return pack_pieces(saved(pieces, "pieces"), max_tokens)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, packed into sequences of at most 1024 tokens."""
    return pack_documents(read(spark, base_dir, "documents"))
