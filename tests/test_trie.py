"""Splitting whole batches of runs, against the split of one run at a time."""

from __future__ import annotations

import random
import time

import pyarrow as pa

from chatlens.operators import trie
from chatlens.operators.segment import make_splitter


def made_up_batch(rng: random.Random, chars: str, rows: int) -> list[list[str] | None]:
    return [None if rng.random() < 0.1 else ["".join(rng.choices(chars, k=rng.randint(1, 12))) for _ in range(rng.randint(0, 4))]
            for _ in range(rows)]


def test_batches_split_like_single_runs(monkeypatch):
    monkeypatch.setattr(trie, "CHARS_AT_ONCE", 50)
    rng = random.Random(3)
    chars = "甲乙丙丁戊𠀀"  # the last one takes four bytes
    for _ in range(100):
        freqs = {"".join(rng.choices(chars, k=rng.randint(1, 5))): rng.choice([1, 2, 3, 4, 6, 8, 12]) for _ in range(rng.randint(0, 12))}
        total = sum(freqs.values())
        split = make_splitter(freqs, total, max(map(len, freqs), default=1))
        batch = made_up_batch(rng, chars, 40)
        wanted = [None if runs is None else [word for run in runs for word in split(run)] for runs in batch]
        given = pa.array(batch, pa.list_(pa.string()))
        words = trie.WordTrie(freqs, total)
        assert words.split(given).to_pylist() == wanted
        assert words.split(given.slice(7, 20)).to_pylist() == wanted[7:27]
    assert words.split(pa.array([None, []], pa.list_(pa.string()))).to_pylist() == [None, []]


def test_new_texts_are_split_several_times_faster_than_run_by_run():
    rng = random.Random(5)
    chars = [chr(0x4E00 + i) for i in range(500)]
    freqs = {"".join(rng.choices(chars, k=rng.randint(2, 5))): rng.randint(1, 1000) for _ in range(5000)}
    total, known = sum(freqs.values()), list(freqs)
    batch = [["".join(rng.choices(known, k=5))] for _ in range(20_000)]
    given, split, words = pa.array(batch), make_splitter(freqs, total, 5), trie.WordTrie(freqs, total)
    start = time.process_time()
    wanted = [split(run) for run, in batch]
    middle = time.process_time()
    got = words.split(given)
    assert time.process_time() - middle < (middle - start) / 2
    assert got.to_pylist() == wanted
