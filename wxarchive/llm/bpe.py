"""Byte-pair encoding of whole texts with a published vocabulary, and back.

Reads tokenizer files of the kind that lower-cases text, drops white space
and marks word ends, as the ``tokenizers`` library stores them.  The distinct
words of a batch lie in one flat array of symbols.  Each round finds every
word's lowest-ranked pair by binary search over the sorted pair keys and
merges it in all words at once, until no pair is left.  Only a word of over 500
bytes, which would need as many rounds as it has different merges, keeps its
pairs in a queue of its own.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = regex.compile(r"\p{White_Space}+")
# Python also splits at these, which Unicode does not count as white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
# Characters of text encoded together; bounds the memory of a task.
BATCH_CHARACTERS = 1_000_000
# Bytes from which a word is merged on its own.
LONG_WORD = 500


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _gather(starts: np.ndarray, lengths: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Positions of the runs ``of``, one after the other."""
    n = lengths[of]
    return np.repeat(starts[of] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))


class Vocabulary:
    """Symbols, merges and special tokens of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model = data["model"]
        end = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.size = 1 + max([*ids.values(), *self.special.values()])
        self.tokens = [""] * self.size
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        split = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"]
        symbols = _byte_symbols()
        self.inner = np.array([ids[s] for s in symbols])
        self.final = np.array([ids[s + end] for s in symbols])
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]])
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks, self.pair_merged = keys[order], order, pairs[order, 2]

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Rank and result of each pair, by its key."""
        return dict(zip(self.pair_keys.tolist(), zip(self.pair_ranks.tolist(), self.pair_merged.tolist(), strict=True), strict=True))

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct words in one flat array, and each word's number of tokens."""
        encoded = [w.encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.inner[flat]
        symbols[np.cumsum(lengths) - 1] = self.final[flat[np.cumsum(lengths) - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        for i in np.flatnonzero(lengths > LONG_WORD):
            merged = self._merge_long_word(symbols[word == i].tolist())
            done_symbols.append(merged)
            done_words.append(np.full(len(merged), i))
        short = lengths[word] <= LONG_WORD
        symbols, word = symbols[short], word[short]
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            known = (self.pair_keys[at] == keys) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.pair_ranks[at], len(self.pair_keys)), len(self.pair_keys))
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            finished = lowest == len(self.pair_keys)
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])
            # Of pairs that overlap, as in "aaa", every second one is merged, from the left.
            hits = np.flatnonzero((rank == lowest) & ~finished)
            run = np.append(True, np.diff(hits) != 1) if len(hits) else np.zeros(0, bool)
            run_start = hits[run][np.cumsum(run) - 1]
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self.pair_merged[at[hits]]
            keep = ~finished
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        word = np.concatenate([np.zeros(0, np.int64), *done_words])
        order = np.argsort(word, kind="stable")
        return np.concatenate([np.zeros(0, np.int64), *done_symbols])[order], np.bincount(word, minlength=len(words))

    def _merge_long_word(self, symbols: list[int]) -> np.ndarray:
        """Merge one long word pair by pair: a round over all its symbols for every merge would take too long."""
        n = len(symbols)
        after, before = [*range(1, n), -1], list(range(-1, n - 1))
        merges, size = self.merges, self.size
        pairs = ((i, merges.get(symbols[i] * size + symbols[i + 1])) for i in range(n - 1))
        # The lowest rank comes first, then the leftmost place.
        queue = [found[0] * n + i for i, found in pairs if found]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = after[i]
            if symbols[i] < 0 or j < 0:
                continue
            found = merges.get(symbols[i] * size + symbols[j])
            if found is None or found[0] != rank:
                continue
            symbols[i], symbols[j] = found[1], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (next_merge := merges.get(symbols[a] * size + symbols[b])):
                    heapq.heappush(queue, next_merge[0] * n + a)
        return np.array([s for s in symbols if s >= 0])

    def _chunks(self, text: str) -> list[str]:
        """Lower-case text between white space; special tokens keep a blank in front as their mark."""
        parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text) if "<" in text else [text]
        found: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(" " + part)
            else:
                # A final capital sigma gets the common small letter, as everywhere in a word.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += filter(None, WHITE_SPACE.split(lowered)) if SEPARATORS.search(lowered) else lowered.split()
        return found

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        chunks = [self._chunks(t or "") for t in texts]
        counts = [len(c) for c in chunks]
        if not any(counts):
            return [np.zeros(0, np.int32) for _ in counts]
        codes, distinct = pd.factorize(np.array([c for doc in chunks for c in doc], dtype=object))
        find = regex.compile(self.pattern).findall
        pieces = [[c] if c[0] == " " else find(c) for c in distinct]
        piece_codes, words = pd.factorize(np.array([p for ps in pieces for p in ps], dtype=object))
        is_special = np.fromiter((w[0] == " " for w in words), bool, len(words))
        ids, lengths = self.merge_words(["!" if s else w for w, s in zip(words, is_special, strict=True)])
        starts = np.cumsum(lengths) - lengths
        for i in np.flatnonzero(is_special):
            ids[starts[i]] = self.special[words[i][1:]]
        # From words to pieces of white-space chunks, then from chunks to texts.
        chunk_ids = ids[_gather(starts, lengths, piece_codes)]
        n_pieces = np.fromiter(map(len, pieces), np.int64, len(pieces))
        upto = np.append(0, np.cumsum(lengths[piece_codes]))
        chunk_ends = upto[np.cumsum(n_pieces)]
        chunk_lengths = np.diff(np.append(0, chunk_ends))
        flat = chunk_ids[_gather(chunk_ends - chunk_lengths, chunk_lengths, codes)].astype(np.int32)
        text_ends = np.append(0, np.cumsum(chunk_lengths[codes]))[np.cumsum(counts)]
        return np.split(flat, text_ends[:-1])

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens with blanks between them; the file names no other way back."""
        return " ".join([self.tokens[i] for i in ids])


def _batches(texts: pd.Series) -> Iterator[list[str | None]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text or "")
        if size >= BATCH_CHARACTERS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def encode_texts(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of each whole text as array<int>; a null text has none."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([ids for batch in _batches(texts) for ids in vocabulary.encode(batch)], dtype=object)

    return encode(text)


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that token ids stand for, special tokens included; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([vocabulary.decode([] if r is None else r.tolist()) for r in rows], dtype=object)

    return decode(ids)
