"""Token counts by merging all words of a batch at the same time.

Distinct words lie one after another in ragged numpy arrays. In each round every word applies its own
merge of lowest rank (the leftmost on ties); words without a merge left drop out. The symbols that
survive are the tokens.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import SparkSession

from stagemart.llm.batches import map_texts
from stagemart.llm.hashtable import HashTable
from stagemart.sources.tables import scan_raw

_SPACE = "▁"
_NONE = np.iinfo(np.int64).max
_WORDS_KEPT = 300_000  # counted words kept between slices, for speed alone
TOKEN_LIMIT = 4096


class PieceCounter:
    """Counts the pieces of words under a sentencepiece BPE model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        kept = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        # A lower rank merges first; equal scores cannot meet, since pieces are distinct.
        kept.sort(key=lambda i: (-model.get_score(i), i))
        pieces = [model.id_to_piece(i) for i in kept]
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("pieces that span two words are not supported")
        ids = {p: i for i, p in enumerate(pieces)}
        if {c for p in pieces for c in p} - ids.keys():
            raise ValueError("every letter of a piece must be a piece itself")
        pairs = {
            ids[p[:k]] << 32 | ids[p[k:]]: ids[p]
            for p in pieces
            for k in range(1, len(p))
            if p[:k] in ids and p[k:] in ids
        }
        self.pairs = HashTable(np.fromiter(pairs, np.int64), np.fromiter(pairs.values(), np.int32))
        single = {ord(p): i for p, i in ids.items() if len(p) == 1}
        self.letters = HashTable(np.fromiter(single, np.int64), np.fromiter(single.values(), np.int32))

    def count(self, words: list[str]) -> np.ndarray:
        """The number of pieces of each word (none may be empty)."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        symbols = self.letters.get(points).astype(np.int64)
        # A letter outside the vocabulary is written as its bytes and merges with nothing.
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        lone = symbols < 0
        total = np.bincount(word[lone], width[lone] - 1, len(words)).astype(np.int64)
        symbols[symbols < 0] = (1 << 31) - 1
        while len(symbols):
            merged = np.full(len(symbols), _NONE)
            same = np.flatnonzero(word[1:] == word[:-1])
            made = self.pairs.get(symbols[same] << 32 | symbols[same + 1])
            merged[same[made >= 0]] = made[made >= 0]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(merged, starts)
            done = best == _NONE
            total[word[starts[done]]] += lengths[done]
            hits = np.flatnonzero((merged == np.repeat(best, lengths)) & (merged != _NONE))
            hits = hits[np.r_[True, word[hits[1:]] != word[hits[:-1]]]] if len(hits) else hits
            symbols[hits] = merged[hits]
            keep = np.repeat(~done, lengths)
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        return total


@lru_cache(maxsize=1)
def _model(path: str) -> PieceCounter:
    return PieceCounter(path)


def _counter(path: str, limit: int):
    model = _model(path)
    segment = regex.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
    known: dict[str, int] = {}

    def run(batch: pa.RecordBatch) -> dict:
        nonlocal known
        texts = [t or "" for t in batch.column("text").to_pylist()]
        rows = [segment.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
        if len(known) > _WORDS_KEPT:
            known = {}
        new = list({w for row in rows for w in row if w not in known})
        if new:
            known.update(zip(new, model.count(new).tolist()))
        counts = [sum(map(known.__getitem__, row)) for row in rows]
        return {
            "doc_id": batch.column("doc_id"),
            "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
            "n_tokens": pa.array(counts, pa.int64()),
            "over_limit": [c > limit for c in counts],
        }

    return run


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    A NULL or empty text counts zero of each. Repeated rows and NULL ids stay as they are; other columns
    are ignored.
    """
    return map_texts(docs, "doc_id long, n_bytes long, n_tokens long, over_limit boolean", lambda: _counter(path, limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of ``documents`` under the piece vocabulary in TOKENIZER_DIR."""
    return count_tokens(scan_raw(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
