"""Byte-pair encoding by a deterministic automaton, and decoding by its arc labels.

States are tokens: the automaton is in the state of the last token it wrote, and the arc from ``a`` to
``b`` carries the label ``b``. Every merge of the vocabulary is a gadget that removes the arcs which it
makes impossible: ``a`` may not precede ``b`` if some merge joins the end of ``a`` to the start of ``b``
before either is complete. Each word then has exactly one path, the sequence that applying the merges in
order of rank would give. Arcs are compiled when first met and kept in a table of fixed size.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.llm.batches import map_texts
from stagemart.llm.hashtable import HashTable
from stagemart.sources.tables import scan_raw

_NEVER = np.iinfo(np.int32).max
_ARC_BITS = 21
_WORDS_KEPT = 100_000  # encoded words kept between slices, for speed alone
_WORDS_AT_ONCE = 8_000  # words encoded in one go, which bounds the arrays that this takes
_SLICE_BYTES = 1 << 19  # a text's words take many times its size, so slices are smaller than elsewhere


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BpeAutomaton:
    """Encodes lists of words given as bytes; the end of a word is part of its last symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.labels = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        n = max(self.labels) + 1
        letters = byte_letters()
        self.symbols = np.array([vocab[c] for c in letters] + [vocab[c + self.end] for c in letters])
        self.left, self.right = np.full(n, -1, np.int64), np.full(n, -1, np.int64)
        self.rank = np.full(n, -1, np.int64)
        self.size = np.ones(n, np.int64)
        a = np.array([vocab[x] for x, _ in merges], np.int64)
        b = np.array([vocab[y] for _, y in merges], np.int64)
        made = np.array([vocab[x + y] for x, y in merges], np.int64)
        self.left[made], self.right[made], self.rank[made] = a, b, np.arange(len(merges))
        self.merges = HashTable(a << 32 | b, np.arange(len(merges)))
        # A token whose own letters merge differently is never written.
        usable = np.ones(n, bool)
        usable[made] = ~self._crossed(a, b, self.rank[made])
        spelling: dict[int, tuple[int, ...]] = {int(s): (int(s),) for s in self.symbols}
        for x, y, t in zip(a.tolist(), b.tolist(), made.tolist()):
            spelling[t] = spelling[x] + spelling[y]
            usable[t] &= usable[x] and usable[y]
            self.size[t] = len(spelling[t])
        self._compile_endings(spelling, usable)
        self.arc_keys = np.full(1 << _ARC_BITS, -1, np.int64)
        self.arc_open = np.zeros(1 << _ARC_BITS, bool)

    def _compile_endings(self, spelling: dict, usable: np.ndarray) -> None:
        """A trie of the tokens read backwards, to find all tokens that end at a symbol."""
        arcs: dict[int, int] = {}
        accepts = [-1]
        for token, letters in spelling.items():
            if not usable[token]:
                continue
            node = 0
            for symbol in reversed(letters):
                key = node << 32 | symbol
                if key not in arcs:
                    arcs[key] = len(accepts)
                    accepts.append(-1)
                node = arcs[key]
            accepts[node] = token
        self.endings = HashTable(np.fromiter(arcs, np.int64), np.fromiter(arcs.values(), np.int32))
        self.accepts = np.array(accepts)

    def _crossed(self, a: np.ndarray, b: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether a merge of rank under ``before`` joins the end of ``a`` to the start of ``b``."""
        out = np.zeros(len(a), bool)
        rows, x, y = np.arange(len(a)), a, b
        until_x, until_y = before, before
        while len(rows):
            rank = self.merges.get(x << 32 | y)
            # On equal ranks the leftmost merge comes first.
            crossed = (rank >= 0) & (rank < until_x) & ((rank < until_y) | ((rank == until_y) & (until_y < before[rows])))
            out[rows[crossed]] = True
            rank_x, rank_y = self.rank[x], self.rank[y]
            on = ~crossed & ((rank_x >= 0) | (rank_y >= 0))
            undo_x = rank_x > rank_y  # take apart what was joined last
            until_x, until_y = np.where(undo_x, rank_x, until_x)[on], np.where(undo_x, until_y, rank_y)[on]
            x, y = np.where(undo_x, self.right[x], x)[on], np.where(undo_x, y, self.left[y])[on]
            rows = rows[on]
        return out

    def _arcs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the automaton has an arc from each ``a`` to ``b``."""
        keys = a << 32 | b
        slots = ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _ARC_BITS)).astype(np.int64)
        out = self.arc_open[slots]
        new = np.flatnonzero(self.arc_keys[slots] != keys)
        if len(new):
            out[new] = ~self._crossed(a[new], b[new], np.full(len(new), _NEVER, np.int64))
            # Write through one row per slot, so that key and value belong together.
            slot, first = np.unique(slots[new], return_index=True)
            self.arc_keys[slot], self.arc_open[slot] = keys[new[first]], out[new[first]]
        return out

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word (none may be empty)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        letters[ends - 1] += 256
        symbols = self.symbols[letters]
        column = np.arange(len(symbols)) - np.repeat(ends - sizes, sizes)
        at, node, found = np.arange(len(symbols)), np.zeros(len(symbols), np.int64), []
        length = 0
        while len(at):
            node = self.endings.get(node << 32 | symbols[at - length]).astype(np.int64)
            length += 1
            at, node = at[node >= 0], node[node >= 0]
            token = self.accepts[node]
            found.append((at[token >= 0], token[token >= 0]))
            more = column[at] >= length
            at, node = at[more], node[more]
        at = np.concatenate([f[0] for f in found])
        token = np.concatenate([f[1] for f in found])
        order = np.argsort(column[at], kind="stable")
        at, token = at[order], token[order]
        cuts = np.searchsorted(column[at], np.arange(int(sizes.max()) + 1))
        last = np.full(len(symbols), -1, np.int64)
        for a, b in zip(cuts, cuts[1:]):
            here, label = at[a:b], token[a:b]
            before = here - self.size[label]
            first = self.size[label] == column[here] + 1
            ok = first.copy()
            rest = np.flatnonzero(~first)
            ok[rest] = self._arcs(last[before[rest]], label[rest])
            last[here[ok]] = label[ok]
        # Each word's path, walked back from its last token in all words at once.
        on_path, at, starts = np.zeros(len(symbols), bool), ends - 1, ends - sizes
        while len(at):
            on_path[at] = True
            at = at - self.size[last[at]]
            more = at >= starts
            at, starts = at[more], starts[more]
        tokens, cuts = last[on_path].tolist(), [0, *np.cumsum(on_path)[ends - 1].tolist()]
        return [tokens[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _model(path: str) -> BpeAutomaton:
    return BpeAutomaton(path)


def _encoder(path: str):
    model = _model(path)
    special = regex.compile("(" + "|".join(map(regex.escape, model.special)) + ")") if model.special else None
    paths: dict[str, bytes] = {}  # ids as 32-bit numbers, which takes little memory and is quick to join
    spelled: dict[str, str] = {}

    def words_of(text: str) -> list[str]:
        # The lower-case form of each letter alone: a final sigma is no special case.
        return model.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def run(batch: pa.RecordBatch) -> dict:
        nonlocal paths, spelled
        rows = []
        for text in batch.column("text").to_pylist():
            parts = special.split(text or "") if special else [text or ""]
            rows.append([(p, None) if p in model.special else (None, words_of(p)) for p in parts if p])
        met = set()
        met.update(*[words for row in rows for _, words in row if words])
        if len(paths) > _WORDS_KEPT:
            paths = {w: paths[w] for w in met if w in paths}
            spelled = {w: spelled[w] for w in paths}
        new = [w for w in met if w not in paths]
        for first in range(0, len(new), _WORDS_AT_ONCE):
            part = new[first : first + _WORDS_AT_ONCE]
            for word, path in zip(part, model.encode([w.encode() for w in part])):
                paths[word], spelled[word] = array("i", path).tobytes(), " ".join([model.labels[i] for i in path])
        ids, ends, decoded = [], [0], []
        for row in rows:
            path, labels = [], []
            for token, words in row:
                path.extend([array("i", [model.special[token]]).tobytes()] if token else map(paths.__getitem__, words))
                labels.extend([token] if token else map(spelled.__getitem__, words))
            ids.append(b"".join(path))
            ends.append(ends[-1] + len(ids[-1]) // 4)
            decoded.append(" ".join(labels))
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        return {"doc_id": batch.column("doc_id"), "ids": ids, "decoded": pa.array(decoded, pa.string())}

    return run


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, the token ``ids`` and the text ``decoded`` from them for every row of ``docs(doc_id, text)``.

    Whole texts are encoded; a NULL or empty text has no tokens. Repeated rows and NULL ids stay as they
    are, and other columns are ignored. Only ``path`` is shipped: each task loads the vocabulary itself.
    """
    return map_texts(docs, "doc_id long, ids array<int>, decoded string", lambda: _encoder(path), limit=_SLICE_BYTES)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text of each of ``documents``.

    The vocabulary is the word-level one in TOKENIZER_DIR.
    """
    found = encode_texts(scan_raw(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
