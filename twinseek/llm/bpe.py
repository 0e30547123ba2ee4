"""Byte-pair encoding and decoding with a public tokenizer file.

White-space separated chunks are encoded once per worker and remembered. Within a
chunk the file's own normaliser and splitter give the words. A word's merges come
from a segment tree over the ranks of its adjacent pairs: the root holds the
leftmost pair of the lowest rank, and each merge updates three leaves, so very
long words stay cheap.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from twinseek.llm.frames import annotate

DEFAULT_FILE = "word_bpe_49k.json"

#: Chunks a worker remembers before it starts afresh; it still looks in the last full memory.
MEMORY_CHUNKS = 250_000
_LONG_CHUNK = 200

#: Children of a node of the segment tree.
FAN = 16

_NEVER = 1 << 62
#: Characters that Python splits at but the tokenizer's white space leaves out.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def merge_word(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost among equals.

    ``ranks`` ranks the mergeable pairs and ``merged`` has the symbol that each rank
    makes. A leaf holds rank and position of the pair starting there; every node
    above holds the least of its FAN children.
    """
    n = len(symbols)
    get = ranks.get
    leaves = [_NEVER] * n
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        rank = get(pair)
        if rank is not None:
            leaves[i] = rank * n + i
    levels = [leaves]
    while len(levels[-1]) > FAN:
        below = levels[-1]
        levels.append([min(below[i:i + FAN]) for i in range(0, len(below), FAN)])
    root = levels[-1]
    least = min(root, default=_NEVER)
    if least == _NEVER:
        return symbols
    symbols = symbols[:]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while least != _NEVER:
        rank, at = divmod(least, n)
        gone = after[at]
        new = symbols[at] = merged[rank]
        symbols[gone] = -1
        leaves[gone] = _NEVER
        right = after[at] = after[gone]
        left = before[at]
        if right < n:
            before[right] = at
            rank = get((new, symbols[right]))
            leaves[at] = _NEVER if rank is None else rank * n + at
        else:
            leaves[at] = _NEVER
        if left >= 0:
            rank = get((symbols[left], new))
            leaves[left] = _NEVER if rank is None else rank * n + left
        if len(levels) > 1:
            touched = {left, at, gone} if left >= 0 else {at, gone}
            for below, above in zip(levels, levels[1:]):
                touched = {i // FAN for i in touched}
                for i in touched:
                    above[i] = min(below[i * FAN:i * FAN + FAN])
        least = min(root)
    return [s for s in symbols if s >= 0]


class BytePairCodec:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        vocab = self.vocab
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, (a, b) in enumerate(merges):
            self.ranks[vocab[a], vocab[b]] = rank
            self.merged.append(vocab[a + b])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.split_words = library.pre_tokenizer.pre_tokenize_str
        self.plain = [w for w, _ in self.split_words(self.normalize("Plain letters, too"))] == ["plain", "letters", ",", "too"]
        #: Token ids of a chunk as the bytes of 32-bit numbers, so that a text's are joined at once.
        self.chunks: dict[str, bytes] = {}
        self.older_chunks: dict[str, bytes] = {}
        self.remember = MEMORY_CHUNKS
        self.words: dict[str, list[int]] = {}

    def _encode_word(self, word: str) -> list[int]:
        ids = self.words.get(word)
        if ids is None:
            vocab = self.vocab
            symbols = [vocab.get(c) for c in word[:-1]] + [vocab.get(word[-1] + self.suffix)]
            ids = merge_word([s for s in symbols if s is not None], self.ranks, self.merged)
            if len(word) <= _LONG_CHUNK:
                if len(self.words) >= self.remember:
                    self.words.clear()
                self.words[word] = ids
        return ids

    def _encode_chunk(self, chunk: str) -> list[int]:
        if self.plain and chunk.isascii():
            # Plain letters, with one closing mark at most, need no general splitter.
            if chunk.isalpha():
                return self._encode_word(chunk.lower())
            if chunk[-1] in ",.;:!?" and chunk[:-1].isalpha():
                return self._encode_word(chunk[:-1].lower()) + self._encode_word(chunk[-1])
        ids: list[int] = []
        for part in self.splitter.split(chunk) if self.splitter and "<" in chunk else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word, _ in self.split_words(self.normalize(part)):
                    ids += self._encode_word(word)
        return ids

    def _learn(self, chunk: str) -> bytes:
        """The ids of a chunk that is not in the current memory."""
        ids = self.chunks.get(chunk, self.older_chunks.get(chunk))
        if ids is None:
            ids = np.array(self._encode_chunk(chunk), np.int32).tobytes()
        if len(chunk) <= _LONG_CHUNK:
            if len(self.chunks) >= self.remember:
                self.older_chunks, self.chunks = self.chunks, {}
            self.chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if any(c in text for c in _NOT_SPACE):
            chunks = _SPACE.split(text)
        else:
            chunks = text.split()
        parts = list(map(self.chunks.get, chunks))
        for at in [i for i, ids in enumerate(parts) if ids is None]:
            parts[at] = self._learn(chunks[at])
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids) -> str:
        """The tokens joined by spaces, as the file names no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, ids))


_codecs: dict[str, BytePairCodec] = {}


def codec(path: str | None = None) -> BytePairCodec:
    """The worker's codec for a file, by default the word tokenizer in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    if path not in _codecs:
        _codecs[path] = BytePairCodec(path)
    return _codecs[path]


def encode_texts(docs: DataFrame, path: str | None = None, text: str = "text",
                 keep: list[str] | None = None, ids: str = "token_ids", decoded: str | None = None,
                 remember: int = MEMORY_CHUNKS) -> DataFrame:
    """``docs`` with the token ids of each whole text.

    ``decoded`` names a further column for the text that the ids decode to. A null or
    empty text has an empty list. New columns replace those of the same name. ``path``
    must be readable on every executor. ``remember`` trades a worker's memory for time.
    """
    fields = [StructField(ids, ArrayType(IntegerType()))] + ([StructField(decoded, StringType())] if decoded else [])

    def scan(texts):
        coder = codec(path)
        coder.remember = remember
        rows = [coder.encode(t or "") for t in texts.to_pylist()]
        offsets = np.zeros(len(rows) + 1, np.int32)
        np.cumsum([len(r) for r in rows], out=offsets[1:])
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))
        return [lists, [coder.decode(r.tolist()) for r in rows]] if decoded else [lists]

    return annotate(docs, scan, fields, text, keep)


def decode_ids(rows: DataFrame, path: str | None = None, ids: str = "token_ids",
               text: str = "decoded") -> DataFrame:
    """``rows`` with the text that each list of token ids stands for; null ids give an empty text."""
    kept = [c for c in rows.columns if c != text]
    source = rows.select(*[f"`{c}`" for c in kept])
    at = kept.index(ids)
    schema = StructType([*source.schema, StructField(text, StringType())])

    def decode_batches(batches):
        decode = codec(path).decode
        for batch in batches:
            lists = batch.column(at)
            offsets = np.asarray(lists.offsets).tolist()
            flat = lists.values.to_numpy(zero_copy_only=False).tolist()
            texts = [decode(flat[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*kept, text])

    return source.mapInArrow(decode_batches, schema)
