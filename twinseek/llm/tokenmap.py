"""Align the tokens that two tokenizers give for the same text.

Both tokenise every text in full. Where a token of each ends at the same byte and
the next token of each begins with a space, the text is cut. The token ids between two
cuts form a window, about a word long. Equal windows have equal alignments, so each
is worked out once and remembered by its ids.

Within a window, tokens that cover a common byte are linked, and the places where
both sides end together cut it into groups. How many texts hold a link tells which
token of the second vocabulary stands for a token of the first one.
"""

from __future__ import annotations

import base64
import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from twinseek.llm.components import save
from twinseek.llm.frames import annotate
from twinseek.llm.packing import pack, unpack

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Windows a worker remembers before it starts afresh, and the longest that it remembers, in bytes of ids.
MEMORY_WINDOWS, LONG_WINDOW = 250_000, 256
#: Rows that one task rates at once.
BLOCK_ROWS = 4096
_RIGHT_BITS = 32
_BETWEEN = b"\xff" * 4


def align_window(left: list[int], right: list[int], left_sizes, right_sizes) -> tuple[str, list[int]]:
    """The groups of a window as text, and its links as ``left << 32 | right``.

    Both lists cover the same bytes; the sizes give the bytes of each token id.
    """
    if len(left) == len(right) == 1:
        return f"{left[0]}|{right[0]}", [left[0] << _RIGHT_BITS | right[0]]
    groups, links = [], []
    i = j = start_i = start_j = 0
    left_end, right_end = left_sizes[left[0]], right_sizes[right[0]]
    while True:
        links.append(left[i] << _RIGHT_BITS | right[j])
        step_left, step_right = left_end <= right_end, right_end <= left_end
        if step_left and step_right:
            if start_i == i and start_j == j:
                groups.append(f"{left[i]}|{right[j]}")
            else:
                groups.append(",".join(map(str, left[start_i:i + 1])) + "|" + ",".join(map(str, right[start_j:j + 1])))
            start_i, start_j = i + 1, j + 1
            if start_i == len(left):
                return ";".join(groups), links
        if step_left:
            i += 1
            left_end += left_sizes[left[i]]
        if step_right:
            j += 1
            right_end += right_sizes[right[j]]


class TokenAligner:
    """Two tokenizers, and the windows that were aligned so far."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        import tiktoken
        with open(byte_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode_left = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.encode_right = pieces.encode
        self.left = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.right = [bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
        self.sizes = [list(map(len, tokens)) for tokens in (self.left, self.right)]
        self.size_arrays = [np.array(s) for s in self.sizes]
        self.spaced = [np.array([t.startswith(b" ") for t in tokens]) for tokens in (self.left, self.right)]
        #: Groups and links by the ids of both sides, with _BETWEEN in the middle.
        self.windows: dict[bytes, tuple[str, bytes]] = {}
        self.older_windows: dict[bytes, tuple[str, bytes]] = {}

    def _learn(self, window: bytes) -> tuple[str, bytes]:
        found = self.windows.get(window) or self.older_windows.get(window)
        if found is None:
            ids = memoryview(window).cast("i").tolist()
            middle = ids.index(-1)
            groups, links = align_window(ids[:middle], ids[middle + 1:], *self.sizes)
            found = groups, array("q", links).tobytes()
        if len(window) <= LONG_WINDOW:
            if len(self.windows) >= MEMORY_WINDOWS:
                self.older_windows, self.windows = self.windows, {}
            self.windows[window] = found
        return found

    def _cuts(self, ids: list[np.ndarray]) -> list[list[int]]:
        """Per side, the positions between tokens where the windows begin and end, counted in bytes of ids."""
        ends = [np.cumsum(sizes[i]) for i, sizes in zip(ids, self.size_arrays)]
        before_space = [e[:-1][spaced[i[1:]]] for e, i, spaced in zip(ends, ids, self.spaced)]
        anchors = np.intersect1d(*before_space, assume_unique=True)
        return [[0, *((np.searchsorted(e, anchors) + 1) * 4).tolist(), 4 * len(e)] for e in ends]

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """Token counts of both sides, the groups as text, and all links.

        A text without characters, or one that either tokenizer does not keep byte for
        byte, has no tokens.
        """
        if text:
            left, right = self.encode_left(" " + text), self.encode_right(text)
            whole = (" " + text).encode()
            if b"".join(map(self.left.__getitem__, left)) == whole == b"".join(map(self.right.__getitem__, right)):
                ids = [np.array(left, np.int32), np.array(right, np.int32)]
                (a, b), (x, y) = self._cuts(ids), [i.tobytes() for i in ids]
                windows = [x[i:j] + _BETWEEN + y[k:m] for i, j, k, m in zip(a, a[1:], b, b[1:])]
                found = list(map(self.windows.get, windows))
                for at in [i for i, known in enumerate(found) if known is None]:
                    found[at] = self._learn(windows[at])
                groups, links = zip(*found)
                return len(left), len(right), ";".join(groups), np.frombuffer(b"".join(links), np.int64)
        return 0, 0, "", np.zeros(0, np.int64)


_aligners: dict[tuple[str, str], TokenAligner] = {}


def aligner(byte_path: str | None = None, piece_path: str | None = None) -> TokenAligner:
    """The worker's aligner for two tokenizer files, by default those in TOKENIZER_DIR."""
    paths = (byte_path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE),
             piece_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    if paths not in _aligners:
        _aligners[paths] = TokenAligner(*paths)
    return _aligners[paths]


def align_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """``docs`` with the alignment of each text, one row per row.

    New columns: ``n_left``, ``n_right`` (tokens), ``n_groups``, ``groups`` (such as
    ``12,7|9;4|3,5``, ids of both sides in order), ``n_links``, and the distinct links as
    packed lists: ``link_left``, ``link_right`` (ids) and ``link_times``. A null or empty
    text, or one that a tokenizer changes, has zeros and an empty text. Columns of
    these names are replaced. The files must be readable on every executor.
    """
    names = ("n_left", "n_right", "n_groups", "n_links")
    fields = [*[StructField(n, LongType()) for n in names], StructField("groups", StringType()),
              *[StructField(n, BinaryType()) for n in ("link_left", "link_right", "link_times")]]

    def scan(texts: pa.Array):
        align = aligner(byte_path, piece_path).align
        rows = []
        for text in texts:
            n_left, n_right, groups, links = align(text.as_py())
            pairs, times = np.unique(links, return_counts=True)
            rows.append((n_left, n_right, groups.count(";") + 1 if groups else 0, len(links), groups,
                         pack(pairs >> _RIGHT_BITS), pack(pairs & ((1 << _RIGHT_BITS) - 1)), pack(times)))
        return list(zip(*rows)) if rows else [[] for _ in fields]

    return annotate(docs, scan, fields, text, keep)


def _pairs(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of the rows as one list, and how many each row has."""
    left, right = ([unpack(x) for x in rows.column(n).to_pylist()] for n in ("link_left", "link_right"))
    sizes = np.array(list(map(len, left)), np.int64)
    if not sizes.sum():
        return np.zeros(0, np.int64), sizes
    return np.concatenate(left).astype(np.int64) << _RIGHT_BITS | np.concatenate(right).astype(np.int64), sizes


def _count_links(aligned: DataFrame, block: str) -> DataFrame:
    """``(block, pair, n)``: the distinct links of each block's rows and how many rows hold each."""

    def count(batches):
        for batch in batches:
            blocks = batch.column(block).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)] if len(blocks) else []
            for start, stop in zip(cuts, cuts[1:]):
                pairs, times = np.unique(_pairs(batch.slice(start, stop - start))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), blocks[start])), pa.array(pairs), pa.array(times)],
                                                 names=["block", "pair", "n"])

    return aligned.select(block, "link_left", "link_right").mapInArrow(count, "block bigint, pair bigint, n bigint")


def _token_map(counts: DataFrame) -> DataFrame:
    left = F.shiftright("pair", _RIGHT_BITS)
    totals = counts.groupBy("pair").agg(F.sum("n").alias("documents")).withColumn("left_id", left)
    most = totals.groupBy("left_id").agg(F.max("documents").alias("most"))
    return totals.join(most, "left_id").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def token_map(aligned: DataFrame) -> DataFrame:
    """``(left_id, right_id, documents, best)``: how many texts link each two tokens.

    ``best`` marks the links of a left token that most texts hold, ties included.
    """
    return _token_map(_count_links(aligned.withColumn("block", F.lit(0).cast("long")), "block")).select(
        F.shiftright("pair", _RIGHT_BITS).cast("int").alias("left_id"),
        F.col("pair").bitwiseAND((1 << _RIGHT_BITS) - 1).cast("int").alias("right_id"), "documents", "best")


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its packed links, but with ``n_best`` and ``count_sum``.

    ``n_best`` counts a text's links that are ``best`` in the token map of all texts, and
    ``count_sum`` adds up the ``documents`` of its links. The rows are saved first. Blocks of
    them ask for the links they hold, so the map is never broadcast.
    """
    links = ["link_left", "link_right", "link_times"]
    kept = [c for c in aligned.columns if c not in (*links, "block", "n_best", "count_sum")]
    rows = save(aligned.select(*kept, *links, F.floor(F.monotonically_increasing_id() / BLOCK_ROWS).alias("block")))
    asked = save(_count_links(rows, "block"))
    answers = asked.select("block", "pair").join(_token_map(asked), "pair")
    schema = StructType([*[rows.schema[c] for c in kept], StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def rate(block: pa.Table, known: pa.Table) -> pa.Table:
        pairs, sizes = _pairs(block)
        times = np.concatenate([np.zeros(0, np.int64), *[unpack(x) for x in block.column("link_times").to_pylist()]])
        keys = known.column("pair").to_numpy()
        order = np.argsort(keys)
        at = order[np.searchsorted(keys, pairs, sorter=order)] if len(pairs) else np.zeros(0, np.int64)
        found = []
        for column in ("best", "documents"):
            sums = np.zeros(len(pairs) + 1, np.int64)
            np.cumsum(known.column(column).to_numpy()[at] * times, out=sums[1:])
            ends = np.cumsum(sizes)
            found.append(pa.array(sums[ends] - sums[ends - sizes]))
        return pa.Table.from_arrays([*[block.column(c) for c in kept], *found], names=schema.names)

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(rate, schema)
