"""Encoding and decoding with a byte-pair SentencePiece vocabulary.

A text's encoding ends, for each of its prefixes, in exactly one token. The
encoder fills a table of these last tokens from left to right: an automaton
walk lists the tokens that end at a position, and the right one is the one
that stays apart from the last token of the prefix before it when the two are
merged on their own. The ids are then read off backwards from the end.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from contrail.llm.texts import id_and_text, slices

SPACE = "▁"
#: Cuts of texts into words, from fine to none.
WORDS = r"\n| *[A-Za-zÀ-ɏ]+| *[^A-Za-zÀ-ɏ \n]+| +", r"\n| *[^ \n]+| +", r"(?s).+"
#: Distinct words that a task remembers.
REMEMBERED = 700_000
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class Words(dict):
    """Ids of the words met lately."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class PieceCodec:
    """Encoder and decoder for one vocabulary file.

    Supports byte-pair models with byte fallback whose normalizer changes
    nothing but spaces; another model raises ``ValueError``.
    """

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules, kinds = spec.normalizer_spec, spec.SentencePiece
        if (spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or spec.trainer_spec.treat_whitespace_as_suffix
                or any(p.type == kinds.USER_DEFINED for p in spec.pieces)):
            raise ValueError("only byte-pair models with byte fallback and an identity normalizer are supported")
        self.score, self.packed, self.surface = {}, {}, []
        self.byte_ids = [b""] * 256
        self.begin = self.end = b""
        for i, p in enumerate(spec.pieces):
            packed = i.to_bytes(4, "little")
            shown = p.piece.replace(SPACE, " ").encode()
            if p.type == kinds.BYTE:
                shown = bytes([int(p.piece[3:5], 16)])
                self.byte_ids[shown[0]] = packed
            elif p.type == kinds.CONTROL:
                shown = b""
                self.begin = packed if p.piece == spec.trainer_spec.bos_piece else self.begin
                self.end = packed if p.piece == spec.trainer_spec.eos_piece else self.end
            elif p.type == kinds.UNKNOWN:
                shown = spec.trainer_spec.unk_surface.encode()
            else:
                piece = p.piece.replace(SPACE, " ")
                self.packed[piece], self.score[piece] = packed, p.score
            self.surface.append(shown)
        self.tokens = ahocorasick.Automaton()
        for piece in self.score:
            if len(piece) > 1:
                self.tokens.add_word(piece, (piece, len(piece), set(), set()))
        self.tokens.make_automaton()
        # The finest cut of texts into words that cuts no piece: no merge crosses it.
        self.words = next(w for w in map(re.compile, WORDS) if all(w.fullmatch(p) and w.findall(p) == [p] for p in self.score))
        self.grown: dict[str, dict | None] = {}
        self.known = Words(self.encode_word)

    def merge(self, text: str, edges: dict[int, list] | None = None) -> list[str]:
        """Merge neighbours by score, the left of equals first, until none are left.

        ``edges`` gets the first (0) and last (-1) parts that came up, each as
        [part, time it was made, time it was merged on]. Time is the largest
        rank (negative score) merged so far.
        """
        parts, score, now = list(text), self.score, -math.inf
        if edges is not None:
            edges.update({k: [[parts[k], now, math.inf]] for k in (0, -1)})
        while True:
            found = [(-score[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in score]
            if not found:
                return parts
            rank, i = min(found)
            now = max(now, rank)
            changed = (0,) * (i == 0) + (-1,) * (i == len(parts) - 2)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            for k in changed if edges is not None else ():
                edges[k][-1][2] = now
                edges[k].append([parts[k], now, math.inf])

    def edges(self, token: str) -> dict[int, list] | None:
        """How a token's first and last parts grow as it is merged; None if it is never merged whole."""
        known = self.grown.get(token, self)
        if known is self:
            found: dict[int, list] = {}
            known = self.grown[token] = found if self.merge(token, found) == [token] else None
        return known

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether the encoding of ``a + b`` is these two tokens: no part that ends
        ``a`` meets a part that starts ``b`` while their merge is next in turn."""
        left, right = self.edges(a), self.edges(b)
        if left is None or right is None:
            return False
        for x, made_x, gone_x in left[-1]:
            for y, made_y, gone_y in right[0]:
                score = self.score.get(x + y)
                if score is not None:
                    then, gone = max(made_x, made_y, -score), min(gone_x, gone_y)
                    if then < gone:
                        return False
                    if then == gone:  # equal ranks: their order decides
                        return self.merge(a + b) == [a, b]
        return True

    def encode_word(self, word: str) -> bytes:
        """Ids, as little-endian unsigned 32-bit integers, of a stretch that no merge leaves."""
        last, filled = ["", *word], -1  # last[i]: the last token of word[:i]
        for at, (token, size, fits, clashes) in self.tokens.iter(word):  # by end, the longest first
            if at != filled:
                before = last[at + 1 - size]
                if before not in fits:
                    if before in clashes:
                        continue
                    if not (self.stay_apart(before, token) if before else self.edges(token)):
                        clashes.add(before)
                        continue
                    fits.add(before)
                last[at + 1], filled = token, at
        ids, i = [], len(word)
        while i:
            token = last[i]
            i -= len(token)
            ids.append(self.packed.get(token) or b"".join(self.byte_ids[b] for b in token.encode()))
        return b"".join(reversed(ids))

    def encode(self, text: str) -> bytes:
        """Ids of a text with begin and end, as little-endian unsigned 32-bit integers."""
        words = self.words.findall(" " + text.replace(SPACE, " ")) if text else ()
        return self.begin + b"".join(map(self.known.__getitem__, words)) + self.end

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of ids; the space set before every text is taken off again."""
        text = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text[1:] if text[:1] == b" " else text


@cache
def loaded(name: str) -> PieceCodec:
    """The codec of a vocabulary file sent with the job, built once per worker process."""
    with open(SparkFiles.get(name), "rb") as f:
        return PieceCodec(f.read())


@contextmanager
def codec(name: str) -> Iterator[PieceCodec]:
    """The codec for one task. Words remembered are dropped after it, as the worker
    process stays for other work."""
    tool = loaded(name)
    try:
        yield tool
    finally:
        tool.known.clear()


def tokenize_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every whole text.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. Returns
    ``doc_id, ids`` (array of int, begin and end included) and ``decoded``.
    A null text counts as empty and gives the begin and end ids alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with codec(name) as tool:
            for part in slices(batches):
                ids = [tool.encode(t) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                decoded = pa.array([tool.decode(x).decode("utf-8", "replace") for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, decoded], ["doc_id", "ids", "decoded"])

    name = send_model(docs, model_path)
    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of ids, and digests of the ids and of the decoded text, per document.

    Same rules as ``tokenize_texts``, without moving ids and texts out of the task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with codec(name) as tool:
            for part in slices(batches):
                rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(tool.decode(ids)).hexdigest())
                        for ids in map(tool.encode, part.column("text").to_pylist())]
                n, ids_sha, text_sha = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_sha), pa.array(text_sha)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    name = send_model(docs, model_path)
    return id_and_text(docs).mapInArrow(run, RESULT)


def send_model(docs: DataFrame, model_path: str) -> str:
    """Send the vocabulary file to every executor; its name there."""
    docs.sparkSession.sparkContext.addFile(model_path)
    return os.path.basename(model_path)
