"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the vocabulary pieces with the highest total log score (Viterbi). Pieces
are looked up in a double-array trie of their UTF-8 bytes. Characters without a piece fall
back to byte pieces, and a marker stands for every space, so decoding gives back the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.llm import corpus

MARK = "▁"
#: How far below the lowest piece a character scores that only byte pieces can spell.
FALLBACK_PENALTY = 10.0
REMEMBERED_WORDS = 200_000
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: A run of markers with the characters up to the next marker: no piece spans two of these.
_UNITS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


@dataclass(frozen=True)
class Vocabulary:
    """Piece strings by id ('' for control ids), their log scores, and the ids of the 256 bytes."""

    pieces: tuple[str, ...]
    scores: np.ndarray
    byte_ids: np.ndarray


def load_vocabulary(path: str, by_rank: bool = True) -> Vocabulary:
    """Read a SentencePiece model file.

    Files of merge-based models give ranks, not log scores. With ``by_rank``, a piece's log
    score follows Zipf's law from its place in the file's order of scores; without, the
    file's scores are taken as they are.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in ids])
    pieces, byte_ids = [], np.zeros(256, np.int32)
    for i in ids:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(_BYTE_PIECE.fullmatch(piece)[1], 16)] = i
        special = model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        pieces.append("" if special else piece)
    if by_rank:
        normal = np.array([p != "" for p in pieces])
        rank = np.empty(int(normal.sum()))
        rank[np.argsort(-scores[normal], kind="stable")] = np.arange(1, len(rank) + 1)
        scores[normal] = -np.log(rank * np.log(len(rank) + 1.0))
    return Vocabulary(tuple(pieces), scores, byte_ids)


@dataclass(frozen=True)
class DoubleArray:
    """A trie whose child of node s by byte c is t = base[s] + c, if check[t] = s.

    ``piece[t]`` is the id of the piece that ends in t, or -1. The root is node 0.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def build_trie(words: dict[bytes, int]) -> DoubleArray:
    """A double-array trie of non-empty byte strings with their ids."""
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for word, number in words.items():
        node = 0
        for c in word:
            nxt = children[node].get(c)
            if nxt is None:
                nxt = children[node][c] = len(children)
                children.append({})
            node = nxt
        ends[node] = number
    used = bytearray(len(children) + 1024)
    used[0] = 1
    slot, base, parent = [0] * len(children), [0] * len(children), [-1] * len(children)
    # Where to look first for a node with so many children. It only moves on, so the
    # search is short; a few free slots are passed over for good.
    hint: dict[int, int] = {}
    order = [0]
    for node in order:
        keys = list(children[node])
        order.extend(children[node].values())
        if not keys:
            continue
        start = hint.get(len(keys), 1)
        while any(used[start + c] for c in keys):
            start += 1
            if start + 512 > len(used):
                used.extend(bytes(len(used)))
        hint[len(keys)] = base[node] = start
        for c, child in children[node].items():
            used[start + c] = 1
            slot[child], parent[child] = start + c, node
    trie = DoubleArray(*(np.full(max(slot) + 257, -1, np.int32) for _ in range(3)))
    at = np.array(slot)
    trie.base[at] = base
    trie.check[at[1:]] = at[parent[1:]]
    for node, number in ends.items():
        trie.piece[slot[node]] = number
    return trie


def segment(words: list[bytes], trie: DoubleArray, scores: np.ndarray, byte_ids: np.ndarray) -> list[np.ndarray]:
    """Best piece ids of every word: one Viterbi pass over all words side by side.

    Of equal totals, the one whose last piece is longest wins.
    """
    length = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b"".join(words) + b"\0", np.uint8).astype(np.int64)
    # Position p of word w is cell offset[w] + p; a word has one cell more than bytes.
    offset = np.concatenate([[0], np.cumsum(length + 1)[:-1]])
    text = np.concatenate([[0], np.cumsum(length)[:-1]])
    total = np.full(int((length + 1).sum()), -np.inf)
    source = np.zeros(len(total), np.int64)
    chosen = np.full(len(total), -1, np.int64)
    total[offset] = 0.0
    fallback = scores.min() - FALLBACK_PENALTY
    longest_first = np.argsort(-length, kind="stable")
    ordered = -length[longest_first]
    for i in range(int(length.max(initial=0))):
        w = longest_first[:np.searchsorted(ordered, -i, "left")]
        # Only character starts are reachable.
        w = w[total[offset[w] + i] > -np.inf]
        here, byte = offset[w] + i, data[text[w] + i]
        width = np.where(byte < 0x80, 1, np.where(byte < 0xE0, 2, np.where(byte < 0xF0, 3, 4)))
        spelled = np.zeros(len(w), bool)
        active, state = np.arange(len(w)), np.zeros(len(w), np.int64)
        for j in range(int(length[w].max(initial=0)) - i):
            more = i + j < length[w[active]]
            active, state = active[more], state[more]
            nxt = trie.base[state] + data[text[w[active]] + i + j]
            more = trie.check[nxt] == state
            active, state = active[more], nxt[more]
            if not len(active):
                break
            number = trie.piece[state]
            ends = number >= 0
            a, number = active[ends], number[ends]
            spelled[a] |= width[a] == j + 1
            _improve(total, source, chosen, here[a], here[a] + j + 1, scores[number], number)
        a = np.flatnonzero(~spelled)
        _improve(total, source, chosen, here[a], here[a] + width[a], fallback, -1)
    return [_trace(w, o, source, chosen, byte_ids) for w, o in zip(words, offset.tolist())]


def _improve(total, source, chosen, start, stop, score, number) -> None:
    reached = total[start] + score
    better = reached > total[stop]
    total[stop[better]] = reached[better]
    source[stop[better]] = start[better]
    chosen[stop[better]] = number if np.isscalar(number) else number[better]


def _trace(word: bytes, offset: int, source: np.ndarray, chosen: np.ndarray, byte_ids: np.ndarray) -> np.ndarray:
    at, ids = offset + len(word), []
    while at > offset:
        before = int(source[at])
        if chosen[at] >= 0:
            ids.append(int(chosen[at]))
        else:
            ids.extend(int(byte_ids[b]) for b in reversed(word[before - offset:at - offset]))
        at = before
    return np.array(ids[::-1], np.int32)


class Codec:
    """Encodes and decodes texts; remembers the ids of words it has met."""

    def __init__(self, vocabulary: Vocabulary, trie: DoubleArray | None = None):
        self.vocabulary = vocabulary
        self.trie = trie or make_trie(vocabulary)
        self.known: dict[str, bytes] = {}
        self.spelling = [p.replace(MARK, " ").encode() for p in vocabulary.pieces]
        for value, number in enumerate(vocabulary.byte_ids.tolist()):
            self.spelling[number] = bytes([value])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of whole texts. A text starts with a marker that decoding drops."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = [self._units(t) for t in texts]
        new = list(dict.fromkeys(u for units in split for u in units if u not in self.known))
        v = self.vocabulary
        spelled = [u.encode("utf-8", "replace") for u in new]
        for start in range(0, len(new), 5000):
            found = segment(spelled[start:start + 5000], self.trie, v.scores, v.byte_ids)
            self.known.update(zip(new[start:start + 5000], (ids.tobytes() for ids in found)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32) for units in split]

    def _units(self, text: str) -> list[str]:
        if not text:
            return []
        if MARK not in text:
            return _UNITS.findall(MARK + text.replace(" ", MARK))
        # A marker in the text itself is no space: it is kept apart and spelled in bytes.
        units: list[str] = []
        for i, part in enumerate(text.split(MARK)):
            if i:
                self.known[""] = self.vocabulary.byte_ids[list(MARK.encode())].astype(np.int32).tobytes()
                units.append("")
            units += _UNITS.findall((MARK if not i else "") + part.replace(" ", MARK))
        return units

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of piece ids; control ids say nothing, broken byte runs become U+FFFD."""
        text = b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def make_trie(vocabulary: Vocabulary) -> DoubleArray:
    """The trie of a vocabulary's ordinary pieces.

    A piece with a marker after another character could span two words, and is refused.
    """
    crossing = [p for p in vocabulary.pieces if MARK in p.lstrip(MARK)]
    if crossing:
        raise ValueError(f"pieces span words: {crossing[:5]}")
    return build_trie({p.encode(): i for i, p in enumerate(vocabulary.pieces) if p})


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` (array of piece ids) and ``exact`` to ``docs``.

    ``exact`` says whether the ids decode to the text again; it is false only for texts with
    broken surrogates. Null and empty texts have no ids. Columns of the same names are
    replaced; repeated rows get equal results.
    """
    shared = corpus.broadcast(docs, (vocabulary, make_trie(vocabulary)))
    kept = corpus.without(docs, "ids", "exact")
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("exact", T.BooleanType())])

    def add_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*shared.value)
        for whole in batches:
            # A few texts at a time, so that a batch of long texts stays small.
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                found = codec.encode(texts)
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                exact = pa.array([codec.decode(x) == t for x, t in zip(found, texts)])
                yield pa.RecordBatch.from_arrays([*batch.columns, ids, exact], [*batch.schema.names, "ids", "exact"])

    return kept.mapInArrow(add_ids, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of column ``ids``; null ids give an empty text."""
    shared = corpus.broadcast(encoded, vocabulary)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(shared.value, DoubleArray(*[np.zeros(1, np.int32)] * 3))
        for ids in batches:
            yield pd.Series([codec.decode(() if x is None else x) for x in ids], dtype=object)

    return corpus.without(encoded, "decoded").withColumn("decoded", text("ids"))
