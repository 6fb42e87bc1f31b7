"""Byte-pair encoding and decoding with a published byte-level vocabulary.

A text is cut into pieces (a word with its leading blank, a number, a run of
symbols, blank space). The ids of a piece come from dynamic programming over
its prefixes: an automaton finds every token that ends at each byte, and the
one token that may follow the last token of the shorter prefix is stored. The
stored tokens, followed back from the end, are the exact ids that merging by
rank gives, without merging.

The ids of pieces up to 16 bytes stay in a table of fixed size, so a common
word costs one array lookup.
"""

from __future__ import annotations

import itertools
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK, LETTER, NUMBER, SYMBOL, BREAK = range(5)
BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CHUNK_CHARS = 1 << 19
SLOTS = 1 << 20
MOST_ENTRIES = 1 << 20
BATCH_ROWS = 512


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point: blank, letter, number or symbol."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SYMBOL) for c in range(0x110000)), np.uint8, 0x110000)
    table[[ord(c) for c in BLANKS]] = BLANK
    return table


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def token_bytes(spec: str) -> list[bytes]:
    """The bytes of each token id of a tokenizer file."""
    spec = json.loads(spec)
    letters, vocab = byte_letters(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    found = [b""] * (1 + max([*vocab.values(), *special.values()]))
    for token, i in vocab.items():
        if token not in special:
            found[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        found[i] = token.encode()
    return found


def decode_ids(ids: list[int], bytes_of: list[bytes]) -> str:
    """The text of ids; bytes that aren't valid UTF-8 become U+FFFD."""
    return b"".join(map(bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class BytePairTokenizer:
    """Encoder for the text of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, spec: str) -> None:
        self.bytes_of = token_bytes(spec)
        spec = json.loads(spec)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        # What two tokens merge into, by rank; and the two halves each token is made of.
        self.rank_of_pair: dict[tuple[int, int], int] = {}
        self.rank, self.halves = [-1] * len(self.bytes_of), [(-1, -1)] * len(self.bytes_of)
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocab[left], vocab[right])
            whole = vocab[left + right]
            self.rank_of_pair.setdefault(pair, rank)
            if self.rank[whole] < 0:
                self.rank[whole], self.halves[whole] = rank, pair
        self.follows: dict[int, dict[int, bool]] = defaultdict(dict)
        self.automaton = ahocorasick.Automaton()
        for i in vocab.values():
            left, right = self.halves[i]
            if self.bytes_of[i] and (left < 0 or self._stay_apart(left, right, self.rank[i])):
                self.automaton.add_word(self.bytes_of[i].decode("latin-1"), (len(self.bytes_of[i]), i))
        self.automaton.make_automaton()
        self._clear()

    def _clear(self) -> None:
        self.follows.clear()
        self.key1, self.key2 = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.uint64)
        self.key_bytes, self.key_entry = np.zeros(SLOTS, np.uint8), np.zeros(SLOTS, np.int32)
        # Entry 0 has no ids; the entries after it have one special token each.
        self.pool = np.array([*self.special.values()], np.uint32)
        self.entry_at = np.array([0, *range(len(self.special))], np.int64)
        self.entry_ids = np.array([0, *(1 for _ in self.special)], np.int64)

    def _stay_apart(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Whether merging by rank never joins across the border of two tokens.

        Undoes the merges inside both tokens, latest first. At each step the
        two tokens at the border must not merge before the merge undone last.
        Equal merges run from left to right, so one across the border comes
        before an equal one inside the right token.
        """
        while True:
            across = self.rank_of_pair.get((left, right))
            if across is not None and across < limit:
                return False
            if self.rank[left] > self.rank[right]:
                limit, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:
                limit, right = self.rank[right] + 0.5, self.halves[right][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        last, sizes = [-1] * (len(piece) + 1), [0] * (len(piece) + 1)
        # For each prefix, the verdicts on what may follow its last token.
        after: list[dict[int, bool] | None] = [None] * (len(piece) + 1)
        done = -1
        for end, (size, token) in self.automaton.iter(piece.decode("latin-1")):
            if end == done:
                continue
            start = end + 1 - size
            if start:
                fits = after[start].get(token)
                if fits is None:
                    fits = after[start][token] = self._stay_apart(last[start], token)
                if not fits:
                    continue
            done = end
            last[end + 1], sizes[end + 1], after[end + 1] = token, size, self.follows[token]
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= sizes[end]
        ids.reverse()
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text."""
        ids, counts = [np.empty(0, np.uint32)], np.zeros(len(texts), np.int64)
        chunk, owners, size = [], [], 0
        for n, text in enumerate(texts):
            for part in _parts(text):
                chunk.append(part)
                owners.append(n)
                size += len(part)
                if size >= CHUNK_CHARS:
                    self._encode_chunk(chunk, owners, ids, counts)
                    chunk, owners, size = [], [], 0
        if chunk:
            self._encode_chunk(chunk, owners, ids, counts)
        return np.concatenate(ids), counts

    def _encode_chunk(self, texts: list[str], owners: list[int], ids: list[np.ndarray], counts: np.ndarray) -> None:
        joined = "\n".join(texts) + "\n"
        code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        special = [(m.start(), m.end(), 1 + k) for k, name in enumerate(self.special) if name in joined
                   for m in re.finditer(re.escape(name), joined)]
        starts, kind = _piece_starts(joined, code, breaks, special)

        data = joined.encode()
        at = starts if len(data) == len(joined) else _byte_positions(code)[starts]
        length = np.diff(at, append=len(data))
        entry = self._entries(data, at, length, kind[starts] != BREAK)
        if special:
            entry[np.searchsorted(starts, [s[0] for s in special])] = [s[2] for s in special]

        n_ids = self.entry_ids[entry]
        ends = np.cumsum(n_ids)
        ids.append(self.pool[np.repeat(self.entry_at[entry] - ends + n_ids, n_ids) + np.arange(ends[-1])])
        np.add.at(counts, owners, np.diff(ends[np.searchsorted(starts, breaks)], prepend=0))

    def _entries(self, data: bytes, at: np.ndarray, length: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The table entry of each wanted piece; new pieces are encoded and added."""
        if len(self.entry_at) > MOST_ENTRIES:
            self._clear()
        words = np.ndarray(len(data) + 9, "<u8", data + bytes(17), strides=(1,))
        keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
        key1 = words[at] & keep[np.minimum(length, 8)]
        key2 = words[np.minimum(at + 8, len(data))] & keep[np.clip(length - 8, 0, 8)]
        mixed = (key1 ^ (key2 * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        slot = (mixed >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)
        known = (self.key1[slot] == key1) & (self.key2[slot] == key2) & (self.key_bytes[slot] == length)
        entry = np.where(known & wanted, self.key_entry[slot], 0)

        missing = np.flatnonzero(wanted & ~known)
        if len(missing):
            seen: dict[bytes, int] = {}
            new, first = [], len(self.entry_at)
            found = np.empty(len(missing), np.int32)
            for n, (a, size) in enumerate(zip(at[missing].tolist(), length[missing].tolist(), strict=True)):
                piece = data[a:a + size]
                k = seen.get(piece)
                if k is None:
                    k = seen[piece] = first + len(new)
                    new.append(self.encode_piece(piece))
                found[n] = k
            entry[missing] = found
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            self.entry_at = np.append(self.entry_at, len(self.pool) + np.cumsum(sizes) - sizes)
            self.entry_ids = np.append(self.entry_ids, sizes)
            self.pool = np.append(self.pool, np.fromiter((i for one in new for i in one), np.uint32, int(sizes.sum())))
            # A slot belongs to the first piece that takes it: common words come first.
            free = (length[missing] <= 16) & (self.key_bytes[slot[missing]] == 0)
            taken, one = np.unique(slot[missing[free]], return_index=True)
            source = missing[free][one]
            self.key1[taken], self.key2[taken] = key1[source], key2[source]
            self.key_bytes[taken], self.key_entry[taken] = length[source], entry[source]
        return entry


def _parts(text: str) -> Iterator[str]:
    """Cuts a very long text before blanks, where a piece always begins."""
    start = 0
    while len(text) - start > CHUNK_CHARS:
        cut = re.compile(r"(?<=[^\s])[ \n]").search(text, start + CHUNK_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _byte_positions(code: np.ndarray) -> np.ndarray:
    width = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
    return np.cumsum(width) - width


def _piece_starts(joined: str, code: np.ndarray, breaks: np.ndarray, special: list) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces start, and each character's class.

    Letters, numbers and symbols form runs, and a run takes one space (U+0020)
    before it along. Other blanks before a run stay apart from it: all but the
    last together, and the last alone. Blanks at the end of a text are one piece.
    """
    kind = _classes()[code]
    kind[breaks] = BREAK
    for a, b, _ in special:
        kind[a:b] = BREAK
    start = np.ones(len(kind), bool)
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    last_blank = np.flatnonzero(start[1:] & (kind[:-1] == BLANK) & (kind[1:] != BREAK))
    start[last_blank] = True
    start[last_blank[code[last_blank] == 0x20] + 1] = False
    start[breaks] = True
    start[breaks[:-1] + 1] = True
    for a, b, _ in special:
        start[[a, b]] = True
    # A contraction is a piece of its own where its apostrophe starts one.
    for a in np.flatnonzero(start[:-1] & (code[:-1] == 0x27) & (kind[:-1] == SYMBOL) & (kind[1:] == LETTER)).tolist():
        ending = next((c for c in CONTRACTIONS if joined.startswith(c, a)), None)
        if ending:
            start[a + 1] = False
            if kind[a + len(ending)] == LETTER:
                start[a + len(ending)] = True
    return np.flatnonzero(start), kind


@lru_cache(maxsize=2)
def load(spec: str) -> BytePairTokenizer:
    """The tokenizer of a file's text, kept by each Python worker."""
    return BytePairTokenizer(spec)


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(texts: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of a text column as an array column.

    With ``decoded``, a column of that name gets the text that the ids decode to,
    in the same pass over the data. A null text has no ids, like an empty one.
    Columns that already have the new names are replaced. Texts are encoded
    whole, at any length.
    """
    spec = texts.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))
    new = [T.StructField(ids, T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.StringType())] if decoded else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, bytes_of = load(spec.value), token_bytes(spec.value)
        for batch in (b.slice(n, BATCH_ROWS) for b in batches for n in range(0, b.num_rows, BATCH_ROWS)):
            found, counts = tokenizer.encode([t or "" for t in batch.column(text).to_pylist()])
            ends = np.concatenate([[0], np.cumsum(counts)])
            columns = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.view(np.int32)))]
            if decoded:
                columns.append(pa.array((decode_ids(found[a:b].tolist(), bytes_of) for a, b in itertools.pairwise(ends.tolist())), pa.string()))
            kept = [n for n in batch.schema.names if n not in (ids, decoded)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *columns], [*kept, *(f.name for f in new)])

    return texts.mapInArrow(run, T.StructType([*(f for f in texts.schema.fields if f.name not in (ids, decoded)), *new]))


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of an array column of token ids. Null ids give an empty text."""
    spec = tokens.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        bytes_of = token_bytes(spec.value)
        return pa.array((decode_ids(one.as_py() or [], bytes_of) for one in column), pa.string())

    return tokens.withColumn(text, run(F.col(ids)))
