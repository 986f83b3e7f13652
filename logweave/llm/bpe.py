"""Byte-level BPE by a token automaton compiled from the merge list.

The automaton reads tokens: its states say which tokens may follow the last one,
so that its paths are exactly the token sequences BPE produces.  It starts with
one state in which every byte may follow every byte.  Each merge (u, v) -> w, in
rank order, adds a gadget: the state after u is split off and loses its arc for
v, and wherever u could be followed by v there is now an arc for w, which leads
where v led.  Arcs are kept as what each state has lost: an arc for w exists
where the arc for its left part existed when w was made.

A text is cut into words by the split pattern.  Words are read byte by byte: a
byte-level state is the set of places in the automaton that the bytes so far may
have reached, each with the part of a token that is already spelt.  Every prefix
of a word has exactly one path, so each transition also names the one token that
ends there, and the word's tokens are read back from its last byte.  Transitions
are worked out when first needed and kept in a table.
Texts decode by joining the bytes on the arcs.

A NULL text is empty.  Texts of any length are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded words remembered by a task before it starts afresh.
MEMORY = 500_000

# Transitions a worker keeps in its table before it starts afresh.
TABLE_ARCS = 400_000

# Where a word starts any token may come.
START = -1


def byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabulary files."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """States and arcs for the merges of one vocabulary; token ids label the arcs."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        plain = byte_of_character()
        self.bytes_of = {i: bytes(plain[c] for c in token) for token, i in vocab.items() if all(c in plain for c in token)}
        self.bytes_of |= {i: token.encode() for token, i in special.items()}
        self.special = special
        self.left: dict[int, int] = {}
        self.made: dict[int, int] = {}
        self.state_after: dict[int, int] = {}
        self.users = {0: 0}
        self.lost: list[dict[int, int]] = [{}]
        self.merges = len(merges)
        for token, i in vocab.items():
            if len(token) == 1:
                self.state_after[i], self.made[i] = 0, -1
                self.users[0] += 1
        for rank, (u, v) in enumerate(merges):
            self._merge(vocab[u], vocab[v], vocab[u + v], rank)
        self.token_of = {self.bytes_of[i]: i for i in self.state_after}
        self.beginnings = {token[:n] for token in self.token_of for n in range(1, len(token))}
        self._clear_table()

    def _merge(self, u: int, v: int, w: int, rank: int) -> None:
        state, after_v = self.state_after[u], self.state_after[v]
        if w in self.state_after:
            raise ValueError(f"two merges make token {w}")
        if not self.has_arc(state, v):
            return  # an earlier merge always separates u from v
        self.left[w], self.made[w] = u, rank
        self.state_after[w] = after_v
        self.users[after_v] += 1
        if self.users[state] > 1:
            self.users[state] -= 1
            self.lost.append(dict(self.lost[state]))
            state = len(self.lost) - 1
            self.users[state] = 1
            self.state_after[u] = state
        self.lost[state][v] = rank

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may come next: no left part was lost before it was merged on."""
        lost, until = self.lost[state], self.merges
        while True:
            if token in lost and lost[token] <= until:
                return False
            if token not in self.left:
                return True
            until, token = self.made[token], self.left[token]

    def _clear_table(self) -> None:
        start = ((START, b""),)
        self.table: dict[int, tuple[int, int, int]] = {}
        self.places = [start]
        self.number_of = {start: 0}

    def _transition(self, state: int, byte: int) -> tuple[int, int, int]:
        """The byte-level state after ``byte``, the token that ends with it and that token's length."""
        after, ended, length = [], None, 0
        for place, begun in self.places[state]:
            spelt = begun + bytes((byte,))
            if spelt in self.beginnings:
                after.append((place, spelt))
            token = self.token_of.get(spelt) if ended is None else None
            if token is not None and (place == START or self.has_arc(place, token)):
                ended, length = token, len(spelt)
        after.append((self.state_after[ended], b""))
        places = tuple(after)
        number = self.number_of.setdefault(places, len(self.places))
        if number == len(self.places):
            self.places.append(places)
        found = self.table[state << 8 | byte] = number, ended, length
        return found

    def encode_word(self, word: bytes) -> bytes:
        """Token ids of one word as little-endian unsigned 32-bit integers."""
        if word in self.token_of:
            return struct.pack("<I", self.token_of[word])
        if len(self.table) > TABLE_ARCS:
            self._clear_table()
        table, state, ends = self.table, 0, []
        for byte in word:
            found = table.get(state << 8 | byte) or self._transition(state, byte)
            state = found[0]
            ends.append(found)
        tokens, at = [], len(word)
        while at:
            _, token, length = ends[at - 1]
            tokens.append(token)
            at -= length
        return struct.pack(f"<{len(tokens)}I", *reversed(tokens))


def read_vocabulary(spark: SparkSession, path: str) -> TokenAutomaton:
    """Compile the automaton of a tokenizer's JSON file, local or at a storage URI."""
    if "://" in path:
        model = json.loads(spark.read.text(path, wholetext=True).first()[0])
    else:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]]
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    return TokenAutomaton(model["model"]["vocab"], merges, special)


class Encoder:
    """Encodes texts with an automaton; remembers the words it has seen."""

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton
        self.words = regex.compile(SPLIT)
        names = sorted(automaton.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        parts = self.special.split(text) if self.special else [text]
        ids = []
        for i, part in enumerate(parts):
            if i % 2:
                ids.append(struct.pack("<I", self.automaton.special[part]))
            elif part:
                ids.append(self._encode_words(self.words.findall(part)))
        return b"".join(ids)

    def _encode_words(self, words: list[str]) -> bytes:
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > MEMORY:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self.automaton.encode_word(word.encode())
            return b"".join([known[w] for w in words])

    def decode(self, ids: bytes) -> str:
        """The text that ``ids`` spell."""
        labels = self.automaton.bytes_of
        return b"".join([labels[i] for i in memoryview(ids).cast("I")]).decode(errors="replace")


def tokenize(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (binary, 4 bytes each), ``n_tokens`` and a digest of
    the text decoded from them, in place of the text column.

    Columns of ``docs`` with one of these names are replaced.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, vocabulary))
    added = ["token_ids", "n_tokens", "decoded_sha256"]
    kept = [c for c in docs.columns if c != text and c not in added]
    source = docs.select(*(F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(kept)), F.col(f"`{text}`").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(automaton.value)
        for batch in batches:
            ids, counts, digests = [], [], []
            for value in batch.column(len(kept)):
                encoded = encoder.encode(value.as_py() or "")
                ids.append(encoded)
                counts.append(len(encoded) // 4)
                digests.append(hashlib.sha256(encoder.decode(encoded).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(ids, pa.binary()), pa.array(counts, pa.int64()), pa.array(digests)],
                names=[*kept, *added])

    fields = [StructField(name, field.dataType) for name, field in zip(kept, source.schema)]
    made = StructType().add("token_ids", "binary").add("n_tokens", "long").add("decoded_sha256", "string")
    return source.mapInArrow(encode, StructType(fields + made.fields))
