"""Byte-pair encoding and decoding with an automaton compiled from the merge list.

A word's encoding is the only path of tokens through the automaton that
spells it.  The automaton starts with one arc for each byte symbol, all of
them always allowed.  Each merge (u, v) -> w then adds a gadget, in order:

* w may follow whatever u may follow, and is followed by whatever v is
  followed by at that time;
* v may no longer follow u.

The gadgets are kept as tables (halves and birth of a token, cuts between
tokens) from which each arc is resolved once and remembered.  Words are split
off at white space, so each distinct word is encoded once per task.

The tokenizer file describes the rest: Unicode composition, lower case, the
split into letters, single digits and other signs, byte symbols, and a mark
for the end of a word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from redeemkit.llm.texts import id_and_text, read_texts, runs

#: White space by the Unicode property; ``str.split`` also splits at four control characters.
UNICODE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Up to here, composition is complete and lower case is the same in all versions of Unicode.
BEYOND_LATIN = re.compile("[^\x00-\u024f]")
#: Distinct words remembered by a task before it starts afresh.
REMEMBERED_WORDS = 600_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def split_words(text: str) -> list[str]:
    """Runs between Unicode white space."""
    if CONTROL_SEPARATORS.search(text):
        return [word for word in UNICODE_SPACE.split(text) if word]
    return text.split()


def remember_words(known: dict[str, bytes], texts: list[str], learn: Callable[[list[str]], None]) -> None:
    """Have all words of ``texts`` in ``known``, and not many more than REMEMBERED_WORDS."""
    words: set[str] = set()
    for text in texts:
        words.update(split_words(text))
    new = [word for word in words if word not in known]
    if len(known) + len(new) > REMEMBERED_WORDS:
        known.clear()
        new = list(words)
    if new:
        learn(new)


class MergeAutomaton:
    """Tokens as arcs; whether one may follow another comes from the merge gadgets.

    Words are bytes and end with ``END``, a byte that no word holds.  A table
    of transitions spells out all tokens from all places in a run of words at
    once; another one remembers which arcs are open.
    """

    END = 10

    def __init__(self, vocab: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.halves: dict[int, tuple[int, int]] = {}
        self.birth: dict[int, int] = {}
        self.cuts: dict[tuple[int, int], int] = {}
        for time, (left, right) in enumerate(merges):
            self.add_gadget(time, vocab[left], vocab[right], vocab[left + right])
        self.merges = len(merges)
        self.sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        reached: dict[int, bool] = {}
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for label, token in sorted(vocab.items(), key=lambda item: self.birth.get(item[1], -1)):
            halves = self.halves.get(token)
            reached[token] = halves is None or (reached[halves[0]] and reached[halves[1]]
                                                and self.open_at(*halves, self.birth[token]))
            if not reached[token]:  # merging its own text ends in other tokens
                continue
            self.sizes[token] = len(label)
            node = 0
            for byte in label:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = token
        inner = sorted(range(len(children)), key=lambda node: not children[node])
        number = {node: i for i, node in enumerate(inner)}
        self.inner = sum(map(bool, children))
        self.step = np.zeros((self.inner, 256), np.int32)
        self.token = np.full(len(children), -1, np.int32)
        for node, below in enumerate(children):
            self.token[number[node]] = ends.get(node, -1)
            for byte, child in below.items():
                self.step[number[node], byte] = number[child]
        self.arc = np.full(1 << 20, -1, np.int64)
        self.arc_open = np.zeros(1 << 20, bool)

    def add_gadget(self, time: int, left: int, right: int, merged: int) -> None:
        self.cuts.setdefault((left, right), time)
        if merged not in self.halves:
            self.halves[merged], self.birth[merged] = (left, right), time

    def open_at(self, before: int, after: int, time: int) -> bool:
        """Whether ``after`` could follow ``before`` when the first ``time`` gadgets were in."""
        while True:
            if self.cuts.get((before, after), time) < time:
                return False
            born, born_after = self.birth.get(before, -1), self.birth.get(after, -1)
            if born < 0 and born_after < 0:
                return True
            if born_after >= born:  # the arc was copied from the left half's, its own cut included
                after, time = self.halves[after][0], born_after + 1
            else:  # the state was copied from the right half's, before the cut
                before, time = self.halves[before][1], born

    def may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Which of the arcs ``after`` are open from the states ``before``."""
        arcs = before.astype(np.int64) << 32 | after
        slots = (arcs ^ arcs >> 23) * 0x9E3779B1 >> 7 & len(self.arc) - 1
        missing = self.arc[slots] != arcs
        if not missing.any():
            return self.arc_open[slots]
        new, place = np.unique(arcs[missing], return_inverse=True)
        found = np.array([self.open_at(a >> 32, a & 0xFFFFFFFF, self.merges) for a in new.tolist()])
        result = self.arc_open[slots]
        result[missing] = found[place]
        self.arc[slots[missing]], self.arc_open[slots[missing]] = arcs[missing], result[missing]
        # Arcs that share a slot: only the one that was written last holds there.
        held = self.arc[slots[missing]]
        self.arc_open[slots[missing]] = found[np.minimum(np.searchsorted(new, held), len(new) - 1)]
        return result

    def tokens_in(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every token that can be read from any place in ``text``."""
        start = np.arange(len(text), dtype=np.int32)
        at, node, found = start, np.zeros(len(text), np.int32), []
        while len(start):
            node = self.step[node, text[at]]
            alive = node > 0
            start, at, node = start[alive], at[alive] + np.int32(1), node[alive]
            token = self.token[node]
            ends = token >= 0
            found.append((start[ends], at[ends], token[ends]))
            inner = node < self.inner
            start, at, node = start[inner], at[inner], node[inner]
        return tuple(np.concatenate(part) for part in zip(*found))

    def encode(self, words: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and for each id the byte where it ends.

        Each prefix of a word has one encoding, and so one token that ends it.
        Prefixes are settled by length, in all words at the same time.
        """
        text = np.frombuffer(words, np.uint8)
        ends = np.flatnonzero(text == self.END) + 1
        begins = np.concatenate(([0], ends[:-1]))
        in_word = np.arange(len(text), dtype=np.int32) - np.repeat(begins, ends - begins).astype(np.int32)
        start, end, token = self.tokens_in(text)
        depth = in_word[start]
        if len(text) and in_word.max() < 65536:
            depth = depth.astype(np.uint16)
        order = np.argsort(depth, kind="stable")
        start, end, token, depth = start[order], end[order], token[order], depth[order]
        edges = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        before = np.full(len(text) + 1, -1, np.int32)  # the token that ends here, inside a word
        closing = np.full(len(text) + 1, -1, np.int32)  # the token that ends a word here
        for low, high in zip(edges, edges[1:]):
            s, e, t = start[low:high], end[low:high], token[low:high]
            if low:
                state = before[s]
                known = state >= 0
                s, e, t, state = s[known], e[known], t[known], state[known]
                follows = self.may_follow(state, t)
                e, t = e[follows], t[follows]
            closes = text[e - 1] == self.END
            closing[e[closes]] = t[closes]
            before[e[~closes]] = t[~closes]
        path = np.full(len(text) + 1, -1, np.int32)
        path[ends] = closing[ends]
        at = ends - self.sizes[closing[ends]]
        while len(inside := at > begins) and inside.any():
            at, begins = at[inside], begins[inside]
            path[at] = before[at]
            at = at - self.sizes[before[at]]
        places = np.flatnonzero(path >= 0)
        return path[places], places


class WordEncoder:
    """Texts to token ids and back, as the tokenizer file defines them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        end = model["end_of_word_suffix"]
        plain = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}

        def to_bytes(label: str) -> bytes:
            closed = label.removesuffix(end).translate(plain).encode("latin-1")
            return closed + bytes([MergeAutomaton.END]) * label.endswith(end)

        end_symbol = byte_symbols()[MergeAutomaton.END]  # white space, so in no word
        self.automaton = MergeAutomaton(
            {to_bytes(t): i for t, i in model["vocab"].items() if end_symbol not in t},
            [(to_bytes(a), to_bytes(b)) for a, b in model["merges"] if end_symbol not in a + b])
        labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.labels = [labels[i] for i in range(len(labels))]
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.library = tokenizers.Tokenizer.from_file(path)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.words: dict[str, bytes] = {}

    def split(self, word: str) -> list[str]:
        """Normalise a word and cut it into pieces that are merged on their own."""
        if BEYOND_LATIN.search(word):  # there, libraries know different versions of Unicode
            word = self.library.normalizer.normalize_str(word)
            return [piece for piece, _ in self.splitter.pre_tokenize_str(word)]
        return self.pieces.findall(word.lower())

    def learn(self, words: list[str]) -> None:
        """Encode words and remember them."""
        special = [word for word in words if "<|" in word and self.specials.search(word)]
        parts = {word: self.specials.split(word) for word in special}
        plain = list(({*words} - {*special}) | {p for found in parts.values() for p in found})
        for first in range(0, len(plain), 40_000):
            some = plain[first:first + 40_000]
            closed = ["".join([piece + "\n" for piece in self.split(word)]).encode() for word in some]
            ids, places = self.automaton.encode(b"".join(closed))
            ends = np.cumsum(np.fromiter(map(len, closed), np.int64, len(closed)))
            cuts = (4 * np.searchsorted(places, ends, side="right")).tolist()
            data = ids.astype("<u4").tobytes()
            self.words.update(zip(some, map(data.__getitem__, map(slice, [0, *cuts], cuts))))
        for word in special:
            self.words[word] = b"".join([pack("<I", self.special[part]) if part in self.special
                                         else self.words[part] for part in parts[word]])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        remember_words(self.words, texts, self.learn)
        for text in texts:
            yield b"".join(map(self.words.__getitem__, split_words(text)))

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs taken, joined by a space: the file names no decoder."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and decoded text; a missing text is empty."""
    path = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for run in runs(batch):
                ids = list(encoder.encode(run.column("text").to_pylist()))
                yield pa.record_batch([run.column("doc_id"), pa.array(ids, pa.binary()),
                                       pa.array(map(encoder.decode, ids), pa.string())],
                                      ["doc_id", "ids", "decoded"])
    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids binary, decoded string")


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    return encode_documents(read_texts(spark, data_dir)).selectExpr(
        "doc_id", "octet_length(ids) div 4 AS n_tokens", "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256")
