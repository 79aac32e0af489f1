"""Exact byte-pair encoding of whole texts through a word automaton.

Frequent words and their token ids are compiled into a minimal acyclic
transducer: words that end alike share their last states, and adding up how
many words lie before each followed arc numbers every word, which finds its ids
in a flat array.  The automaton is a few plain arrays in one file that tasks
map into memory.  Words outside it are merged by the tokenizer's own merge
table, so ids always equal those of the tokenizer.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import mmap
import re
import unicodedata
from collections.abc import Iterable, Sequence

import numpy as np
from tokenizers import Tokenizer

NO_RANK = np.iinfo(np.int32).max
WORD_END = "</w>"
#: Text of ASCII and the Latin blocks next to it, and its words: endings, letters, single digits, other signs.
LATIN = re.compile("[\x00-\u024f]*")
LATIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|[_\x1c-\x1f])+")
#: Bytes of text hashed at a time, and the longest string hashed so.
BLOCK, LONG = 1 << 16, 64
#: White space beyond ASCII, and the bytes that such characters start with.
WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
WIDE_SPACE_LEADS = (b"\xc2", b"\xe1", b"\xe2", b"\xe3")
_ARRAYS = ("arc_keys", "arc_targets", "arc_skips", "final", "starts", "ids")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[i] .. starts[i]+lengths[i]-1 of every span, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


class MergeTable:
    """Byte-pair merges of many words at once."""

    def __init__(self, vocab: dict[str, int], merges: Sequence[Sequence[str]]):
        symbols = byte_symbols()
        self.first = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + WORD_END] for s in symbols], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank_of_key = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of_key[at], NO_RANK)

    def merge(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the non-empty words in one array, and how many each word has.

        Every round merges, in each word, all places of its lowest-ranked pair.
        A token is made by one merge only, so a merge never creates a pair of
        lower rank and this equals merging one place at a time.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        ids = self.first[raw]
        ends = np.cumsum(lengths) - 1
        ids[ends] = self.last[raw[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(ids), NO_RANK, np.int32)  # of the pair that starts here
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self._ranks(ids[inner], ids[inner + 1])
        counts, parts, owners = np.zeros(len(words), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(ids):
            heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[heads, len(ids)])
            lowest = np.minimum.reduceat(ranks, heads)
            over = lowest == NO_RANK
            if over.any():
                keep = np.repeat(~over, sizes)
                parts.append(ids[~keep])
                owners.append(word[~keep])
                counts[word[heads[over]]] = sizes[over]
                ids, word, ranks, sizes, lowest = ids[keep], word[keep], ranks[keep], sizes[~over], lowest[~over]
                if not len(ids):
                    break
            hit = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            run = np.flatnonzero(np.r_[True, np.diff(hit) != 1])  # "aaa" merges its first two only
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
            ids[hit] = self.merged[ranks[hit]]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))  # where the merged tokens are once their right halves are gone
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            ranks[at] = NO_RANK
            near = np.zeros(len(ids) + 1, bool)
            near[at], near[at - 1] = True, True
            changed = np.flatnonzero(near[: len(ids) - 1])
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self._ranks(ids[changed], ids[changed + 1])
        return np.concatenate(parts)[np.argsort(np.concatenate(owners), kind="stable")], counts


def compile_words(words: Iterable[bytes], ids: dict[bytes, Sequence[int]]) -> bytes:
    """The minimal automaton of the words, with their ids, as the bytes of one file.

    Words are added in byte order; once the next word leaves a branch, its
    states are final and are replaced by equal ones already registered.
    """
    words = sorted(set(words))
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []  # final, ((byte, target), ...)
    open_path: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(open_path) - 1 > depth:
            final, arcs = open_path.pop()
            key = (final, tuple(arcs))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            byte = open_path[-1][1][-1][0]
            open_path[-1][1][-1] = (byte, register[key])

    previous = b""
    for w in words:
        shared = next((i for i, (a, b) in enumerate(zip(previous, w)) if a != b), min(len(previous), len(w)))
        close(shared)
        for byte in w[shared:]:
            open_path[-1][1].append((byte, -1))
            open_path.append([False, []])
        open_path[-1][0] = True
        previous = w
    close(0)
    states.append((open_path[0][0], tuple(open_path[0][1])))  # the start, always the last state

    reach: list[int] = []  # words that end at or below each state; targets come first
    keys, targets, skips = [], [], []
    for s, (final, arcs) in enumerate(states):
        n = int(final)
        for byte, target in arcs:
            keys.append(s << 8 | byte)
            targets.append(target)
            skips.append(n)
            n += reach[target]
        reach.append(n)
    sizes = [len(ids[w]) for w in words]
    arrays = {
        "arc_keys": np.array(keys, np.int64),
        "arc_targets": np.array(targets, np.int64),
        "arc_skips": np.array(skips, np.int64),
        "final": np.array([f for f, _ in states], np.uint8),
        "starts": np.r_[0, np.cumsum(sizes)].astype(np.int64),
        "ids": np.array([i for w in words for i in ids[w]], np.int64),
    }
    head = json.dumps({n: [a.dtype.str, len(a)] for n, a in arrays.items()}).encode()
    body = b"".join(arrays[n].tobytes() + b"\0" * (-arrays[n].nbytes % 8) for n in _ARRAYS)
    return len(head).to_bytes(8, "little") + head + b" " * (-len(head) % 8) + body


class WordAutomaton:
    """Looks words up in a compiled file, mapped into memory or given as bytes."""

    def __init__(self, source: str | bytes):
        if isinstance(source, str):
            with open(source, "rb") as f:
                source = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        n = int.from_bytes(source[:8], "little")
        head, at = json.loads(source[8 : 8 + n]), 8 + n + -n % 8
        for name in _ARRAYS:
            kind, size = head[name]
            array = np.frombuffer(source, kind, size, at)
            setattr(self, name, array)
            at += array.nbytes + -array.nbytes % 8

    def numbers(self, words: Sequence[bytes]) -> np.ndarray:
        """Each word's number among the compiled words in byte order, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        number = np.full(len(words), -1, np.int64)
        if not len(self.arc_keys) or not len(words):
            return number
        raw = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        state, count = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        alive = np.arange(len(words))
        for step in range(int(sizes[0]) + 1):
            ended = sizes[alive] == step
            at = alive[ended]
            at = at[self.final[state[at]] == 1]
            number[order[at]] = count[at]
            alive = alive[~ended]
            if not len(alive):
                break
            keys = state[alive] << 8 | raw[starts[alive] + step]
            arc = np.minimum(np.searchsorted(self.arc_keys, keys), len(self.arc_keys) - 1)
            found = self.arc_keys[arc] == keys
            alive, arc = alive[found], arc[found]
            state[alive] = self.arc_targets[arc]
            count[alive] += self.arc_skips[arc]
        return number


class _Memo(dict):
    """Numbers strings in order of first sight."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class Growing:
    """An array that rows are added to; `data` has room beyond its first n rows."""

    def __init__(self, kind: type, *shape: int):
        self.data, self.n = np.empty((1 << 16, *shape), kind), 0

    def add(self, rows: np.ndarray) -> None:
        if self.n + len(rows) > len(self.data):
            data = np.empty((2 * (self.n + len(rows)), *self.data.shape[1:]), self.data.dtype)
            data[: self.n] = self.data[: self.n]
            self.data = data
        self.data[self.n : self.n + len(rows)] = rows
        self.n += len(rows)

    def cut(self, n: int) -> None:
        self.n = n


class StringTable:
    """Numbers strings by two 64-bit hashes in an open-addressing table of plain arrays."""

    def __init__(self, most: int):
        self.bits = (2 * most).bit_length()
        self.keys = np.zeros((1 << self.bits, 2), np.uint64)
        self.numbers = np.full(1 << self.bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys[:, 0] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slots, found = self._slots(keys), np.full(len(keys), -1, np.int32)
        left = np.arange(len(keys))
        while len(left):
            number = self.numbers[slots]
            same = (self.keys[slots] == keys[left]).all(1)
            found[left[same]] = number[same]
            on = ~same & (number >= 0)
            left, slots = left[on], (slots[on] + 1) % len(self.numbers)
        return found

    def add(self, keys: np.ndarray, first: int) -> None:
        """Numbers keys that aren't there yet from `first` on."""
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self.numbers[slots] < 0
            self.numbers[slots[free]] = first + left[free]  # of keys that want one slot, the last gets it
            won = self.numbers[slots] == first + left
            self.keys[slots[won]] = keys[left[won]]
            left, slots = left[~won], (slots[~won] + 1) % len(self.numbers)


class TextEncoder:
    """Encodes texts exactly as the tokenizer in a JSON file does without added special tokens.

    The tokenizer must lower-case, drop white space and mark word ends; then
    ids of a text are those of its white-space separated strings, which are
    remembered up to `memory` of them.
    """

    def __init__(self, tokenizer_json: str, automaton: str | bytes | None = None, memory: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.spec = tokenizer_json
        model = json.loads(tokenizer_json)["model"]
        if model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("the tokenizer doesn't mark word ends")
        self.merges = MergeTable(model["vocab"], model["merges"])
        self.byte_of = {ord(s): b for b, s in enumerate(byte_symbols())}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.automaton = WordAutomaton(automaton) if automaton is not None else None
        self.memory = memory
        bases = [0x5851F42D4C957F2D, 0x14057B7EF767814D]
        steps = np.array([*bases, *(pow(b, -1, 1 << 64) for b in bases)], np.uint64)
        self.powers = np.cumprod(np.repeat(steps[:, None], BLOCK + LONG, 1), 1, np.uint64)
        self.keys, self.starts, self.sizes, self.flat = (Growing(*k) for k in ((np.uint64, 2), (np.int64,), (np.int64,), (np.uint32,)))
        self._index(memory + memory // 4)

    def _keep(self, n: int) -> None:
        """Forgets all but the n strings met first, which hold the common ones."""
        self.keys.cut(n)
        self.starts.cut(n)
        self.sizes.cut(n)
        self.flat.cut(int(self.starts.data[n - 1] + self.sizes.data[n - 1]) if n else 0)
        self._index(self.memory + self.memory // 4)

    def _index(self, most: int) -> None:
        self.table = StringTable(most)
        self.table.add(self.keys.data[: self.keys.n], 0)

    def split_words(self, strings: Sequence[str]) -> tuple[list[bytes], np.ndarray]:
        """The words of strings without white space, and the string each is from."""
        if LATIN.fullmatch(joined := " ".join(strings)):
            # In these scripts Python's own normal form, lower case and classes are the tokenizer's.
            per_string = [LATIN_WORD.findall(s) for s in unicodedata.normalize("NFC", joined).lower().split(" ")]
            owner = np.repeat(np.arange(len(strings)), np.fromiter(map(len, per_string), np.int64, len(strings)))
            return "\n".join(itertools.chain.from_iterable(per_string)).encode().split(b"\n") if len(owner) else [], owner
        latin = np.fromiter((LATIN.fullmatch(s) is not None for s in strings), bool, len(strings))
        if latin.any():
            parts = [(self.split_words([strings[i] for i in at]), at) for at in (np.flatnonzero(latin), np.flatnonzero(~latin))]
            return parts[0][0][0] + parts[1][0][0], np.concatenate([at[owner] for (_, owner), at in parts])
        normal = self.tokenizer.normalizer.normalize_str(joined)
        starts = np.cumsum([0, *(len(s) + 1 for s in normal.split(" "))])[:-1]
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        owner = np.searchsorted(starts, np.fromiter((at for _, (at, _) in pieces), np.int64, len(pieces)), "right") - 1
        symbols = "\n".join(p for p, _ in pieces).translate(self.byte_of)
        return symbols.encode("latin-1").split(b"\n") if pieces else [], owner

    def word_ids(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in one array, and how many each word has."""
        unlike = _Memo()
        number = np.fromiter(map(unlike.__getitem__, words), np.int64, len(words))
        words = list(unlike)
        if not self.automaton:
            ids, sizes = self.merges.merge(words)
            starts = np.cumsum(sizes) - sizes
        else:
            found = self.automaton.numbers(words)
            new = np.flatnonzero(found < 0)
            merged, counts = self.merges.merge([words[i] for i in new])
            ids = np.concatenate([self.automaton.ids, merged])
            starts, sizes = self.automaton.starts[found], np.diff(self.automaton.starts, append=0)[found]
            starts[new], sizes[new] = len(self.automaton.ids) + np.cumsum(counts) - counts, counts
        return ids[spans(starts[number], sizes[number])], sizes[number]

    def string_ids(self, strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of strings without white space, and how many each has."""
        marked = {i: self.tokenizer.encode(s, add_special_tokens=False).ids for i, s in enumerate(strings) if "<|" in s and any(t in s for t in self.special)}
        plain = [i for i in range(len(strings)) if i not in marked]
        words, owner = self.split_words([strings[i] for i in plain] if marked else strings) if plain else ([], np.empty(0, np.int64))
        ids, per_word = self.word_ids(words) if words else (np.empty(0, np.int64), np.empty(0, np.int64))
        owner = np.r_[np.array(plain, np.int64)[owner], np.array(list(marked), np.int64)]
        per_word = np.r_[per_word, np.array([len(own) for own in marked.values()], np.int64)]
        ids = np.concatenate([ids, *(np.array(own, np.int64) for own in marked.values())])
        if (np.diff(owner) < 0).any():
            order = np.argsort(owner, kind="stable")
            ids = ids[spans((np.cumsum(per_word) - per_word)[order], per_word[order])]
        return ids, np.bincount(owner, per_word, len(strings)).astype(np.int64)

    @staticmethod
    def spaced(text: str) -> bytes:
        """The text with ASCII white space only, in lower case where that changes no id."""
        text = text if "<|" in text or "Σ" in text else text.lower()
        raw = text.encode()
        return WIDE_SPACE.sub(" ", text).encode() if any(lead in raw for lead in WIDE_SPACE_LEADS) else raw

    def _hashes(self, joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Two hashes of each stretch.

        Those of short ones are polynomials, made for a block of text at a time:
        a difference of running sums, divided by the power it starts at.  Each
        byte counts as one more than its value, so that NUL counts too.
        """
        raw, keys = np.frombuffer(joined, np.uint8), np.empty((len(starts), 2), np.uint64)
        for i in np.flatnonzero(ends - starts > LONG).tolist():
            keys[i] = np.frombuffer(hashlib.blake2b(joined[starts[i] : ends[i]], digest_size=16).digest(), np.uint64)
        short = np.flatnonzero(ends - starts <= LONG)
        blocks = np.flatnonzero(np.diff(starts[short] // BLOCK, prepend=-1))
        for i, j in zip(blocks.tolist(), [*blocks[1:].tolist(), len(short)]):
            own = short[i:j]
            base = int(starts[own[0]])
            begin, end = starts[own] - base, ends[own] - base
            block = raw[base : base + int(end[-1])].astype(np.uint64) + np.uint64(1)
            for k in range(2):
                sums = np.zeros(len(block) + 1, np.uint64)
                np.cumsum(block * self.powers[k, : len(block)], out=sums[1:])
                keys[own, k] = (sums[end] - sums[begin]) * self.powers[k + 2, begin]
        return keys

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; none for a null or empty text."""
        parts = [self.spaced(t or "") for t in texts]
        if not parts:
            return []
        if self.keys.n > self.memory or self.flat.n > 16 * self.memory:
            self._keep(self.memory // 2 if self.flat.n <= 16 * self.memory else 0)
        joined = b" ".join(parts) + b" "
        raw = np.frombuffer(joined, np.uint8)
        text = (raw != 32) & ((raw < 9) | (raw > 13))
        edges = np.flatnonzero(np.diff(text, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        keys = self._hashes(joined, starts, ends)
        number = self.table.find(keys).astype(np.int64)
        new = np.flatnonzero(number < 0)
        if len(new):
            _, first, same = np.unique(keys[new, 0], return_index=True, return_inverse=True)
            order = np.argsort(first)  # as met
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            first = new[first[order]]
            ids, sizes = self.string_ids([joined[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            at = self.keys.n
            number[new] = at + place[same]
            self.starts.add(self.flat.n + np.cumsum(sizes) - sizes)
            self.sizes.add(sizes)
            self.flat.add(ids)
            self.keys.add(keys[first])
            if 2 * self.keys.n > len(self.table.numbers):  # one text alone can bring more than is remembered
                self._index(self.keys.n)
            else:
                self.table.add(keys[first], at)
        sizes = self.sizes.data[number]
        ids = self.flat.data[spans(self.starts.data[number], sizes)]
        text_ends = np.cumsum([len(p) + 1 for p in parts])
        tokens = np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, text_ends)]
        return np.split(ids, tokens[:-1])


class TextDecoder:
    """Text of token ids as the tokenizer's own decode gives it, special tokens included."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if spec.get("decoder") is not None:
            raise ValueError("only tokenizers without a decoder step are supported")
        tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.tokens[i] = token

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))
