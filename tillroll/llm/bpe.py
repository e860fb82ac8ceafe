"""Byte-pair encoding of whole texts by walking the trie of their words.

The BPE encoding of a string ends in exactly one token that may follow the
encoding of what stands before it: the pair of the two may not contain a merge
that would have joined them.  So the state of a prefix is its last token alone,
and a word's encoding is read back from the states of its prefixes.  The
distinct pieces of a part's words are put into a trie, whose nodes are visited
level by level, all nodes of a level at once, so the state of a prefix that
many words share is computed once.

The vocabulary is a JSON file of the ``tokenizers`` library with word ends
(``</w>``), lower case and no white space.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillroll.llm.workers import returning_memory

END = "</w>"
#: Composed Latin letters beyond ASCII; the dotted capital I is left out, as its lower case is two characters.
LATIN = "\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f"
#: Words that can be lower-cased and cut into pieces as a column.
PLAIN = rf"^[\x00-\x7f{LATIN}]*$"
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN}]+|[0-9]|[^a-z0-9{LATIN}]+"
#: Characters of text encoded at a time, unless a single text is longer.
PART_CHARS = 1_000_000
#: A task forgets words that did not come up again when it remembers more than so many.
REMEMBERED_WORDS = 200_000
#: A level of the trie with fewer words is not worth a visit; what is left are long words.
FEW_WORDS = 16
#: Slots for pairs of tokens whose answer is remembered, as a power of two.
PAIR_BITS = 18
#: Above all ranks of merges.
NEVER = 1 << 40
#: No text holds this byte, so it marks special tokens among pieces of words.
SPECIAL = b"\xff"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    """The values of the wanted keys; ``keys`` are sorted."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _sorted_table(table: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    keys, values = np.array(list(table), np.int64), np.array(list(table.values()), np.int64)
    order = np.argsort(keys)
    return keys[order], values[order]


class WordEncoder:
    """Encodes words of one vocabulary; remembers words and token pairs it has seen."""

    def __init__(self, vocabulary_json: str):
        model = json.loads(vocabulary_json)
        ids = model["model"]["vocab"]
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        names = {n: t for t, n in [*ids.items(), *special.items()]}
        self.size = max(names) + 1
        self.tokens = pa.array([names.get(n, "") for n in range(self.size)], pa.large_string())

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        self.merges = _sorted_table({ids[a] * self.size + ids[b]: n for n, (a, b) in enumerate(pairs)})
        # The merge that makes a token, -1 for single symbols, and the two tokens that it joins.
        self.made, self.left, self.right = (np.full(self.size, -1) for _ in range(3))
        for n, (a, b) in reversed([*enumerate(pairs)]):
            token = ids[a + b]
            self.made[token], self.left[token], self.right[token] = n, ids[a], ids[b]
        if any(max(self.made[ids[a]], self.made[ids[b]]) >= n for n, (a, b) in enumerate(pairs)):
            raise ValueError("the vocabulary merges tokens before it makes them")
        self.pairs = np.full(1 << PAIR_BITS, -1)

        # Only a token that is the encoding of its own text ever comes up.
        sound = ~self._joined_before(self.left, self.right, self.made)
        for token in np.argsort(self.made, kind="stable").tolist():
            if self.made[token] >= 0:
                sound[token] &= sound[self.left[token]] and sound[self.right[token]]
        # Tokens are paths from their last byte to their first; those that end a word start at node 1, others at 0.
        symbols, steps, ends = {s: b for b, s in enumerate(byte_symbols())}, {}, {}
        for token, number in ids.items():
            node = int(token.endswith(END))
            for symbol in reversed(token.removesuffix(END)):
                node = steps.setdefault(node * 256 + symbols[symbol], len(steps) + 2)
            if sound[number]:
                ends[node] = number
        self.steps = _sorted_table(steps)
        self.token_at = np.array([ends.get(n, -1) for n in range(len(steps) + 2)])

        # The library's own preparation of texts, without the vocabulary.
        self.special = {SPECIAL + t.encode(): n for t, n in special.items()}
        self.find_special = re.compile("(" + "|".join(map(re.escape, special)) + ")").split if special else lambda word: [word]
        bare = {"vocab": {}, "merges": []}
        self.library = Tokenizer.from_str(json.dumps(
            model | {"model": model["model"] | bare, "added_tokens": [], "truncation": None, "padding": None}))
        self.symbols = str.maketrans({s: chr(b) for s, b in symbols.items()})
        self.forget()

    def forget(self) -> None:
        self.chunks = pa.array([], pa.large_string())
        self.chunk_ids = pa.array([], pa.large_list(pa.uint32()))
        self.again = np.zeros(0, bool)

    def forget_rare(self) -> None:
        """Keep only words that came up again after they were learned, if those are not too many."""
        kept = np.flatnonzero(self.again)
        if len(kept) > REMEMBERED_WORDS // 2:
            self.forget()
        else:
            self.chunks, self.chunk_ids = self.chunks.take(pa.array(kept)), self.chunk_ids.take(pa.array(kept))
            self.again = np.zeros(len(kept), bool)

    def _joined_before(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether a merge ranked below ``limit`` joins the two while they grow side by side.

        They are taken apart again, the later merge first, so that the tokens at
        the border are those that stood there together.  Of equal merges the
        leftmost comes first.
        """
        joined, row = np.zeros(len(left), bool), np.arange(len(left))
        left_ends, right_ends = limit, limit - 1
        while len(row):
            rank = _find(*self.merges, left * self.size + right, NEVER)
            meets = (rank < left_ends) & (rank <= right_ends)
            joined[row[meets]] = True
            left_made, right_made = self.made[left], self.made[right]
            later = left_made > right_made
            left, left_ends = np.where(later, self.right[left], left), np.where(later, left_made, left_ends)
            right, right_ends = np.where(later, right, self.left[right]), np.where(later, right_ends, right_made)
            rest = ~meets & (np.maximum(left_made, right_made) >= 0)
            row, left, right, left_ends, right_ends = (x[rest] for x in (row, left, right, left_ends, right_ends))
        return joined

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        kept = self.pairs[self._slots(pairs)]
        fits, new = kept % 2 == 1, kept >> 1 != pairs
        if new.any():
            distinct, place = np.unique(pairs[new], return_inverse=True)
            found = ~self._joined_before(*np.divmod(distinct, self.size), np.full(len(distinct), NEVER))
            self.pairs[self._slots(distinct)] = distinct * 2 + found
            fits[new] = found[place]
        return fits

    def _last_tokens(self, nodes: np.ndarray, start: int, parent: np.ndarray, symbol: np.ndarray,
                     last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last token of each node's prefix, and the node before that token; ``last`` holds those of all shorter prefixes."""
        tokens, before = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        row, at, path = np.arange(len(nodes)), nodes, np.full(len(nodes), start)
        while len(row):
            path = _find(*self.steps, path * 256 + symbol[at], -1)
            if path.min() < 0:
                raise ValueError(f"the vocabulary has no symbol for byte {symbol[at][path.argmin()]}")
            at = parent[at]
            token = self.token_at[path]
            ends = token >= 0
            inner = np.flatnonzero(ends & (at > 0))
            ends[inner] = self.may_follow(last[at[inner]], token[inner])
            tokens[row[ends]], before[row[ends]] = token[ends], at[ends]
            row, at, path = row[~ends], at[~ends], path[~ends]
        return tokens, before

    @cached_property
    def _paths(self) -> tuple[dict[int, int], list[int]]:
        """The paths of the tokens for single look-ups."""
        return dict(zip(*(x.tolist() for x in self.steps))), self.token_at.tolist()

    def _alone(self, piece: bytes) -> list[int]:
        """The ids of a special token or of a single piece, whose prefixes are visited one after another."""
        if piece in self.special:
            return [self.special[piece]]
        steps, token_at = self._paths
        last, before, fits = [-1], [0], {}

        def visit(at: int, path: int) -> tuple[int, int]:
            while True:
                at -= 1
                path = steps[path * 256 + piece[at]]
                pair = last[at], token_at[path]
                if pair[1] >= 0:
                    if at and pair not in fits:
                        fits[pair] = bool(self.may_follow(*np.array(pair)[:, None])[0])
                    if not at or fits[pair]:
                        return pair[1], at

        for end in range(1, len(piece)):
            token, start = visit(end, 0)
            last.append(token)
            before.append(start)
        token, at = visit(len(piece), 1)
        ids = [token]
        while at:
            ids.append(last[at])
            at = before[at]
        return ids[::-1]

    def learn(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct pieces of words, each a list.

        In sorted order the pieces are the leaves of their trie, so those that
        share a prefix stand together and each level's nodes are found in one pass.
        """
        order = pc.array_sort_indices(pieces)
        pieces = pieces.take(order)
        starts = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        size, starts = np.diff(starts), starts[:-1]
        parent, last, before = (np.zeros(size.sum() + 1, np.int64) for _ in range(3))
        symbol, node = np.zeros(len(parent), np.uint8), np.zeros(len(pieces), np.int64)
        filled = np.flatnonzero(size)
        single = data[starts[filled]] == SPECIAL[0]
        alone, open_, nodes, depth = filled[single].tolist(), filled[~single], 1, 0
        while len(open_) >= FEW_WORDS:
            above, symbols = node[open_], data[starts[open_] + depth]
            new = np.ones(len(open_), bool)
            new[1:] = (above[1:] != above[:-1]) | (symbols[1:] != symbols[:-1])
            node[open_] = nodes - 1 + np.cumsum(new)
            level = np.arange(nodes, nodes + new.sum())
            parent[level], symbol[level] = above[new], symbols[new]
            last[level], before[level] = self._last_tokens(level, 0, parent, symbol, last)
            nodes, depth = nodes + len(level), depth + 1
            open_ = open_[size[open_] > depth]
        alone = {n: self._alone(pieces[n].as_py()) for n in [*alone, *open_.tolist()]}

        rest = np.setdiff1d(filled, np.array([*alone], np.int64), assume_unique=True)
        token, at = self._last_tokens(node[rest], 1, parent, symbol, last)
        found = []
        while len(rest):
            found.append((rest, token))
            inner = at > 0
            rest, at = rest[inner], at[inner]
            token, at = last[at], before[at]
        count = np.zeros(len(pieces), np.int64)
        for rows, _ in found:
            count[rows] += 1
        for n, ids in alone.items():
            count[n] = len(ids)
        ends = np.cumsum(count)
        ids = np.zeros(count.sum(), np.uint32)
        for back, (rows, tokens) in enumerate(found, 1):
            ids[ends[rows] - back] = tokens
        for n, own in alone.items():
            ids[ends[n] - len(own):ends[n]] = own
        place = np.zeros(len(pieces), np.int64)
        place[order.to_numpy()] = np.arange(len(pieces))
        return pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), ids).take(pa.array(place))

    def _cut(self, word: str) -> list[bytes]:
        """The pieces of any word, as the library prepares them."""
        pieces = []
        for n, part in enumerate(self.find_special(word)):
            if n % 2:
                pieces.append(SPECIAL + part.encode())
            elif part:
                cut = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                pieces += [piece.translate(self.symbols).encode("latin-1") for piece, _ in cut]
        return pieces

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, each a list."""
        plain = pc.match_substring_regex(words, PLAIN)
        for token in self.special:
            plain = pc.and_not(plain, pc.match_substring(words, token.removeprefix(SPECIAL).decode()))
        # Words hold no space, so it can part their pieces; one more stands behind the last piece.
        cut = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), PIECES, r"\0 "), " ")
        others = [self._cut(w) for w in words.filter(pc.invert(plain)).to_pylist()]
        pieces = pa.concat_arrays([cut.flatten().cast(pa.large_binary()), pa.array([p for o in others for p in o], pa.large_binary())])
        coded = pieces.dictionary_encode()
        ids = self.learn(coded.dictionary).take(coded.indices)
        ends = np.cumsum(np.concatenate([[0], np.diff(cut.offsets.to_numpy()), [len(o) for o in others]]).astype(np.int64))
        by_word = pa.LargeListArray.from_arrays(ids.offsets.to_numpy()[ends], ids.values)
        is_plain = plain.to_numpy(zero_copy_only=False)
        return by_word.take(pa.array(np.where(is_plain, np.cumsum(is_plain) - 1, is_plain.sum() + np.cumsum(~is_plain) - 1)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids: its tokens, parted by spaces."""
        tokens = pa.LargeListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Per text its ids as little-endian 32-bit integers and their decoded text."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        if len(self.chunk_ids) > REMEMBERED_WORDS:
            self.forget_rare()
        known = pc.index_in(coded.dictionary, value_set=self.chunks)
        new = known.is_null()
        self.again[known.drop_null().to_numpy()] = True
        place = known.fill_null(0).to_numpy().astype(np.int64)
        is_new = new.to_numpy(zero_copy_only=False)
        place[is_new] = len(self.chunks) + np.arange(is_new.sum())
        words = coded.dictionary.filter(new)
        self.chunks = pa.concat_arrays([self.chunks, words])
        self.chunk_ids = pa.concat_arrays([self.chunk_ids, self._word_ids(words)])
        self.again = np.concatenate([self.again, np.zeros(len(words), bool)])

        by_word = self.chunk_ids.take(pa.array(place[coded.indices.to_numpy()]))
        ends = by_word.offsets.to_numpy()[split.offsets.to_numpy()]
        ids = pa.LargeListArray.from_arrays(ends, by_word.values)
        data = ids.values.to_numpy().astype("<u4", copy=False)
        for start, end, text in zip(ends[:-1], ends[1:], self.decode(ids)):
            yield data[start:end].tobytes(), text.as_py()


def encode_texts(docs: DataFrame, vocabulary_json: str, id_col: str = "doc_id", text_col: str = "text",
                 with_content: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns (<id_col>, n_tokens, ids_sha256, decoded_sha256) and, with
    ``with_content``, the ids (array<int>) and the decoded text.  A NULL text is
    encoded as empty, with no tokens.  ``vocabulary_json`` is the content of the
    tokenizer's file.  Special tokens written out in a text become their ids.
    Rows are handled alone, so repeated rows repeat; other columns are not read.
    """
    rows = docs.select(id_col, text_col).toDF("id", "text")
    encoder = WordEncoder(vocabulary_json)

    def encode_batches(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            at = 0
            while at < len(batch):
                part, chars = [], 0
                while at + len(part) < len(batch) and chars < PART_CHARS:
                    part.append(texts[at + len(part)].as_py() or "")
                    chars += len(part[-1])
                coded = list(encoder.encode(part))
                columns = [ids.slice(at, len(part)), pa.array([len(c) // 4 for c, _ in coded], pa.int64()),
                           pa.array([hashlib.sha256(c).hexdigest() for c, _ in coded]),
                           pa.array([hashlib.sha256(t.encode()).hexdigest() for _, t in coded])]
                if with_content:
                    numbers = np.frombuffer(b"".join([c for c, _ in coded]), "<i4")
                    ends = np.cumsum([0, *(len(c) // 4 for c, _ in coded)], dtype=np.int32)
                    columns += [pa.ListArray.from_arrays(ends, numbers), pa.array([t for _, t in coded])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "i", "d", "ids", "decoded"][:len(columns)])
                at += len(part)

    kind = rows.schema["id"].dataType.simpleString()
    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids", "decoded"] * with_content
    content = ", ids array<int>, decoded string" if with_content else ""
    coded = rows.mapInArrow(returning_memory(encode_batches), f"id {kind}, n long, i string, d string{content}")
    return coded.toDF(*names)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
