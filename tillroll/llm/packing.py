"""Training sequences of power-of-two length that never cross a document.

A document's tokens are cut at the binary digits of their number: pieces of the
longest length first, then one piece for each digit that is left, longest first.
Every piece is a sequence of its own, so nothing is padded and no sequence mixes
documents.  Sequences of equal length are stored together, ready to be batched.

The vocabulary is a JSON file of the ``tokenizers`` library whose tokens never
reach across white space.  So each distinct word of a part of the texts is
encoded once.
"""

from __future__ import annotations

import json
import sys
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.bpe import PIECES, PLAIN, byte_symbols

#: Bytes of text encoded at a time, unless a single text is longer.
PART_BYTES = 4 << 20
#: Strings handed to the library at a time; its results take far more room than the ids.
CALL_STRINGS = 5_000


def tokenizer_of(vocabulary_json: str) -> Tokenizer:
    model = json.loads(vocabulary_json)
    model.update(truncation=None, padding=None)
    return Tokenizer.from_str(json.dumps(model))


def _pick(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen ones of the lists that stand in ``values`` one after another, and the size of each."""
    starts, picked = np.cumsum(sizes) - sizes, sizes[chosen]
    ends = np.cumsum(picked)
    at = np.repeat(starts[chosen] - ends + picked, picked)
    at += np.arange(len(at))
    return values[at], picked


def _sums(sizes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``sizes`` between each two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(sizes)])[offsets])


class WordIds:
    """Token ids of texts; of the texts handed over together, each distinct piece of a word is encoded once."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.symbols = str.maketrans({chr(b): s for b, s in enumerate(byte_symbols())})

    def _piece_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces are lower-cased and cut already, so the tokenizer's model takes them without its slow preparation."""
        ids, sizes, tokenize = array("I"), [], self.model.tokenize
        for piece in pieces:
            if not (piece.isascii() and piece.isprintable()):
                piece = piece.encode("utf-8").decode("latin-1").translate(self.symbols)
            coded = [token.id for token in tokenize(piece)] if piece else []
            ids.extend(coded)
            sizes.append(len(coded))
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    def _plain_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Words hold no space, so it can part their pieces; one more stands behind the last piece.
        split = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(words), PIECES, r"\0 "), " ")
        coded = split.flatten().dictionary_encode()
        ids, sizes = _pick(*self._piece_ids(coded.dictionary.to_pylist()), coded.indices.to_numpy())
        return ids, _sums(sizes, split.offsets.to_numpy())

    def _other_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, sizes = [np.zeros(0, np.uint32)], []
        for at in range(0, len(words), CALL_STRINGS):
            for coded in self.tokenizer.encode_batch_fast(words[at:at + CALL_STRINGS], add_special_tokens=False):
                parts.append(np.array(coded.ids, np.uint32))
                sizes.append(len(parts[-1]))
        return np.concatenate(parts), np.array(sizes, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        # A special token is written with "<|".
        plain = pc.and_not(pc.match_substring_regex(words, PLAIN), pc.match_substring(words, "<|"))
        plain_ids, plain_sizes = self._plain_ids(words.filter(plain))
        other_ids, other_sizes = self._other_ids(words.filter(pc.invert(plain)).to_pylist())
        is_plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(is_plain, np.cumsum(is_plain) - 1, len(plain_sizes) + np.cumsum(~is_plain) - 1)
        ids, sizes = _pick(np.concatenate([plain_ids, other_ids]), np.concatenate([plain_sizes, other_sizes]),
                           place[coded.indices.to_numpy()])
        offsets = split.offsets.to_numpy()
        return ids, _sums(sizes, offsets - offsets[0])


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """The powers of two, none above ``longest``, that add up to ``tokens``, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, vocabulary_json: str, longest: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the tokens of every whole text into sequences of power-of-two length.

    Returns one row per sequence: <id_col>, start (the document's tokens before
    it), length (a power of two, at most ``longest``, itself one), ids (binary,
    little-endian unsigned 32-bit integers) and doc_tokens.  Each document ends
    with ``end_id``, so an empty or NULL text gives one sequence of one token.
    Special tokens written out in a text become their ids.  Rows are handled
    alone: repeated rows repeat, NULL ids stay NULL, an empty table gives no
    sequence, and other columns are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest length must be a power of two, got {longest}")
    rows = docs.select(id_col, text_col).toDF("id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_of(vocabulary_json))

    def pack(batches):
        encoder = WordIds(shared.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            at = 0
            while at < len(batch):
                before = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, before + PART_BYTES, "right")))
                texts = batch.column(1).slice(at, end - at).cast(pa.large_string())
                ids, counts = encoder.encode(pc.fill_null(texts, ""))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                pieces = [binary_lengths(n, longest) for n in (counts + 1).tolist()]
                row = np.repeat(np.arange(at, end), [len(p) for p in pieces])
                length = np.concatenate(pieces).astype(np.int64)
                ends = np.cumsum(length)
                first = np.cumsum(counts + 1) - (counts + 1)
                stored = pa.Array.from_buffers(pa.large_binary(), len(length), [
                    None, pa.py_buffer(np.concatenate([[0], ends * 4]).tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])
                for part in range(0, len(length), 10_000):
                    cut = slice(part, part + 10_000)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(row[cut])), pa.array((ends - length - first[row - at])[cut]),
                        pa.array(length[cut]), stored[cut].cast(pa.binary()), pa.array((counts + 1)[row - at][cut])],
                        ["id", "start", "length", "ids", "doc_tokens"])
                at = end

    kind = rows.schema["id"].dataType.simpleString()
    packed = rows.mapInArrow(pack, f"id {kind}, start long, length long, ids binary, doc_tokens long")
    return packed.withColumnRenamed("id", id_col)


def write_buckets(packed: DataFrame, path: str) -> DataFrame:
    """Write sequences under ``path``, one folder ``length=<n>`` per length, and return them as read back.

    They are numbered (``sequence_id``); the numbers are unique but not gapless.
    No row is moved between tasks: each writes one file per length, so give it
    large input splits.
    """
    numbered = packed.withColumn("sequence_id", F.monotonically_increasing_id())
    numbered.write.partitionBy("length").mode("errorifexists").parquet(path)
    return packed.sparkSession.read.schema(numbered.schema).parquet(path)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
