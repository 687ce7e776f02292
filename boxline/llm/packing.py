"""Pack tokenised documents into fixed-length training windows.

Documents are placed online: each goes where it leaves the smallest sum of squared counts of
partly filled windows, taken over their fill levels.  That keeps windows of every
level at hand, so most are completed by whole documents.  What is still open at the end is
poured together and cut, so no window needs padding.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: Text tokenised at a time, in bytes (a longer document is taken whole).
SLICE_BYTES = 8 << 20
#: Words whose ids a task remembers before it starts anew.
CACHED_WORDS = 1_000_000
#: Partly filled windows a task keeps; beyond that they are poured together.
OPEN_WINDOWS = 4096
#: New words tokenised in one string.
JOINED_WORDS = 20_000
_ID = np.dtype("<u4")
#: A letter, ASCII punctuation and the end of the word.
_PUNCTUATED = r"(\pL)([!-/:-@\[-`{-~]+)( |$)"
#: Words of Latin letters only: one run of letters however they are normalised.
_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


class WordTokenizer:
    """Token ids of many texts, with every distinct word tokenised once.

    For tokenizers that lower-case, drop white space, never join characters across it and mark the last token of a
    run of letters with ``</w>``, so the ids of a text are those of its words.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already share the cores
        self._tokenizer, self._ids = Tokenizer.from_str(definition), {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, letters: list[str], others: list[str]) -> None:
        for start in range(0, len(letters), JOINED_WORDS):
            words = letters[start:start + JOINED_WORDS]
            found, = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
            ids = np.array(found.ids, _ID)
            ends = ((np.flatnonzero(self._ends_word[ids]) + 1) * _ID.itemsize).tolist()
            data = ids.tobytes()
            self._ids.update(zip(words, [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        for word, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._ids[word] = np.array(found.ids, _ID).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids end; null texts have none."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        # Lower case, and punctuation that ends a word as a word of its own, make fewer distinct words.
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), _PUNCTUATED, r"\1 \2\3")
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, plain)  # '<|' may start a special token
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy()
        if len(self._ids) > CACHED_WORDS:
            self._ids = {}
        new = [], []
        for word, other in zip(distinct, pc.invert(pc.match_substring_regex(words.dictionary, _LETTERS)).to_pylist()):
            if word not in self._ids:
                new[other].append(word)
        self._learn(*new)
        known = [self._ids[word] for word in distinct]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // _ID.itemsize
        first, n = (sizes.cumsum() - sizes)[which], sizes[which]
        ends = n.cumsum()
        at = np.repeat(first - (ends - n), n) + np.arange(n.sum())
        borders = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        return np.frombuffer(b"".join(known), _ID)[at], np.concatenate(([0], ends))[borders]


class WindowPacker:
    """Online packing by the sum of squares; ``full`` collects finished windows.

    A piece is (key, start, ids as bytes, tokens of its document) and a window a list of pieces.
    """

    def __init__(self, length: int):
        self.length, self.full = length, []
        self.counts = np.zeros(length + 1, np.int64)  # partly filled windows at each level
        self._open = defaultdict(list)

    def add(self, key, ids: np.ndarray) -> None:
        """Place a document: whole windows of its own, then its remainder in the best level."""
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            self.full.append([(key, start, ids[start:start + self.length].tobytes(), len(ids))])
        if whole < len(ids):
            self._place([(key, whole, ids[whole:].tobytes(), len(ids))], len(ids) - whole)
            if self.counts.sum() > OPEN_WINDOWS:
                self._pour()

    def _place(self, pieces: list, size: int) -> None:
        # Moving a window from level h to h + size changes the sum of squares by
        # (1 - 2 counts[h]) + (1 + 2 counts[h + size]); empty and full windows aren't counted.
        levels = self.counts[:self.length - size + 1]
        change = 2 * (self.counts[size:] - levels) + 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][levels[1:] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(change[::-1].argmin())  # of equal changes, the fullest window
        window = pieces
        if level:
            window = self._open[level].pop() + pieces
            self.counts[level] -= 1
        if level + size == self.length:
            self.full.append(window)
        else:
            self._open[level + size].append(window)
            self.counts[level + size] += 1

    def _pour(self) -> None:
        """Join all open windows, cutting documents where a window is full; one may stay open."""
        windows = [w for level in sorted(self._open, reverse=True) for w in self._open[level]]
        self._open.clear()
        self.counts[:] = 0
        window, room = [], self.length
        for key, start, ids, tokens in (piece for w in windows for piece in w):
            while ids:
                part, ids = ids[:room * _ID.itemsize], ids[room * _ID.itemsize:]
                window.append((key, start, part, tokens))
                n = len(part) // _ID.itemsize
                start, room = start + n, room - n
                if not room:
                    self.full.append(window)
                    window, room = [], self.length
        if window:
            self._open[self.length - room].append(window)
            self.counts[self.length - room] = 1

    def finish(self) -> None:
        """Close all windows without padding: lengths that are powers of two stay, the others are joined.

        The last one is cut into lengths that are powers of two.
        """
        for level in [level for level in self._open if level & (level - 1) == 0]:
            self.full += self._open.pop(level)
        self._pour()
        for level, (rest,) in list(self._open.items()):
            while level:
                size = room = 1 << (level.bit_length() - 1)
                window = []
                while room:
                    key, start, ids, tokens = rest.pop(0)
                    part, ids = ids[:room * _ID.itemsize], ids[room * _ID.itemsize:]
                    window.append((key, start, part, tokens))
                    n = len(part) // _ID.itemsize
                    room -= n
                    if ids:
                        rest.insert(0, (key, start + n, ids, tokens))
                self.full.append(window)
                level -= size
        self._open.clear()


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Documents as pieces of windows: (doc_id, start, ids, doc_tokens, sequence_id, offset).

    ``tokenizer`` is the path of a tokenizer file that ``WordTokenizer`` can use; it is read once, where the
    job starts.  A document is the ids of its whole text and then ``end_id``; ``start`` is the
    piece's place in it, ``doc_tokens`` its length, and ``offset`` the piece's place in its sequence.
    ``ids`` holds little-endian unsigned 32-bit numbers.  Every sequence has ``length`` ids, or a
    smaller power of two.

    Each task packs its own part of the table as it reads it, so nothing is shuffled, and a task that is repeated gives the same
    windows.  Null and empty texts are just ``end_id``; repeated rows are packed
    each; an empty table gives no rows.  Columns other than ``key`` and ``text`` play no part.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = StructType([rows.schema["doc_id"], StructField("start", LongType()), StructField("ids", BinaryType()),
                         *[StructField(c, LongType()) for c in ("doc_tokens", "sequence_id", "offset")]])

    def pack(batches):
        encoder, packer, done = WordTokenizer(definition.value), WindowPacker(length), TaskContext.get().partitionId() << 33

        def finished(batch_type):
            nonlocal done
            out = []
            for n, window in enumerate(packer.full):
                offset = 0
                for piece_key, start, ids, tokens in window:
                    out.append((piece_key, start, ids, tokens, done + n, offset))
                    offset += len(ids) // _ID.itemsize
            done, packer.full = done + len(packer.full), []
            types = [batch_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], schema.names)

        key_type = None
        for batch in batches:
            key_type = batch.schema.field("doc_id").type
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
            part = sizes.cumsum() // SLICE_BYTES
            borders = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            for a, b in zip(borders, borders[1:]):
                ids, ends = encoder.encode(batch["text"].slice(a, b - a))
                start = 0
                for piece_key, end in zip(batch["doc_id"].slice(a, b - a).to_pylist(), ends.tolist()):
                    packer.add(piece_key, np.append(ids[start:end], _ID.type(end_id)))
                    start = end
                if packer.full:
                    yield finished(key_type)
        packer.finish()
        if packer.full:
            yield finished(key_type)

    return rows.mapInArrow(pack, schema)
