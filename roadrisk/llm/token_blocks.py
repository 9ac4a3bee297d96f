"""Token ids of a corpus in patched frame-of-reference blocks.

A corpus is a table of segments in document order.  A segment holds some whole
documents: their ids, their token counts and one packed payload.  The payload
is split into blocks of ``BLOCK`` ids.  Each block stores its minimum, the
differences to it at the bit width that fits ``SHARE`` of them, and a list of
exceptions with the high bits of the rest.  An index of block starts lets a
reader unpack any range of ids without the blocks before it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 4096
SHARE = 0.95
SEGMENT_IDS = 1 << 18
#: Words that a Python worker keeps encoded; a full table starts anew, which changes no result.
TABLE_WORDS = 1_000_000
#: New words that are encoded as one text, and the character that stands between them.
JOINED_WORDS = 1000
MARK = "~"
#: Signs that end a word as tokens of their own; those of contractions and special tokens are not among them.
TAIL = '!"#$%&()*+,-./:;=?@[]^_{}'
SEGMENTS = ("shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary")


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids: counts, block index, then the blocks."""
    blocks = []
    for at in range(0, len(ids), BLOCK):
        part = ids[at:at + BLOCK].astype(np.uint32)
        low = part.min()
        rest = part - low
        width = int(np.partition(rest, k := int(SHARE * (len(rest) - 1)))[k]).bit_length()
        bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
        high = rest.astype(np.uint64) >> np.uint64(width)
        odd = np.flatnonzero(high)
        blocks.append(struct.pack("<IBH", low, width, len(odd)) + np.packbits(bits).tobytes()
                      + odd.astype("<u2").tobytes() + high[odd].astype("<u4").tobytes())
    starts = np.cumsum([0, *map(len, blocks)]).astype("<u8")
    return struct.pack("<QQ", len(ids), len(blocks)) + starts.tobytes() + b"".join(blocks)


def unpack(payload: bytes, first: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``first`` up to ``end`` of a payload, reading only the blocks that hold them."""
    n, n_blocks = struct.unpack_from("<QQ", payload)
    end = n if end is None else min(end, n)
    if first >= end:
        return np.zeros(0, np.uint32)
    starts = np.frombuffer(payload, "<u8", n_blocks + 1, 16)
    body, out = 16 + 8 * (n_blocks + 1), []
    for b in range(first // BLOCK, (end - 1) // BLOCK + 1):
        at, size = body + int(starts[b]), min(BLOCK, n - b * BLOCK)
        low, width, n_odd = struct.unpack_from("<IBH", payload, at)
        packed = (size * width + 7) // 8
        bits = np.zeros((size, 32), np.uint8)
        bits[:, 32 - width:] = np.unpackbits(np.frombuffer(payload, np.uint8, packed, at + 7),
                                             count=size * width).reshape(size, width)
        values = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
        odd = np.frombuffer(payload, "<u2", n_odd, at + 7 + packed)
        values[odd] |= np.frombuffer(payload, "<u4", n_odd, at + 7 + packed + 2 * n_odd) << np.uint32(width)
        out.append(values + np.uint32(low))
    return np.concatenate(out)[first % BLOCK:][:end - first]


def _is_latin(letter: str) -> bool:
    """Whether a character is a Latin letter that stays one when it is lowered; a dotted capital I gains a mark."""
    return letter.isalpha() and letter < "\u0250" and letter != "\u0130"


class LetterWords:
    """Encodes lower-case words of Latin letters, which need neither cleaning nor splitting, by the tokenizer's model alone.

    ``pattern`` matches the words that it takes.  It takes none if the model
    does not mark the ends of words or the tokenizer treats such words otherwise.
    """

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers

        letters = [c for c in map(chr, range(0x250)) if _is_latin(c) and c.lower() == c]
        probe = [*letters, "".join(letters), "".join(reversed(letters))]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.plain = Tokenizer(tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.is_last = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix:
            self.is_last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        own = [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch_fast(probe, add_special_tokens=False)]
        added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        usable = suffix and not any(map(str.isalpha, added)) and self.encode(probe) == own
        self.pattern = re.compile(f"[{''.join(letters)}]+" if usable else "(?!)")

    def encode(self, words: list[str]) -> list[bytes] | None:
        """Ids of each word, from one text of all words; None if the word ends do not show in it."""
        ids = np.array(self.plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends, raw = 4 * np.flatnonzero(self.is_last[ids]) + 4, ids.tobytes()
        if len(ends) != len(words):
            return None
        ends = ends.tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]


class WordTable:
    """Encodes texts with a tokenizer that never joins letters over white space, each distinct word once."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        letters = "The QUICK Brown FOX Jumps OVER A Lazy DOG"
        self.lowers = self.tokenizer.encode(letters).ids == self.tokenizer.encode(letters.lower()).ids
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.letter_words = LetterWords(self.tokenizer)
        whole, *parts = self._ids([f"a{TAIL}", "a", TAIL])
        self.tail = TAIL if whole.tolist() == np.concatenate(parts).tolist() else ""
        self.table: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: list[str]) -> None:
        """Encode words in joined texts, which is cheaper than one by one, and cut the ids at word ends or at marks."""
        letters = list(filter(self.letter_words.pattern.fullmatch, words))
        words = list(set(words).difference(letters))
        for at in range(0, len(letters), JOINED_WORDS):
            part = letters[at:at + JOINED_WORDS]
            ids = self.letter_words.encode(part)
            if ids is None:
                words += part
            else:
                self.table.update(zip(part, ids, strict=True))
        alone = [w for w in words if MARK in w] if len(self.mark) == 1 else words
        joined = [w for w in words if MARK not in w] if len(self.mark) == 1 else []
        parts = [joined[at:at + JOINED_WORDS] for at in range(0, len(joined), JOINED_WORDS)]
        for part, ids in zip(parts, self._ids([f" {MARK} ".join(part) for part in parts]), strict=True):
            cuts, raw = 4 * np.flatnonzero(ids == self.mark[0]), ids.tobytes()
            each = map(slice, [0, *(cuts + 4).tolist()], [*cuts.tolist(), len(raw)])
            self.table.update(zip(part, map(raw.__getitem__, each), strict=True))
        self.table.update(zip(alone, (ids.tobytes() for ids in self._ids(alone)), strict=True))

    def _learn(self, new: list[str]) -> None:
        """Take distinct words into the table."""
        table, tail = self.table, self.tail
        # Special tokens are told apart by case; other ASCII words have the ids of their lower case, if the tokenizer lowers it.
        lowered = [w.lower() if w.isascii() and "<" not in w else w for w in new] if self.lowers else new
        # Signs after a Latin letter are tokens apart from it, so such a word shares its stem's ids.
        stems = [stem if (stem := w.rstrip(tail)) is not w and _is_latin(stem[-1:]) else w for w in lowered]
        tails = [low[len(stem):] for low, stem in zip(lowered, stems, strict=True)]
        self._add(list({*stems, *tails}.difference(table)))
        table.update((w, table[stem] + table[tail] if tail else table[stem])
                     for w, stem, tail in zip(new, stems, tails, strict=True) if w is not stem)

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null counts as an empty text."""
        if len(self.table) > TABLE_WORDS:
            self.table = {}
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([w for w in distinct if w not in self.table])
        found = list(map(self.table.__getitem__, distinct))
        # Copy each word's ids to every place where it stands.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        place = words.indices.to_numpy()
        each = sizes[place]
        ends = np.cumsum(np.r_[0, each])
        source = np.repeat((np.cumsum(sizes) - sizes)[place] - ends[:-1], each) + np.arange(ends[-1])
        raw = np.frombuffer(b"".join(found), "<u4")[source].tobytes()
        cuts = (4 * ends[np.cumsum(np.r_[0, pc.list_value_length(split).to_numpy()])]).tolist()
        return [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=2)
def _table(tokenizer_file: str) -> WordTable:
    return WordTable(tokenizer_file)


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write them as segments in ascending order of ``key``, under a new folder ``path``.

    A null text counts as empty; each document ends in ``end_id``.  Rows with
    a null key have no place in the order and are refused.  Repeated keys keep
    all their rows, next to each other.  An empty table gives no segments.
    The tokenizer must treat words between spaces and line ends apart, as
    those that drop white space before splitting do.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard, start = _table(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        keys: list[int] = []
        ids: list[bytes] = []

        def segment() -> pa.RecordBatch:
            nonlocal start, keys, ids
            lengths = [len(x) // 4 for x in ids]
            row = {"shard": shard, "start": start, "n_tokens": sum(lengths), "doc_ids": keys, "lengths": lengths,
                   "payload": pack(np.frombuffer(b"".join(ids), "<u4"))}
            start, keys, ids = start + sum(lengths), [], []
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                 ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())]))

        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                encoded = table.encode(part.column(1))
                for k, x in zip(part.column(0).to_pylist(), encoded, strict=True):
                    keys.append(k)
                    ids.append(x + end)
                    held += len(x) // 4 + 1
                    if held >= SEGMENT_IDS:
                        yield segment()
                        held = 0
        if keys:
            yield segment()

    ordered = (docs.select(F.coalesce(F.col(key).cast("long"), F.raise_error(F.lit(f"{key} is null")).cast("long"))
                           .alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a written corpus: doc_id, start (ids before it), n_tokens and ids (little-endian 32-bit)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, start, doc_ids, lengths, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, ends = unpack(payload).astype("<u4").tobytes(), np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(doc_ids), pa.int32()), pa.array(doc_ids, pa.int64()),
                     pa.array(start + ends[:-1], pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                    ["shard", "doc_id", "local_start", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
              .select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    found = segments.select("shard", "start", "doc_ids", "lengths", "payload").mapInArrow(
        documents, "shard int, doc_id long, local_start long, n_tokens long, ids binary")
    # One row for each partition that wrote segments.
    return found.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("base") + F.col("local_start")).alias("start"), "n_tokens", "ids")
