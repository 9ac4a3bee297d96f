"""Count the tokens of whole texts without producing their ids.

Where a tokenizer never joins characters over white space, a text's count is
the sum of its words' counts.  Each batch of texts is split into words and
reduced to its distinct ones; those are counted once, kept in a table for the
batches that follow, and joined back to the texts by position.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words that a Python worker remembers the counts of, and the longest of them; a full table starts anew.
TABLE_WORDS, TABLE_CHARS = 500_000, 64
#: Rows and words that are worked on at a time.
ROWS, WORDS = 1000, 5000
_MARKER = "▁"


class TokenCounter:
    """Counts tokens as a tokenizer file's own library gives them, without begin, end or added special tokens."""

    def __init__(self, tokenizer_file: str):
        if tokenizer_file.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
            pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
            self.count = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            self.line_ends = False
            self.separable = (not any(_MARKER in p.lstrip(_MARKER) for p in pieces)
                              and model.decode(model.encode("  a  b ")) == "  a  b ")
            # Pieces may hold several markers in a row, and an empty text has none: such texts are counted whole.
            self.whole = f"^$|^ |  | $|{_MARKER}"
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(tokenizer_file)
            model.no_truncation()
            model.no_padding()
            self.count = lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]
            # A split that leaves the white space out of every part cannot let a token cross it.
            parts = model.pre_tokenizer.pre_tokenize_str("a b\nc") if model.pre_tokenizer else []
            self.separable = [place for _, place in parts] == [(0, 1), (2, 3), (4, 5)]
            self.line_ends = True
            self.whole = None
        self.table: dict[str, int] = {}

    def _of_words(self, words: list[str]) -> np.ndarray:
        """Counts of distinct words, from the table or counted now."""
        if len(self.table) > TABLE_WORDS:
            self.table = {}
        new = [w for w in words if w not in self.table]
        fresh: dict[str, int] = {}
        for at in range(0, len(new), WORDS):
            part = new[at:at + WORDS]
            fresh.update(zip(part, self.count(part), strict=True))
        found = np.array([fresh[w] if w in fresh else self.table[w] for w in words], np.int64)
        self.table.update((w, n) for w, n in fresh.items() if len(w) <= TABLE_CHARS)
        return found

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a null counts as an empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.separable:
            return np.array(self.count(texts.to_pylist()), np.int64)
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " ") if self.line_ends else texts, " ")
        words = split.flatten().dictionary_encode()
        sums = np.cumsum(np.r_[0, self._of_words(words.dictionary.to_pylist())[words.indices.to_numpy()]])
        ends = np.cumsum(np.r_[0, pc.list_value_length(split).to_numpy()])
        found = sums[ends[1:]] - sums[ends[:-1]]
        if self.whole:
            rows = np.flatnonzero(pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False))
            found[rows] = self.count(texts.take(pa.array(rows)).to_pylist())
        return found


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of whole texts by a ``tokenizers`` file (.json) or a SentencePiece model (.model).

    The count equals the length of the library's own ids for every text;
    strings of special tokens are treated as the library does by default.  A
    null or empty text has none.
    """

    @F.arrow_udf("bigint")
    def count_all(column: pa.Array) -> pa.Array:
        counter = _counter(tokenizer_file)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(
            counter.of_texts(column.slice(at, ROWS)) for at in range(0, len(column), ROWS))]))

    return count_all(text)
