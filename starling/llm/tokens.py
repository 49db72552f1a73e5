"""Fast exact encoding of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids a worker remembers; further words are encoded each time.
REMEMBERED = 1_000_000
#: Latin letters, with and without accents, that stay one letter in lower case.
LETTERS = "".join(c for c in map(chr, range(0x180)) if c.isalpha() and len(c.lower()) == 1)
#: Texts and bytes that are encoded together; a longer text is encoded alone.
BLOCK_TEXTS, BLOCK_BYTES = 4096, 1 << 24


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Ids of texts as bytes, four per id, equal to those that the library gives.

    A tokenizer that drops white space never joins characters across it, so a
    text's ids are those of its words in turn.  Words repeat, and their ids
    are remembered.  Other tokenizers encode each text in one piece.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = self._pieces("a b\t!\nc\r\v\fd") == ["a", "b", "!", "c", "d"]
        # If Latin letters form one piece, apart from signs beside them, and each is
        # written alike in any word, then a plain word needs no normalising or splitting.
        self.letters = {ord(c): "".join(self._pieces(c)) for c in LETTERS}
        self.plain = self.by_word and self._pieces(LETTERS + ",") == [
            LETTERS.translate(self.letters), ","]

    def _pieces(self, text: str) -> list[str]:
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normal.normalize_str(text) if normal else text
        return [piece for piece, _ in split.pre_tokenize_str(text)] if split else [text]

    def whole(self, text: str) -> bytes:
        """Ids of a text that is encoded in one piece."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, key: bytes) -> bytes:
        word = key.decode("utf-8", "surrogatepass")
        stem = word.rstrip(",.;:!?") if self.plain else word
        if stem != word and stem.isalpha():
            sign = len(stem) - len(word)
            ids = self[key[:sign]] + self[key[sign:]]
        elif self.plain and word and self.letters.keys() >= set(map(ord, word)):
            written = word.translate(self.letters)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(written)]).tobytes()
        else:
            ids = self.whole(word)
        if len(self) < REMEMBERED:
            self[key] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; nothing for a null or empty one."""
        if not text:
            return b""
        if not self.by_word:
            return self.whole(text)
        # Bytes are cut at ASCII white space alone, which every tokenizer drops.
        return b"".join(map(self.__getitem__, text.encode("utf-8", "surrogatepass").split()))

    def encode_blocks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of an Arrow column of texts, in blocks of rows.

        Each block gives all its ids in a row, and the places where its texts
        begin, with the end behind them.  A block looks each distinct word up once.
        """
        texts = texts.fill_null("")
        size = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(texts):
            most = BLOCK_BYTES + (size[start - 1] if start else 0)
            end = min(start + BLOCK_TEXTS, max(start + 1, int(np.searchsorted(size, most, "right"))))
            block, start = texts.slice(start, end - start), end
            if self.by_word:
                words = pc.ascii_split_whitespace(block)
                coded, first = words.flatten().dictionary_encode(), words.offsets.to_numpy()
                found = list(map(self.__getitem__, coded.dictionary.cast(pa.binary()).to_pylist()))
                word = coded.indices.to_numpy()
            else:
                found, first = [self.encode(t) for t in block.to_pylist()], np.arange(len(block) + 1)
                word = first[:-1]
            length = np.array([len(ids) // 4 for ids in found], np.int64)
            place, n = np.cumsum(length) - length, length[word]
            ends = np.concatenate([[0], np.cumsum(n)])
            at = np.repeat(place[word] - ends[:-1], n) + np.arange(ends[-1])
            yield np.frombuffer(b"".join(found), "<u4")[at], ends[first - first[0]]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder of a tokenizer file, kept between tasks."""
    return WordEncoder(path)
