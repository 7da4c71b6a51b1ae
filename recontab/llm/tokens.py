"""Token ids of whole texts by a stored tokenizer, with each distinct word
tokenized once per Python worker.

White space never joins two tokens of this tokenizer, so the ids of a text are
those of its white-space-separated words in order.  The words are cached, which
makes the cost per text that of a split and a lookup.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from tokenizers import Tokenizer

END_ID = 1
ID_BYTES = 4
END = END_ID.to_bytes(ID_BYTES, "little")
CACHED_WORDS = 200_000  # about 40 MB in each Python worker
TOKENIZER_FILE = "word_bpe_49k.json"

# Lower-case Latin letters, then ASCII punctuation: two tokens' worth of text at
# most, which need none of the tokenizer's normalisation.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """Byte-level tokenizers write each byte as a printable letter: printable
    bytes stand for themselves, the others follow from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + k) for k, b in enumerate(others)}


class WordTokens(dict):
    """UTF-8 word -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        self.letters = _byte_letters()

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
            if len(self.parts) < CACHED_WORDS:
                self.parts[part] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN.fullmatch(text.lower())
        if plain and len(plain[0]) == len(text):
            ids = self._part(plain[1]) + (self._part(plain[2]) if plain[2] else b"")
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) < CACHED_WORDS and len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a whole text, then the end id.  A null text has no words."""
        return b"".join(map(self.__getitem__, (text or b"").split())) + END


_loaded: dict[str, WordTokens] = {}


def word_tokens(file: str) -> WordTokens:
    """The tokenizer of this Python worker, kept between tasks."""
    if file not in _loaded:
        _loaded[file] = WordTokens(file)
    return _loaded[file]


def map_token_ids(file: str, make: Callable[[Iterable[tuple[int | None, bytes]]], pa.RecordBatch],
                  ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over (doc_id, text): ``make`` gets
    (doc_id, ids) of a few hundred documents at a time and returns their rows."""

    def run(batches):
        tokens = word_tokens(file)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(1).cast(pa.large_binary())
                yield make((d, tokens.encode(t.as_py())) for d, t in zip(part.column(0).to_pylist(), texts))

    return run
