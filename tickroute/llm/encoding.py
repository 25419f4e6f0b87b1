"""Token ids of whole texts at the cost of their distinct words.

For a vocabulary of word pieces that drops white space and never merges across
it, a text's ids are those of its words in order.  Each word is encoded once
per task and its ids are kept as bytes; a text is then one ``join``.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable
from pathlib import Path

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4


def _byte_letters() -> dict[int, str]:
    """The letter that a byte-level vocabulary writes for each byte.

    Bytes that print keep their own letter; the others follow from 256 on.
    """
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printed]
    return {b: chr(256 + others.index(b)) if b in others else chr(b) for b in range(256)}


class WordEncoder(dict):
    """Encodes texts as little-endian 32-bit ids; as a dict, the ids of each word seen.

    Takes the JSON of a tokenizer that composes (NFC), lower-cases, splits by
    one pattern and encodes the pieces' bytes.  ``max_words`` bounds the words
    that are kept; beyond it they are forgotten and gathered anew, which
    changes the speed and nothing else.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 500_000):
        steps = json.loads(tokenizer_json)
        normal = [x["type"] for x in steps["normalizer"]["normalizers"]]
        split, *rest = steps["pre_tokenizer"]["pretokenizers"]
        if normal != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in rest] != ["ByteLevel"]:
            raise ValueError("the tokenizer must lower-case words and encode their bytes piece by piece")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenize = self.tokenizer.model.tokenize
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.special = [x["content"].encode() for x in steps["added_tokens"]]
        self.letters = _byte_letters()
        self.max_words = max_words
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() and piece.isalpha() else piece.encode().decode("latin-1").translate(self.letters)
        self.pieces[piece] = ids = array("I", [t.id for t in self.tokenize(letters)]).tobytes()
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = unicodedata.normalize("NFC", word.decode())
        # letter by letter: str.lower() writes a capital sigma in two ways
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        pieces = (text,) if text.isalpha() else self.split(text)
        self[word] = ids = b"".join([self.pieces.get(x) or self._piece(x) for x in pieces])
        return ids

    def __call__(self, text: bytes) -> bytes:
        if any(x in text for x in self.special):
            return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()
        if len(self) > self.max_words:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.split()))


def encoder(spark: SparkSession, tokenizer_path: str) -> Callable[[], WordEncoder]:
    """Makes a :class:`WordEncoder` in a task.

    The vocabulary file is read here and sent to the executors, which need no
    copy of it; it has a few megabytes whatever the corpus is.
    """
    vocabulary: Broadcast[str] = spark.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    return lambda: WordEncoder(vocabulary.value)
