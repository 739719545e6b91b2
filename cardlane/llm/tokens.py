"""Token ids of whole texts, by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from pathlib import Path
from string import ascii_lowercase
from unicodedata import is_normalized

TOKENIZER = "word_bpe_49k.json"
#: Distinct words whose ids a worker process remembers; beyond it, it starts afresh.
MAX_REMEMBERED = 500_000


def tokenizer_json(path: str | None = None) -> str:
    """The vocabulary file as text, to be sent along with the tasks.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).read_text()


#: Marks that are never in one token with a letter or digit before them.
MARKS = b".,:;!?%*$#&|"


def is_plain(word: bytes) -> bool:
    """Whether a word has lower-case letters only, in their composed form."""
    if word.isascii():
        return word.isalpha() and word.islower()
    text = word.decode()
    return text.isalpha() and text == text.lower() and is_normalized("NFC", text)


class Letters(dict):
    """What a tokenizer's clean-up and word splitting make of each letter, as a table for ``str.translate``."""

    def __init__(self, tokenizer) -> None:
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.keeps_ascii = all(self[ord(c)] == c for c in ascii_lowercase)

    def __missing__(self, code: int) -> str:
        self[code] = self.parts(chr(code))
        return self[code]

    def parts(self, word: str) -> str:
        """The parts of a word, one to a line."""
        clean = self.normalizer.normalize_str(word) if self.normalizer else word
        return "\n".join(p for p, _ in self.pre_tokenizer.pre_tokenize_str(clean)) if self.pre_tokenizer else clean


class TextEncoder:
    """Encodes texts without special tokens; ids are little-endian unsigned 32-bit integers.

    Where a tokenizer ignores white space, a text's ids are those of its words one after another,
    so each distinct word is encoded once and looked up from then on. Other tokenizers get the
    whole text.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        apart, once, upper, marked, mark = self._ids(["xyzzy\n\t xyzzy", "xyzzy", "XYZZY", "xyzzy!!", "!!"])
        self.by_word = apart == once + once and marked == once + mark and upper == once
        # Whether a word of letters is mapped letter by letter and never holds an added token.
        self.letters, sample = Letters(self.tokenizer), "xyzzyéß中"
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_letter = self.letters.parts(sample) == sample.translate(self.letters) and not any(map(is_plain, added))
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.marks: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _plain_ids(self, word: bytes) -> bytes:
        """Ids of a plain word, from the model alone: the steps before it take most of the time."""
        text = word.decode()
        if not (self.letters.keeps_ascii and word.isascii()):
            text = text.translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; closing marks apart from what stands before them."""
        known, marks_ids, whole = self.known, self.marks, []
        for word in words:
            stem = word.rstrip(MARKS).lower()  # bytes: A-Z only
            if not (self.by_letter and is_plain(stem)):
                whole.append(word)
                continue
            ids = known.get(stem) or self._plain_ids(stem)
            if len(stem) < len(word):
                marks = word[len(stem) :]
                if marks not in marks_ids:
                    marks_ids[marks] = self._ids([marks.decode()])[0]
                ids += marks_ids[marks]
            known[word] = ids
        known.update(zip(whole, self._ids([w.decode() for w in whole])))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._ids([t.decode() for t in texts])
        # Fewer distinct words in lower case; but special tokens may have capitals, and begin with "<".
        words = [(t.lower() if t.isascii() and b"<" not in t else t).split() for t in texts]
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
            self.marks.clear()
        self._learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this worker process, which keeps it and the words it has met for later tasks."""
    return TextEncoder(vocabulary)
