"""Token ids of whole texts, with a word cache in front of the tokenizer.

Words repeat, and the tokenizers used here never join text across the start of
a word, so a text is cut before each space that a word follows and every piece
is tokenized once per worker.  The result equals the tokenizer's own ids for
the whole text; texts that hold an added token such as ``<|endoftext|>`` go
through the tokenizer itself, which gives it a single id.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property, lru_cache
from pathlib import Path
from string import ascii_letters, punctuation
from struct import pack
from sys import byteorder
from unicodedata import category

CACHED_PIECES = 200_000
SPACE_RUN = re.compile(r" (?=\s|$)")
BEFORE_WORD = re.compile(r"(?= \S)")


class _Spelling(dict):
    """Maps a character to the form in which the tokenizer's vocabulary spells it."""

    def __init__(self, splitter):
        self._splitter = splitter

    def __missing__(self, code: int) -> str:
        self[code] = spelled = self._splitter.pre_tokenize_str(chr(code))[0][0]
        return spelled


class WordIds(dict):
    """Ids as little-endian unsigned 32-bit bytes, by word without its leading space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self._normalizer, self._splitter, self._model = (
            tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model)
        self._tokenizer = tokenizer
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._parts: dict[str, bytes] = {}
        # What the normalizer does to plain ASCII words, if it is as simple as str or str.lower.
        normal = ascii_letters if self._normalizer is None else self._normalizer.normalize_str(ascii_letters)
        self._ascii = {ascii_letters: str, ascii_letters.lower(): str.lower}.get(normal)
        self._spelling = _Spelling(self._splitter)
        # Where letters and the punctuation after them are always separate parts, most words need
        # no call of the splitter.
        parts = [part for part, _ in self._splitter.pre_tokenize_str(" ab,;")]
        self._letters_apart = len(parts) == 2 and parts[0].endswith("ab") and parts[1] == ",;"
        self._space = parts[0][:-2]

    def piece(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer's own steps."""
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return b"".join([self._part(part) for part, _ in self._splitter.pre_tokenize_str(text)])

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            tokens = self._model.tokenize(part)
            ids = pack(f"<{len(tokens)}I", *[token.id for token in tokens])
            if len(self._parts) < CACHED_PIECES:     # words met early are the frequent ones
                self._parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(punctuation)
        end = word[len(letters):]
        if letters.isascii() and self._ascii is not None:
            letters = self._ascii(letters)
        elif self._normalizer is not None:
            letters = self._normalizer.normalize_str(letters)
        if self._letters_apart and letters.isalpha():
            ids = self._part(self._space + letters.translate(self._spelling))
            if end:
                ids += self._part(end)
        else:
            ids = self.piece(" " + word)
        if len(self) < CACHED_PIECES:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for NULL."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
        if SPACE_RUN.search(text):
            first, *rest = BEFORE_WORD.split(text)
            if first == "":     # the text starts with a space and a word
                return b"".join([self[piece[1:]] for piece in rest])
            return self.piece(first) + b"".join([self[piece[1:]] for piece in rest])
        first, *rest = text.split(" ")
        return self.piece(first) + b"".join(map(self.__getitem__, rest))


# What a byte-level tokenizer splits a text into, before it joins bytes within each part.
BYTE_LEVEL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Joining bytes by rank takes quadratic time within one part, so texts that may have longer ones go by words.
LONGEST_PART = 500


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    # Printable bytes are spelled as themselves, the others as the characters from 256 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairIds:
    """Ids of byte-level tokenizers whose vocabulary is in merging order, joined by rank: twice as fast as by words."""

    def __init__(self, path: str, vocabulary: dict[str, int]):
        from tiktoken import Encoding
        byte = _byte_of()
        self._words = WordIds(path)
        ranks = {bytes(map(byte.__getitem__, token)): rank for token, rank in vocabulary.items()
                 if token not in self._words.added}
        self._pairs = Encoding("byte pairs", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for NULL."""
        if not text:
            return b""
        lengths = list(map(len, text.split()))
        spaces = len(text) - sum(lengths)
        if (max(lengths, default=0) > LONGEST_PART or spaces - len(lengths) > LONGEST_PART
                or any(token in text for token in self._words.added)):
            return self._words.encode(text)
        ids = array("I", self._pairs.encode_ordinary(text))
        if byteorder == "big":
            ids.byteswap()
        return ids.tobytes()


# The steps before joining of tokenizers that mark the ends of words: lower-case words, single digits, other runs.
WORD_END = "</w>"
WORD_END_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
WORD_END_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _latin(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(0x180) if category(chr(c))[0] == kind)


# Latin letters and common punctuation stay single characters in every normal form and are classed alike everywhere.
NOT_LATIN = re.compile("[^\0-\x1b\x20-\u012f\u0131-\u017f\u2010-\u2027\u2030-\u205e]")
# A part that is no word: a contraction's end, one digit or a run of other characters.
BESIDE_WORDS = re.compile(rf"[^\s{_latin('L')}](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<![{_latin('N')}])[^\s{_latin('L')}{_latin('N')}]*|)")


class WordEndIds:
    """Ids of tokenizers that mark the ends of words, joined by rank: Latin texts take half the time they take by words.

    Each part of a text is closed by a space, which stands for the mark.
    """

    def __init__(self, path: str, tokenizer: dict):
        from tiktoken import Encoding
        byte, self._path = _byte_of(), path
        self._added = [token["content"] for token in tokenizer["added_tokens"]]
        ranks = {bytes(map(byte.__getitem__, token.removesuffix(WORD_END))) + b" " * token.endswith(WORD_END): rank
                 for token, rank in tokenizer["model"]["vocab"].items() if token not in self._added}
        self._parts = Encoding("word ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _words(self) -> WordIds:
        return WordIds(self._path)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for NULL."""
        if not text:
            return b""
        if NOT_LATIN.search(text) or any(token in text for token in self._added):
            return self._words.encode(text)
        parts = BESIDE_WORDS.sub(r" \g<0> ", text.lower()).split()
        if max(map(len, parts), default=0) > LONGEST_PART:
            return self._words.encode(text)
        return self._parts.encode_to_numpy(" ".join(parts) + " ").astype("<u4", copy=False).tobytes() if parts else b""


def _marks_word_ends(tokenizer: dict) -> bool:
    """Whether a tokenizer file describes byte pairs joined in order within the parts that ``WordEndIds`` makes."""
    model, steps = tokenizer["model"], (tokenizer["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (tokenizer["normalizer"] == WORD_END_NORMALIZER and model["type"] == "BPE"
            and model.get("end_of_word_suffix") == WORD_END
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and (steps[0]["pattern"], steps[0]["behavior"], steps[0]["invert"]) == ({"Regex": WORD_END_PARTS}, "Removed", True)
            and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"] and _joined_in_order(model))


def _joined_in_order(model: dict) -> bool:
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    joined = [model["vocab"]["".join(pair)] for pair in pairs]
    return joined == sorted(set(joined))


def _is_ranked(tokenizer: dict) -> bool:
    """Whether a tokenizer file describes plain byte pairs numbered in the order in which they are joined."""
    model, splitter = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
    if (tokenizer["normalizer"], splitter.get("type"), splitter.get("add_prefix_space"), model["type"]) != (
            None, "ByteLevel", False, "BPE"):
        return False
    return _joined_in_order(model)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds | BytePairIds | WordEndIds:
    """The encoder of this worker process for one tokenizer file."""
    tokenizer = json.loads(Path(path).read_text())
    if _marks_word_ends(tokenizer):
        return WordEndIds(path, tokenizer)
    return BytePairIds(path, tokenizer["model"]["vocab"]) if _is_ranked(tokenizer) else WordIds(path)
