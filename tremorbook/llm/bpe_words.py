"""Pre-tokenisation: split texts into the words that a byte-level BPE tokenizer merges separately.

The ``tokenizers`` normaliser and pre-tokenizer track offsets, which makes them several times slower
than the same steps on plain strings. However, the two implementations may use different Unicode
versions. Each character is therefore checked against both when first seen, and any text containing
a character on which they disagree falls back to ``tokenizers``.
"""

import json
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

from tremorbook.llm.bpe_merges import spelled_bytes

# Marks a word as a special token. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_PREFIX = b"\xfe"

# Default split pattern for byte-level tokenizers that do not define their own.
_GPT2_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class _FallbackRequired(Exception):
    """Raised when the fast path cannot handle a text and ``tokenizers`` must be used instead."""


def _steps(section: dict | None, children_key: str) -> list[dict]:
    if section and section["type"] == "Sequence":
        return [
            step
            for child in section[children_key]
            for step in _steps(child, children_key)
        ]
    return [section] if section else []


def _require_normalised(form: str, text: str) -> str:
    if not unicodedata.is_normalized(form, text):
        raise _FallbackRequired
    return text


def _unsupported_step(text: str) -> str:
    raise _FallbackRequired


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(_require_normalised, form)
        case {"type": "Lowercase"}:
            # The tokenizer lowercases per character, so it does not apply the final sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"[^\S ]\s*| \s+").sub, " ")
    return _unsupported_step


def _build_splitter(steps: list[dict]) -> Callable[[str], list[str]]:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_GPT2_SPLIT_PATTERN).findall
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return regex.compile(pattern).findall
    if not any(step["type"] == "ByteLevel" for step in steps):
        raise ValueError("Needs a tokenizer that works on bytes")
    return _unsupported_step


class WordSplitter:
    """Splits a text into words.

    Each special token becomes a separate word, as bytes prefixed with ``SPECIAL_TOKEN_PREFIX``.
    """

    def __init__(self, config: dict):
        added_tokens = config["added_tokens"]
        unsupported = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[option] for token in added_tokens for option in unsupported):
            raise ValueError(f"Needs added tokens without {', '.join(unsupported)}")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._normalisers = [
            *map(_build_normaliser, _steps(config["normalizer"], "normalizers"))
        ]
        self._split = _build_splitter(_steps(config["pre_tokenizer"], "pretokenizers"))
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._own = Tokenizer.from_str(json.dumps({**config, **empty_model}))
        self._met: set[str] = set()
        self._doubtful: set[str] = set()

    def __call__(self, text: str) -> list[str | bytes]:
        words = []
        for i, segment in enumerate(self._specials.split(text)):
            words += (
                [SPECIAL_TOKEN_PREFIX + segment.encode()]
                if i % 2
                else self._words(segment)
            )
        return words

    def _words(self, text: str) -> list[str] | list[bytes]:
        chars = set(text)
        if unseen_chars := chars - self._met:
            self._doubtful.update(filter(self._is_doubtful, unseen_chars))
            self._met |= unseen_chars
        try:
            return (
                self._exactly(text) if chars & self._doubtful else self._quickly(text)
            )
        except _FallbackRequired:
            return self._exactly(text)

    def _is_doubtful(self, char: str) -> bool:
        probe = char.join(["", " q", "q 1", "1 .", ". ", "", "'s"])
        try:
            matches_reference = [
                word.encode() for word in self._quickly(probe)
            ] == self._exactly(probe)
        except _FallbackRequired:
            return True
        return not matches_reference or unicodedata.category(char) == "Cn"

    def _quickly(self, text: str) -> list[str]:
        for normalise in self._normalisers:
            text = normalise(text)
        return self._split(text)

    def _exactly(self, text: str) -> list[bytes]:
        if self._own.normalizer is not None:
            text = self._own.normalizer.normalize_str(text)
        return [
            spelled_bytes(word)
            for word, _ in self._own.pre_tokenizer.pre_tokenize_str(text)
        ]
