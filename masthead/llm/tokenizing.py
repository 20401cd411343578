"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import hashlib
import json
import os
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from masthead.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    concat_ranges,
    split_words,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# A task clears its cache of encoded words once it exceeds this many entries.
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 256

# Most words are Latin, Greek or Cyrillic letters with at most one trailing punctuation mark.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_CLOSING_MARKS = ".,;:!?"

# Tokenizer steps that treat each word independently, and pre-tokenizers that also drop whitespace.
_WORD_LOCAL_STEPS = [
    *(
        {"type": kind}
        for kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WHITESPACE_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition that is shipped to the executors with the job."""

    name: str
    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.stem, file.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """A version string made up of the name and a hash of the definition."""
        return f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:8]}"


class Encoder:
    """Encodes texts within a single task, without adding special tokens.

    For many tokenizers, a text's ids are the concatenation of its words' ids. In that case each
    distinct word is encoded once and cached, which is several times faster. Other tokenizers
    encode each text in full.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_word_by_word(self._tokenizer)
        self._spelling = (
            _probe_char_normalization(self._tokenizer) if self._by_word else {}
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Null text has no tokens."""
        if not self._by_word:
            strings = texts.fill_null("").to_pylist()
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings
            ]
            return flatten_lists(
                pa.array(encoded, pa.list_(pa.uint32()))
            ), sizes_to_offsets(list(map(len, encoded)))
        words = split_words(texts)
        cache_indices = self._places_of(words.vocabulary.cast(pa.large_string()))[
            words.codes
        ]
        sizes = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(sizes_to_offsets(self._sizes)[cache_indices], sizes)
        ]
        return ids, sizes_to_offsets(sizes)[words.bounds]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and caching any misses."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_simple = self._are_simple(words.take(misses))
        groups = (misses[is_simple], self._encode_simple), (
            misses[~is_simple],
            self._encode_any,
        )
        for indices, encode_fn in groups:
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._learn(words.take(indices), encode_fn)
        return cache_indices

    def _learn(
        self, words: pa.Array, encode_fn: Callable[[list[str]], tuple[list, list]]
    ) -> None:
        """Encode and cache words. ``encode_fn`` returns flat ids and per-word token counts."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids, sizes = [self._ids], [self._sizes]
        for start in range(0, len(word_list), WORDS_PER_CALL):
            batch_ids, batch_sizes = encode_fn(
                word_list[start : start + WORDS_PER_CALL]
            )
            ids.append(np.array(batch_ids, np.uint32))
            sizes.append(np.array(batch_sizes, np.int64))
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._sizes = np.concatenate(ids), np.concatenate(sizes)

    def _are_simple(self, words: pa.Array) -> np.ndarray:
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        suffixes = pa.array(["", *map(chr, self._spelling)], words.type)
        return pc.is_in(pc.utf8_ltrim(words, letters), suffixes).to_numpy(
            zero_copy_only=False
        )

    def _encode_simple(self, words: list[str]) -> tuple[list, list]:
        """Encode words directly with the model, skipping the slow normalizer and pre-tokenizer."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        sizes = []
        for word in "\n".join(words).translate(self._spelling).split("\n"):
            token_ids = [
                token.id for piece in word.split() for token in tokenize(piece)
            ]
            ids += token_ids
            sizes.append(len(token_ids))
        return ids, sizes

    def _encode_any(self, words: list[str]) -> tuple[list, list]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = Counter(encoding.word_ids)
        return encoding.ids, [sizes[word_index] for word_index in range(len(words))]


def _probe_char_normalization(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from characters to a word-by-word tokenizer's model input.

    The table covers letters that do not split a word, and trailing punctuation that is split off,
    which is prefixed with a space. It is empty if any added token consists only of ``_LETTERS``
    and ``_CLOSING_MARKS``.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        set(token.content) <= {*_LETTERS, *_CLOSING_MARKS} for token in added_tokens
    ):
        return {}
    letter_pieces = {letter: pre_tokenize(f"x{letter}x") for letter in _LETTERS}
    punct_pieces = {mark: pre_tokenize(f"x{mark}") for mark in _CLOSING_MARKS}
    return {
        **{
            ord(letter): pieces[0][1:-1]
            for letter, pieces in letter_pieces.items()
            if len(pieces) == 1
        },
        **{
            ord(mark): f" {pieces[1]}"
            for mark, pieces in punct_pieces.items()
            if len(pieces) == 2
        },
    }


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    def get_steps(stage: object, key: str) -> list[dict]:
        config = json.loads(stage.__getstate__()) if stage is not None else {key: []}
        return config.get(key, [config])

    normalizers = get_steps(tokenizer.normalizer, "normalizers")
    splitter, *remaining_steps = get_steps(
        tokenizer.pre_tokenizer, "pretokenizers"
    ) or [None]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        splitter in _WHITESPACE_PRE_TOKENIZERS
        and all(step in _WORD_LOCAL_STEPS for step in [*normalizers, *remaining_steps])
        and all(token.split() == [token] for token in added_tokens)
    )
