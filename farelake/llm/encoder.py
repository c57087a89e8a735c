"""Tokenization of Arrow batches with the tokenizers library.

Words repeat heavily in a corpus, so texts are split at boundaries the tokenizer would use anyway,
each distinct word is encoded once, and Arrow gathers the IDs. The result is identical to encoding
the whole text with the library.
"""

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from farelake.llm.batches import binaries, flatten_bytes

_REMEMBERED_WORDS = 450_000
_MAX_CACHED_WORD_LENGTH = 48

# Tokenizer steps that never cross the boundaries found by `_word_boundary_mask`.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZER_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)


class Encoder:
    """Encodes batches of texts, treating special token strings in the input as ordinary text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._spelling = _build_character_map(self._tokenizer) if self._by_word else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the bounds of each text within them."""
        data, bounds = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[:-1] = _word_boundary_mask(data)
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        words = binaries(data, split_offsets).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._encode_words(unique_words), pa.large_binary()).take(
            words.indices
        )
        packed, word_bounds = flatten_bytes(encoded)
        ids = packed.view(np.intc)
        return ids, word_bounds[np.searchsorted(split_offsets, bounds)] // ids.itemsize

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        # Evict the newest cache entries, since the most frequent words are usually seen first.
        if len(self._known) > _REMEMBERED_WORDS:
            for _ in range(len(self._known) - _REMEMBERED_WORDS * 2 // 3):
                self._known.popitem()
        cache_lookups = zip(words, map(self._known.get, words), strict=True)
        return [
            self._encode_word(word) if ids is None else ids
            for word, ids in cache_lookups
        ]

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._is_plain(text):
            # No splitting is needed, and calling the BPE model directly is several times faster.
            ids = [token.id for token in self._tokenize(text.translate(self._spelling))]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        packed = array("i", ids).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = packed
        return packed


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag a space or newline after a visible character, or punctuation or digit after a letter."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    maybe_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    after_visible = (prev1 > ord(" ")) & ~maybe_space
    # From U+00C0 to U+00FF, all but the multiplication and division signs are letters.
    after_accented = (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    after_letter = ((prev1 >= ord("a")) & (prev1 <= ord("z"))) | after_accented
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct_or_digit = (data >= ord("!")) & (data <= ord("@"))
    return (is_space & after_visible) | (is_punct_or_digit & after_letter)


def _build_character_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each Latin or Cyrillic letter to its pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = filter(str.isalpha, map(chr, [*range(0x180), *range(0x400, 0x460)]))
    words_by_char = {char: pre_tokenize(f"{char}a") for char in [" ", *letters]}
    return {
        ord(char): words[0][:-1]
        for char, words in words_by_char.items()
        if len(words) == 1
    }


def _supports_per_word_encoding(config: dict) -> bool:
    """Check whether splitting at word boundaries is known to produce the same token IDs.

    If not, texts are encoded whole.
    """

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return [] if stage is None else stage.get(steps_key, [stage])

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    other_steps = [*get_steps(config["normalizer"], "normalizers"), *pre_tokenizers[1:]]
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _PRE_TOKENIZER_STEPS)
        and all(matches_any(step, _WORD_LOCAL_STEPS) for step in other_steps)
        and all(token["special"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )
