"""Tokenizer loading and the byte-to-Unicode mapping used by byte-level vocabularies."""

import base64
import json
import os
from pathlib import Path

from tokenizers import Tokenizer, decoders, models, pre_tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def load_tokenizer_json(path: str) -> str:
    """Load a tokenizer as a JSON string from a JSON file or a `.tiktoken` ranks file.

    Only the driver needs the file. Its contents, a few megabytes, are sent to the executors.
    """
    content = Path(path).read_text(encoding="utf-8")
    return (
        _build_tokenizer_from_ranks(content).to_str()
        if path.endswith(".tiktoken")
        else content
    )


def bytes_to_unicode() -> list[str]:
    """Map printable bytes to their own character and the rest to code points from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level tokenizer, indexed by token ID."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            "Only a byte-level tokenizer that leaves texts unchanged can be reversed"
        )
    char_to_byte = {
        character: byte for byte, character in enumerate(bytes_to_unicode())
    }
    id_to_bytes = {
        token_id: bytes(char_to_byte[character] for character in token)
        for token, token_id in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        added["id"]: added["content"].encode() for added in config["added_tokens"]
    }
    return [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]


def _build_tokenizer_from_ranks(content: str) -> Tokenizer:
    """Build a BPE tokenizer that merges any pair forming a vocabulary token, lowest rank first."""
    entries = map(str.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    byte_to_char = bytes_to_unicode()
    vocabulary = {
        "".join(byte_to_char[b] for b in token): rank for token, rank in ranks.items()
    }
    merges = [
        (token[:split_pos], token[split_pos:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split_pos in range(1, len(token))
        if token[:split_pos] in vocabulary and token[split_pos:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer
