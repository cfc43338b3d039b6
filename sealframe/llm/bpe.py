"""Byte-pair tokenisers made from the contents of their vocabulary files, so that tasks need no local files."""

from __future__ import annotations

import base64
import os

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_level(ranks: bytes, special: dict[str, int] | None = None):
    """A byte-level tokeniser from lines of a base64 token and its id; ``special`` texts become single ids."""
    import tiktoken

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=special or {})


def pieces(model: bytes):
    """A SentencePiece tokeniser from its model file's content."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)
