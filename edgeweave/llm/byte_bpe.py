"""Byte-level BPE files of the tokenizers library, run by tiktoken: the same ids in a fifth of the time."""

from __future__ import annotations

import json

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: printable ones stand for themselves, others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_encoding(path: str, special: bool):
    """The file's encoding and its vocabulary as bytes. With ``special`` the strings of special tokens in a text become those tokens.

    Only plain byte-level BPE is taken: no normalizer, the usual split, and merges in the order of their ids.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content["pre_tokenizer"]
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged) or content["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE")
    letters = byte_letters()
    vocabulary = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
    added = {t["content"]: t["id"] for t in content["added_tokens"]} if special else {}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens=added), vocabulary
