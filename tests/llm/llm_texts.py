"""Plain versions of token encoding for comparison."""

from __future__ import annotations

from functools import cache


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def reference_ids(path: str, text: str | None) -> list[int]:
    return _tokenizer(path).encode(text or "", add_special_tokens=False).ids
