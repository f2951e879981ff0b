"""Regex-based text splitting that is consistent with the Unicode version used by tokenizer libraries.

The ``regex`` package adopts new Unicode versions long before the regex engines in ``tiktoken`` and ``tokenizers``
do. Those engines treat a newly added letter as an unassigned code point that ends a word, and token IDs must not
depend on which of the three libraries split the text.
"""

from __future__ import annotations

import sys
from functools import cached_property

import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

# A Unicode noncharacter, guaranteed never to be assigned.
_UNASSIGNED = 0xFFFF


class RegexSplitter:
    """Finds all matches of a pattern, treating characters unknown to ``tokenizers`` as unassigned."""

    def __init__(self, pattern: str):
        self.pattern = pattern
        self._compiled = regex.compile(pattern)
        if self._compiled.groups:
            raise ValueError("the split pattern must not have capturing groups")
        assigned_chars = regex.sub(
            r"[\p{Cn}\p{Cs}\p{Co}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
        )
        self._newer = Replace(Regex(r"\P{Cn}+"), "").normalize_str(assigned_chars)

    def __call__(self, text: str) -> list[str]:
        masked_text = text if text.isascii() else text.translate(self._stand_ins)
        if masked_text == text:
            return self._compiled.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._compiled.finditer(masked_text)
        ]

    @cached_property
    def _stand_ins(self) -> str:
        """Translation table masking unknown characters. It ends at the last one; higher code points pass through."""
        table = list(range(ord(max(self._newer, default="\0")) + 1))
        for char in self._newer:
            table[ord(char)] = _UNASSIGNED
        return "".join(map(chr, table))
