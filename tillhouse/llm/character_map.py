"""Apply the precompiled character map of a SentencePiece normaliser, such as NFKC, by longest match.

The tokenizers library can also load these maps, but it replaces an entire grapheme using the rule for
its prefix. This drops characters, such as an accent after a ligature or a full-width letter.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator

import numpy as np


class CharacterMap:
    """Normalises text left to right using the longest matching rule, leaving ``protected`` strings unchanged."""

    def __init__(self, charsmap: bytes, protected: Collection[str] = ()):
        self._rules = rules = dict(_rules(charsmap))
        single_char = _character_class_pattern(key for key in rules if len(key) == 1)
        first_char = _character_class_pattern(key[0] for key in rules)
        next_char = _character_class_pattern("".join(key[1:] for key in rules))
        protected_pattern = "|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        ) or _character_class_pattern("")
        max_key_length = max(map(len, rules), default=1)
        self._candidates = re.compile(
            f"({protected_pattern})|{first_char}{next_char}{{1,{max_key_length}}}|{single_char}"
        )

    def apply(self, text: str) -> str:
        parts, position = [], 0
        while match := self._candidates.search(text, position):
            key = match[0]
            while not match[1] and len(key) > 1 and key not in self._rules:
                key = key[:-1]
            parts += [
                text[position : match.start()],
                match[1] or self._rules.get(key, key),
            ]
            position = match.start() + len(key)
        return "".join([*parts, text[position:]])


def _character_class_pattern(characters: Iterable[str]) -> str:
    """Build a regex character class, or a pattern that never matches if ``characters`` is empty."""
    escaped = re.escape("".join(sorted(set(characters))))
    return f"[{escaped}]" if escaped else "(?!)"


def _rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield (key, replacement) pairs. The binary layout is: trie size, double-array trie, replacement strings."""
    trie_size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).tolist()
    replacements = charsmap[4 + trie_size :]
    # Each unit stores its label byte in bits 0-7, an end-of-key flag in bit 8, and its child offset
    # from bit 9 up. If bit 31 is set, it stores the offset of a replacement string instead.
    children = defaultdict(list)
    for index, unit in enumerate(units):
        if not unit >> 31 and (byte := unit & 0xFF):
            children[index ^ byte].append((index, bytes([byte])))
    stack = [(0, b"")]
    while stack:
        index, key = stack.pop()
        unit = units[index]
        child_base = index ^ (unit >> 10 << (8 if unit & 0x200 else 0))
        if unit & 0x100:
            start = units[child_base] & 0x7FFFFFFF
            yield key.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [(child, key + byte) for child, byte in children[child_base]]
