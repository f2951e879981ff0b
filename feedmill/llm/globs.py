"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

``?`` matches any character except ``/``, ``*`` any sequence of those, and ``**`` any sequence including ``/``.
``[a-f0]`` matches a character in the set and ``[!a-f0]`` any other except ``/``. A backslash escapes the next character.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_MASK_BYTES = 64 << 20
_WORDS_PER_BATCH = 1 << 16

Ranges = tuple[tuple[int, int], ...]

_SLASH = ((ord("/"), ord("/")),)
_ANY = ((0, sys.maxunicode),)
_TOKEN = re.compile(
    r"(?P<stars>\*+)|(?P<one>\?)|\[(?P<negated>!?)(?P<set>[^]]+)\]|\\(?P<plain>.)|[^[\\]",
    re.DOTALL,
)


@dataclass
class _State:
    """An NFA state, with the character ranges of its incoming transition and of its self-loop."""

    entered_on: Ranges = ()
    stays_on: Ranges = ()


def escape(text: str) -> str:
    """Escape glob metacharacters so that the result matches ``text`` literally."""
    return re.sub(r"[*?[\\]", r"\\\g<0>", text)


class GlobAutomaton:
    """An NFA for a list of glob patterns, packed contiguously into 64-bit words with one bit per state.

    The transition is ``active = (active << 1) & enters[character] | active & stays[character]``. A pattern's initial
    state has no incoming transition, so no bits carry over from the previous pattern. Characters that no pattern
    distinguishes form an equivalence class and share masks. Total mask size is limited to ``MAX_MASK_BYTES``.
    """

    def __init__(self, patterns: Sequence[str]):
        chains = [_parse_glob(pattern) for pattern in patterns]
        states = [state for chain in chains for state in chain]
        ranges = {
            pair for state in states for pair in (*state.entered_on, *state.stays_on)
        }
        self._class_starts = np.unique(
            [0, *(low for low, _ in ranges), *(high + 1 for _, high in ranges)]
        )
        self._words = len(states) // 64 + 1
        if 2 * 8 * self._words * len(self._class_starts) > MAX_MASK_BYTES:
            raise ValueError(
                f"the masks of these patterns would take more than {MAX_MASK_BYTES} bytes"
            )

        self._enters = self._masks([state.entered_on for state in states])
        self._stays = self._masks([state.stays_on for state in states])
        sizes = np.array([len(chain) for chain in chains], np.int64)
        self._last_states = sizes.cumsum() - 1
        self._initial, self._accepting = self._bits(
            self._last_states - sizes + 1
        ), self._bits(self._last_states)

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1 if none does."""
        longest_first = np.argsort([-len(text) for text in texts])
        matches = np.full(len(texts), -1)
        batch_size = max(_WORDS_PER_BATCH // self._words, 1)
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = self._run([texts[row] for row in rows]) & self._accepting
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word_index]
            lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            matches[rows] = np.where(
                bits != 0, np.searchsorted(self._last_states, lowest_set_bit), -1
            )
        return matches

    def _run(self, texts: list[str]) -> np.ndarray:
        """Return each text's final active states. Texts are scanned in lockstep and must be sorted longest first."""
        lengths = np.array([len(text) for text in texts])
        starts = lengths.cumsum() - lengths
        classes = self._class_of(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        )
        active = np.tile(self._initial, (len(texts), 1))
        for position, num_unfinished in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            previous = active[:num_unfinished]
            char_class = classes[starts[:num_unfinished] + position]
            shifted = previous << 1
            shifted[:, 1:] |= previous[:, :-1] >> 63
            active[:num_unfinished] = (
                shifted & self._enters[char_class] | previous & self._stays[char_class]
            )
        return active

    def _class_of(self, code_points: np.ndarray | tuple[int, int]) -> np.ndarray:
        return np.searchsorted(self._class_starts, code_points, side="right") - 1

    def _masks(self, state_ranges: list[Ranges]) -> np.ndarray:
        masks = np.zeros((len(self._class_starts), self._words), np.uint64)
        for state, ranges in enumerate(state_ranges):
            for first, last in map(self._class_of, ranges):
                masks[first : last + 1, state // 64] |= 1 << state % 64
        return masks

    def _bits(self, states: np.ndarray) -> np.ndarray:
        flags = np.zeros(64 * self._words, bool)
        flags[states] = True
        return np.packbits(flags, bitorder="little").view("<u8")


def _parse_glob(pattern: str) -> list[_State]:
    states, position = [_State()], 0
    while position < len(pattern):
        token = _TOKEN.match(pattern, position)
        if token is None:
            raise ValueError(f"unfinished set or escape in {pattern!r}")
        position = token.end()
        if token["stars"]:
            states[-1].stays_on = (
                _complement_ranges(_SLASH) if token["stars"] == "*" else _ANY
            )
        elif token["one"]:
            states.append(_State(_complement_ranges(_SLASH)))
        elif token["set"]:
            ranges = tuple(
                (ord(low), ord(high or low))
                for low, high in re.findall("(?s)(.)(?:-(.))?", token["set"])
            )
            if any(low > high for low, high in ranges):
                raise ValueError(f"reversed range in {pattern!r}")
            states.append(
                _State(
                    _complement_ranges(ranges + _SLASH) if token["negated"] else ranges
                )
            )
        else:
            code_point = ord(token["plain"] or token[0])
            states.append(_State(((code_point, code_point),)))
    return states


def _complement_ranges(ranges: Ranges) -> Ranges:
    gaps, start = [], 0
    for low, high in sorted(ranges):
        gaps.append((start, low - 1))
        start = max(start, high + 1)
    return tuple(
        (low, high) for low, high in [*gaps, (start, sys.maxunicode)] if low <= high
    )
