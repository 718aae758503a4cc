"""Text templates with optional and replaceable regions, compiled into word-level finite automata.

Templates use the SPDX license list markup. Text between ``<<beginOptional>>`` and ``<<endOptional>>`` is optional, and
these regions can be nested. ``<<var;name="...";match="...">>`` matches one of the listed alternatives if ``match`` is
plain words separated by ``|``, and otherwise any text of up to ``MAX_REPLACED_WORDS`` words. All other words are
mandatory.
"""

import re
import string
from collections.abc import Iterable, Iterator, Sequence

MAX_REPLACED_WORDS = 20

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_ALTERNATIVES = re.compile(r'match="([\w |]+)"')
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_ANY_WORD = None


def tokenize(text: bytes) -> list[bytes]:
    """Split UTF-8 text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class Template:
    """A nondeterministic finite automaton (NFA) that accepts the word sequences matching a template."""

    def __init__(self, markup: str):
        self.mandatory: set[bytes] = set()
        # Word transitions (_moves) and epsilon transitions (_skips), indexed by state.
        self._moves: list[list[tuple[bytes | None, int]]] = []
        self._skips: list[list[int]] = []
        state, optional_stack, parts = self._new_state(), [], _MARKUP.split(markup)
        for text, tag, attributes in zip(
            parts[::3], [*parts[1::3], ""], [*parts[2::3], ""], strict=True
        ):
            words = tokenize(text.encode())
            state = self._read(state, words)
            self.mandatory.update(() if optional_stack else words)
            if tag == "beginOptional":
                optional_stack.append(state)
            elif tag == "endOptional":
                if not optional_stack:
                    raise ValueError("An optional region ends that never began")
                state = self._meet([optional_stack.pop(), state])
            elif tag == "var":
                state = self._replaceable(state, attributes)
        if optional_stack or not self.mandatory:
            raise ValueError(
                "A template must end its optional regions and have a mandatory word"
            )
        self._accepting = state
        # Epsilon transitions only lead to later states, so one reverse pass computes every epsilon closure.
        self._reach: dict[int, frozenset[int]] = {}
        for state in reversed(range(len(self._skips))):
            self._reach[state] = frozenset({state}).union(
                *(self._reach[target] for target in self._skips[state])
            )
        self._first_words = {
            word for state in self._reach[0] for word, _ in self._moves[state]
        }

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for the longest match at each position where a match starts."""
        starts_with_wildcard = _ANY_WORD in self._first_words
        for start, word in enumerate(words):
            if (starts_with_wildcard or word in self._first_words) and (
                end := self._longest(words, start)
            ):
                yield start, end

    def _longest(self, words: Sequence[bytes], position: int) -> int | None:
        states, end = self._reach[0], None
        while states and position < len(words):
            matching_labels = (words[position], _ANY_WORD)
            targets = [
                target
                for state in states
                for word, target in self._moves[state]
                if word in matching_labels
            ]
            states, position = (
                frozenset().union(*map(self._reach.get, targets)),
                position + 1,
            )
            end = position if self._accepting in states else end
        return end

    def _new_state(self) -> int:
        self._moves.append([])
        self._skips.append([])
        return len(self._moves) - 1

    def _read(self, state: int, words: Iterable[bytes | None]) -> int:
        for word in words:
            self._moves[state].append((word, state := self._new_state()))
        return state

    def _meet(self, states: list[int]) -> int:
        merge_state = self._new_state()
        for state in states:
            self._skips[state].append(merge_state)
        return merge_state

    def _replaceable(self, state: int, attributes: str) -> int:
        if alternatives := _ALTERNATIVES.search(attributes):
            return self._meet(
                [
                    self._read(state, tokenize(choice.encode()))
                    for choice in alternatives[1].split("|")
                ]
            )
        end_states = [state]
        for _ in range(MAX_REPLACED_WORDS):
            end_states.append(self._read(end_states[-1], [_ANY_WORD]))
        return self._meet(end_states)
