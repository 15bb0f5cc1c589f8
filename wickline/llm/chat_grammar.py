"""Chat template rendering, escaping and parsing.

    chat  = begin turn*
    turn  = prefix field suffix                   for a role with dedicated delimiters
          | prefix field separator field suffix   for any other role; the first field holds the role name
    field = text without control tokens

Escaping replaces a character with its numeric character reference, such as ``&#91;`` for ``[``.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


class Turn(NamedTuple):
    """A single chat message and its role."""

    role: str
    text: str


class Rendering(NamedTuple):
    """A rendered chat, the character span of each turn's text, and the number of turns that needed escaping."""

    text: str
    spans: list[tuple[int, int]]
    escaped_turns: int


class ChatTemplate:
    """A chat format: a ``begin`` token, delimiters for ``roles``, and fallback delimiters for any ``other`` role."""

    def __init__(
        self,
        begin: str,
        roles: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
    ):
        self.begin = begin
        self.roles = dict(roles)
        self.other = other
        self.controls = sorted(
            {
                begin,
                *other,
                *(token for delimiters in roles.values() for token in delimiters),
            }
        )
        self._role_of = {prefix: role for role, (prefix, _) in roles.items()}
        if len({*self._role_of, other[0]}) <= len(roles) or any(
            a in b for a, b in permutations(self.controls, 2)
        ):
            raise ValueError(
                "each role needs its own opener, and no control string may contain another"
            )
        first_chars = "".join(sorted({token[0] for token in self.controls}))
        if re.search("[&#;0-9]", first_chars):
            raise ValueError(
                "a control string cannot start with a character that escapes are written in"
            )

        control_pattern = "|".join(map(re.escape, self.controls))
        escape_pattern = (
            f"&#({'|'.join(str(ord(char)) for char in f'&{first_chars}')});"
        )
        self._control = re.compile(f"({control_pattern})")
        self._reference = re.compile(escape_pattern)
        # Escape levels, from least to most aggressive: nothing; the first character of each control token; also
        # existing escape sequences; every character that could start either.
        patterns = (
            "(?!)",
            f"(?={control_pattern}).",
            f"(?={control_pattern}|{escape_pattern}).",
            f"[&{re.escape(first_chars)}]",
        )
        self._escaped = [re.compile(pattern, re.DOTALL) for pattern in patterns]

    def render(self, turns: Sequence[Turn]) -> Rendering:
        """Render the turns, raising each turn's escape level until the chat round-trips through ``parse``.

        No control token can span an entire suffix, so a turn that breaks the round trip also fails in isolation.
        All failing turns are therefore found in one pass, and the chat is rendered at most once per escape level.
        """
        levels = [0] * len(turns)
        for _ in self._escaped:
            rendering = self._write(turns, levels)
            if self.parse(rendering.text) == list(turns):
                return rendering
            round_trips = (
                self.parse(self._write([turn], [level]).text)
                for turn, level in zip(turns, levels)
            )
            levels = [
                level + (parsed != [turn])
                for turn, level, parsed in zip(turns, levels, round_trips)
            ]
        raise ValueError(
            "the template's marks do not parse back, however the texts are escaped"
        )

    def parse(self, text: str) -> list[Turn | None]:
        """Parse a rendered chat into turns. A trailing None means the remaining input is malformed."""
        parts = self._control.split(text)
        if parts[:3] != ["", self.begin, ""]:
            return [None]
        turns, start = [], 3
        while start < len(parts):
            role = self._role_of.get(parts[start])
            delimiters = self.other if role is None else self.roles[role]
            end = start + 2 * len(delimiters)
            if parts[start:end:2] != list(delimiters) or parts[end - 1]:
                return [*turns, None]
            fields = map(self.unescape, parts[start + 1 : end - 1 : 2])
            turns.append(Turn(*fields) if role is None else Turn(role, *fields))
            start = end
        return turns

    def unescape(self, field: str) -> str:
        """Decode this template's escape sequences in a field."""
        return self._reference.sub(lambda match: chr(int(match[1])), field)

    def _write(self, turns: Sequence[Turn], levels: Sequence[int]) -> Rendering:
        parts = [self.begin]
        spans = []
        offset = len(self.begin)
        for turn, level in zip(turns, levels):
            role, text = (
                self._escaped[level].sub(lambda match: f"&#{ord(match[0])};", field)
                for field in turn
            )
            prefix, suffix = self.roles.get(turn.role) or (
                self.other[0] + role + self.other[1],
                self.other[2],
            )
            parts += (prefix, text, suffix)
            spans.append((offset + len(prefix), offset + len(prefix) + len(text)))
            offset = spans[-1][1] + len(suffix)
        return Rendering("".join(parts), spans, sum(level > 0 for level in levels))


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)
