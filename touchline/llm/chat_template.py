"""Render chat turns as delimited text and parse them back."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

# Opening and closing turn delimiters for each role.
TURN_DELIMITERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}

# Any other role is written out by name, with delimiters before the role, before the text and after the text.
NAMED_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that escapes delimiters so message text cannot inject or terminate a turn.

    A delimiter in the text is escaped with a backslash after its first character, as in `<\\/s>`. If it
    already has backslashes there, one more is added, so escaping round-trips exactly. All other text is
    unchanged. Delimiters must be bracketed, with no inner brackets, so that they cannot overlap.
    """

    turn_marks: Mapping[str, tuple[str, str]] = field(
        default_factory=TURN_DELIMITERS.copy
    )
    trained_role: str = "assistant"

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", delimiter)
            for delimiter in self.marks
        ):
            raise ValueError("marks must be bracketed, like [INST] or </s>")

    @cached_property
    def marks(self) -> tuple[str, ...]:
        return (
            *(delimiter for pair in self.turn_marks.values() for delimiter in pair),
            *NAMED_ROLE_DELIMITERS,
        )

    def escape(self, text: str) -> str:
        return self._mark_like.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self._mark_like.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's prefix, escaped text and suffix."""
        if role in self.turn_marks:
            prefix, suffix = self.turn_marks[role]
            return prefix, self.escape(text), suffix
        role_prefix, text_prefix, suffix = NAMED_ROLE_DELIMITERS
        return (
            f"{role_prefix}{self.escape(role)}{text_prefix}",
            self.escape(text),
            suffix,
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the (role, text) of each turn in the rendered text."""
        role_by_prefix = {prefix: role for role, (prefix, _) in self.turn_marks.items()}
        parts = iter(
            re.split(f"({'|'.join(map(re.escape, self.marks))})", formatted)[1:]
        )
        for delimiter, content in zip(parts, map(self.unescape, parts), strict=True):
            if delimiter == NAMED_ROLE_DELIMITERS[0]:
                role_by_prefix[NAMED_ROLE_DELIMITERS[1]] = content
            elif delimiter in role_by_prefix:
                yield role_by_prefix[delimiter], content

    @cached_property
    def _mark_like(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(delimiter[0])}\\*{re.escape(delimiter[1:])}"
                for delimiter in self.marks
            )
        )
