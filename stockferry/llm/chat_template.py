"""Chat template: typed content parts, a visitor that flattens them, and escaping for special tokens.

A turn is formatted as `<|turn|>role<|body|>content<|end|>` followed by a newline. Each attachment is represented by a
numbered placeholder such as `<|image_1|>`, which the model's input layer later expands to many tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields

TURN = "<|turn|>"
BODY = "<|body|>"
END = "<|end|>\n"
MARKERS_PER_TURN = 3

# Prefixes of this template's special tokens and escape sequences, plus special tokens from other common templates.
CONTROL_STRINGS = (
    "<|",
    "&#",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_CONTROL_START_PATTERN = re.compile(
    "(?=" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")."
)
_ESCAPE_PATTERN = re.compile(r"&#(\d+);")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL
)


def escape(text: str) -> str:
    """Replace the first character of each control string with a numeric character reference."""
    return _CONTROL_START_PATTERN.sub(lambda match: f"&#{ord(match[0])};", text)


def unescape(text: str) -> str:
    """Decode the numeric character references produced by `escape`."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Return the unescaped role and content of each turn. Placeholders are left in the content."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted_text)
    ]


@dataclass(frozen=True)
class PlaceholderExpansion:
    """Settings that determine how many tokens a placeholder expands to (at least one).

    An image uses one token per square patch after downscaling to `max_image_side` pixels. A missing width or height
    defaults to `max_image_side`, a missing duration to `default_seconds` and a missing page count to one page.
    """

    patch_pixels: int = 28
    max_image_side: int = 1344
    tokens_per_second: float = 25
    default_seconds: float = 30
    tokens_per_page: int = 256


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def typed_part(values: Mapping) -> Part:
    """Convert a struct to a typed content part. A null `type` defaults to text; an unknown one raises ValueError."""
    part_class = PART_TYPES.get(values.get("type") or "text")
    if part_class is None:
        raise ValueError(f"unknown type of content part: {values['type']!r}")
    return part_class(*(values.get(field.name) for field in fields(part_class)))


class Flattener:
    """Visitor that accumulates the formatted text and metadata for a sequence of turns.

    Offsets are in code points. `runs` holds the plain-text segments that still need to be tokenized. `fixed_tokens`
    counts everything else: one token per marker, plus the expanded size of each placeholder.
    """

    def __init__(self, expansion: PlaceholderExpansion):
        self.expansion = expansion
        self.pieces = []
        self.runs = []
        self.loss_spans = []
        self.attachments = []
        self.length = self.fixed_tokens = 0
        self._pending, self._trained = [], False

    def add_turn(self, role: str, parts: Iterable[Part], include_in_loss: bool) -> None:
        """Append a turn. If `include_in_loss`, record loss spans for its text, excluding markers and placeholders."""
        self.runs.append(escape(role))
        self._write(TURN + self.runs[-1] + BODY)
        self._trained = include_in_loss
        for part in parts:
            part.accept(self)
        self._write_pending()
        self._write(END)
        self.fixed_tokens += MARKERS_PER_TURN

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a special token could be split across parts.
        self._pending.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        max_side = self.expansion.max_image_side
        sides = [
            _positive_or_default(side, max_side) for side in (part.width, part.height)
        ]
        patches = (
            math.ceil(
                side * max_side / (max(*sides, max_side) * self.expansion.patch_pixels)
            )
            for side in sides
        )
        self._attach("image", part.uri, math.prod(patches))

    def visit_audio(self, part: Audio) -> None:
        seconds = _positive_or_default(part.seconds, self.expansion.default_seconds)
        self._attach(
            "audio", part.uri, math.ceil(seconds * self.expansion.tokens_per_second)
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _positive_or_default(part.pages, 1) * self.expansion.tokens_per_page,
        )

    def _attach(self, part_type: str, uri: str | None, num_tokens: int) -> None:
        self._write_pending()
        start = self.length
        self._write(f"<|{part_type}_{len(self.attachments) + 1}|>")
        self.attachments.append(
            {
                "type": part_type,
                "uri": uri,
                "start": start,
                "end": self.length,
                "tokens": num_tokens,
            }
        )
        self.fixed_tokens += num_tokens

    def _write_pending(self) -> None:
        escaped_text, self._pending = escape("".join(self._pending)), []
        if escaped_text and self._trained:
            self.loss_spans.append(
                {"start": self.length, "end": self.length + len(escaped_text)}
            )
        self.runs.append(escaped_text)
        self._write(escaped_text)

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _positive_or_default(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < math.inf else default
