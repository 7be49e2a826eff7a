"""Chat template for rendering a turn's typed parts as text and parsing that text back.

A turn consists of ``<|im_start|>role``, a newline, the content, ``<|im_end|>`` and another newline.
Every special token starts with ``<|``. Escaping inserts a backslash between those two characters,
even if backslashes are already there, so it prevents special token injection and is reversible.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isfinite
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_PLACEHOLDER_PATTERN = re.compile("|".join(map(re.escape, PLACEHOLDERS.values())))


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn, with attachment placeholders removed."""
    for role, content in _TURN_PATTERN.findall(formatted):
        yield unquote(role), "".join(map(unescape, _PLACEHOLDER_PATTERN.split(content)))


@dataclass(frozen=True)
class AttachmentTokenRates:
    """Rates for computing how many tokens a model's encoders produce for each attachment type.

    Images with more than ``max_image_tokens`` patches are assumed to be downscaled to that limit.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    audio_tokens_per_second: float = 25
    tokens_per_page: int = 512
    unknown_size_tokens: int = 256


class TurnWriter:
    """Visitor that renders one turn's parts as text. Offsets count code points from ``start``."""

    def __init__(
        self,
        role: str | None,
        trained: bool,
        rates: AttachmentTokenRates,
        start: int = 0,
    ):
        self.trained, self.rates = trained, rates
        self.pieces = []
        self.length = start
        self.unwritten = []
        self.loss_spans, self.attachments = [], []
        self._write(f"{TURN_START}{quote(role or '', safe='')}\n")

    def visit(self, part: dict) -> None:
        """Add a part. Unknown types fall back to document if ``uri`` is set, otherwise to text."""
        fallback = self.visit_text if part["uri"] is None else self.visit_document
        getattr(self, f"visit_{part['type']}", fallback)(part)

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, as a special token could span parts.
        self.unwritten.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        patches_per_side = (
            _positive_or_zero(part[side]) / self.rates.patch_pixels
            for side in ("width", "height")
        )
        columns, rows = map(ceil, patches_per_side)
        num_patches = columns * rows
        max_tokens = self.rates.max_image_tokens
        self._attach(
            "image",
            part,
            min(num_patches, max_tokens),
            downscaled=num_patches > max_tokens,
        )

    def visit_audio(self, part: dict) -> None:
        num_tokens = (
            _positive_or_zero(part["seconds"]) * self.rates.audio_tokens_per_second
        )
        self._attach("audio", part, ceil(num_tokens))

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document",
            part,
            _positive_or_zero(part["pages"]) * self.rates.tokens_per_page,
        )

    def finish(self) -> dict:
        self._flush_text()
        self._write(TURN_END)
        return {
            "text": "".join(self.pieces),
            "loss_spans": self.loss_spans,
            "attachments": self.attachments,
        }

    def _attach(
        self, part_type: str, part: dict, num_tokens: int, downscaled: bool = False
    ) -> None:
        self._flush_text()
        size_fields = {
            "n_tokens": num_tokens or self.rates.unknown_size_tokens,
            "downscaled": downscaled,
        }
        self.attachments.append(
            {
                "offset": self.length,
                "type": part_type,
                "uri": part["uri"],
                **size_fields,
            }
        )
        self._write(PLACEHOLDERS[part_type])

    def _flush_text(self) -> None:
        start = self.length
        self._write(escape("".join(self.unwritten)))
        self.unwritten.clear()
        if self.trained and self.length > start:
            self.loss_spans.append({"start": start, "end": self.length})

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _positive_or_zero(size: float | None) -> float:
    return size if size is not None and isfinite(size) and size > 0 else 0
