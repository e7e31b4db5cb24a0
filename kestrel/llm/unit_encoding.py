"""Encoding texts with a ``tokenizers`` file, one distinct word at a time.

A byte-level pre-tokenizer always starts a new piece at a space or line end between two non-space
characters, so a text's tokens are those of the units led by these, one after the other. Each worker remembers
what the library's merges gave for the units it has met and runs them only for new ones. Texts
that hold one of the tokenizer's special strings, and tokenizers of another kind, go through the
library's ``encode`` as they are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable

#: Units remembered per worker process; the memory is emptied when it is full.
MAX_UNITS = 1_000_000
#: Marks that always form a piece of their own behind a word.
MARKS = '.,;:!?)"'

_isolated_space = re.compile(r"(?<=\S)(?= \S)")


def byte_letters() -> dict[int, str]:
    """The letter that a byte-level vocabulary writes for each byte: printable Latin-1 characters
    stand for themselves, the other bytes for the code points from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class UnitEncoder:
    """Joins, over the pieces of a text, what ``piece_value`` gives for each piece.

    ``piece_value(piece, letters)`` describes one pre-token, given also in the vocabulary's
    letters; ``text_value(encoding)`` describes a text that the library encoded whole.
    """

    def __init__(self, path: str, piece_value: Callable, text_value: Callable, join: Callable):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.piece_value, self.text_value, self.join, self.known = piece_value, text_value, join, {}
        layout = json.loads(self.tokenizer.to_str())
        before = layout.get("pre_tokenizer") or {}
        self.by_unit = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space")
                        and not any(layout.get(k) for k in ("normalizer", "truncation", "padding")))
        self.special = [token["content"] for token in layout["added_tokens"]]
        self.letters = byte_letters()
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.by_unit else None

    def _piece(self, piece: str):
        return self.piece_value(piece, piece.encode().decode("latin-1").translate(self.letters))

    def _unit(self, unit: str):
        """The value of a unit that no token crosses."""
        word = unit.rstrip(MARKS)
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            marks = unit[len(word):]
            return self.join([self._piece(word), self._piece(marks)]) if marks else self._piece(word)
        return self.join([self._piece(unit[start:end]) for _, (start, end) in self.split(unit)])

    def _text(self, text: str):
        if not text or not self.by_unit or any(s in text for s in self.special):
            return self.text_value(self.tokenizer.encode(text, add_special_tokens=False))
        first, *units = text.replace("\n", " \n").split(" ")
        known = self.known
        values = [known.get(unit) for unit in units]
        plain = bool(first) and not first[-1].isspace()
        if plain and None in values:
            new = [unit for unit, value in zip(units, values) if value is None]
            plain = not any(not unit or unit[-1].isspace() or unit.lstrip("\n")[0].isspace()
                            or unit[:1].isspace() and unit[0] != "\n" for unit in new)
            if plain:
                known.update((unit, self._led(unit)) for unit in dict.fromkeys(new))
                values = [known[unit] for unit in units]
        if not plain:
            return self.join([self._unit(unit) for unit in _isolated_space.split(text)])
        return self.join([self._unit(first), *values])

    def _led(self, unit: str):
        """The value of a unit with the space, or the line end, that leads it."""
        if unit[0] == "\n":
            return self.join([self._piece("\n"), self._unit(unit[1:])])
        return self._unit(" " + unit)

    def encode(self, texts: Iterable[str | None]) -> list:
        """The joined value of every text; null counts as empty text."""
        if len(self.known) > MAX_UNITS:
            self.known.clear()
        return [self._text(text or "") for text in texts]


_loaded: dict = {}


def worker_encoder(kind: str, path: str, make: Callable[[], UnitEncoder]) -> UnitEncoder:
    """One encoder per worker process, kept between the tasks that the process runs."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = make()
    return _loaded[kind, path]
