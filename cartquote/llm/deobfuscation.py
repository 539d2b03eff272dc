"""Transducers that deobfuscate text and map character offsets back to the source."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

# Map Cyrillic and Greek letters, dashes and full stops to their ASCII homoglyphs.
_HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‒–−。",
    "aeopcyxijsdhlABEKMHOPCTXIJS" "aikvopuABEZHIKMNOPTYX" "----.",
)

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGITS["oh"] = "0"

# Digit repeat counts for phrases such as "double five".
_REPEAT_COUNTS = {"double": 2, "doble": 2, "doppel": 2, "triple": 3}

# Latin letters that resemble digits inside a number.
_DIGIT_HOMOGLYPHS = str.maketrans("OoIl", "0011")


class Rewrite(NamedTuple):
    """A span of a transducer's output and the input span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """A substitution rule that replaces each match of ``pattern`` with ``output(match)``."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Rewrite]]:
        """Return the transformed text and the rewrites that changed its length, in order."""
        rewrites, length_delta = [], 0

        def replace_match(match: re.Match) -> str:
            nonlocal length_delta
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + length_delta
                rewrites.append(Rewrite(start, start + len(replacement), *match.span()))
                length_delta += len(replacement) - len(match[0])
            return replacement

        return self.pattern.sub(replace_match, text), rewrites


class DeobfuscatedText:
    """Deobfuscated text with a mapping from its offsets to source offsets."""

    def __init__(self, source: str) -> None:
        self.text, self._steps = source, []
        for transducer in _TRANSDUCERS:
            self.text, rewrites = transducer.apply(self.text)
            self._steps.append(rewrites)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``[start, end)`` of the deobfuscated text to its span in the source."""
        for rewrites in reversed(self._steps):
            start = _find_source_span(rewrites, start)[0]
            end = _find_source_span(rewrites, end - 1)[1]
        return start, end


def _find_source_span(rewrites: list[Rewrite], position: int) -> tuple[int, int]:
    """Return the transducer input span that produced the output character at ``position``."""
    if index := bisect_right(rewrites, position, key=lambda rewrite: rewrite.start):
        last_rewrite = rewrites[index - 1]
        if position < last_rewrite.end:
            return last_rewrite.source_start, last_rewrite.source_end
        position += last_rewrite.source_end - last_rewrite.end
    return position, position + 1


def _normalize_character(char: str) -> str:
    """Normalize a character to ASCII where possible, dropping invisible format characters."""
    if unicodedata.category(char) == "Cf":
        return ""
    if char.isdecimal():
        return str(int(char))
    normalized = unicodedata.normalize("NFKC", char).translate(_HOMOGLYPHS)
    return normalized if normalized.isascii() else char


def _build_alternation(words: list[str]) -> str:
    """Build a regex alternation grouped by first letter to reduce backtracking."""
    initials = sorted({word[0] for word in words})
    return "|".join(
        f"[{initial}{initial.upper()}](?i:{'|'.join(w[1:] for w in words if w[0] == initial)})"
        for initial in initials
    )


def _build_character_transducers() -> tuple[Transducer, Transducer]:
    """Build one transducer for runs of length-preserving replacements and one for the rest."""
    char_class = r"[^\x00-\x9f\xc0-\u024f]"
    chars = re.findall(char_class, "".join(map(chr, range(0x20000))))
    replacements = {
        char: normalized
        for char in chars
        if (normalized := _normalize_character(char)) != char
    }
    translation_table = {
        ord(char): normalized
        for char, normalized in replacements.items()
        if len(normalized) == 1
    }
    length_changing = {
        char: normalized
        for char, normalized in replacements.items()
        if len(normalized) != 1
    }
    length_changing_pattern = f"{char_class}(?<=[{''.join(length_changing)}])"
    return (
        Transducer(
            re.compile(f"{char_class}{char_class}*"),
            lambda match: match[0].translate(translation_table),
        ),
        Transducer(
            re.compile(length_changing_pattern), lambda match: length_changing[match[0]]
        ),
    )


_DIGIT_NAME_PATTERN = _build_alternation(list(_DIGITS))
_AT, _DOT = "at|arroba|arobase", "dot|punkt|punto"
_IN_BRACKETS = r"[\[({<] ?(?i:%s) ?[\])}>]"
_OBFUSCATED_DOT = rf"(?: ?{_IN_BRACKETS % rf'{_DOT}|point|\.'}| (?i:{_DOT}) )"

# After "at", these words start a phrase rather than a domain, as in "at the dot com party".
_DETERMINER = "(?i:the|an|this|that|some|any|every|another) "

# Each alternative consumes one character and checks it with a lookbehind, so the regex engine can
# skip ahead. A bare "at" is common in prose, so it only matches before a name with an obfuscated dot.
_OBFUSCATED_SYMBOLS = re.compile(
    r"[ \t\r\n\[({<](?:"
    r"(?:(?<!\s)|(?<=\s)\s{0,3}+[\[({<])"
    rf" ?(?i:(?P<bracketed_at>{_AT}|@)|{_DOT}|point|\.) ?[\])}}>]\s{{0,4}}+"
    r"|(?=[aAdDpP@])(?<=\w )(?:"
    rf"(?P<bare_at>(?i:{_AT}) (?!{_DETERMINER}\w)(?=[\w.-]{{1,253}}+{_OBFUSCATED_DOT})|@ )"
    rf"|(?i:{_DOT}) )(?=\w)"
    r")"
)

# Between hyphens, match uppercase only, since URLs also join ordinary words with hyphens.
_JOINED_DOT = r"[_-](?:(?<=\w_)(?i:dot)_|(?<=\w-)DOT-)(?=\w)"
_JOINED_AT = rf"[_-](?:(?<=\w_)(?i:at)_|(?<=\w-)AT-)(?=[\w.-]{{1,253}}?{_JOINED_DOT})"

# HTML character references and the percent-encoded forms of "+", "." and "@" in URLs.
_ESCAPE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus);|%(?:2[bBeE]|40)"

_TRANSDUCERS = (
    Transducer(re.compile(_ESCAPE), lambda match: html.unescape(unquote(match[0]))),
    *_build_character_transducers(),
    Transducer(
        re.compile(r"[0-9](?:[ .-][OoIl]{1,3}+(?=[0-9])|[OoIl]{1,3}+(?=[ .-]?[0-9]))"),
        lambda match: match[0].translate(_DIGIT_HOMOGLYPHS),
    ),
    Transducer(
        re.compile(
            rf"\b({_DIGIT_NAME_PATTERN})\b(?:(?:,? |-)(?=(?:{_DIGIT_NAME_PATTERN})\b))?"
        ),
        lambda match: _DIGITS.get(match[1].lower(), match[0]),
    ),
    Transducer(
        re.compile(r"([dDtT](?<!\w.)[oOrR][a-zA-Z]{3,4}+)[ -]([0-9])"),
        lambda match: match[2] * _REPEAT_COUNTS.get(match[1].lower(), 0) or match[0],
    ),
    Transducer(re.compile(r"[pP](?<!\w.)(?i:lus) ?(?=[0-9])"), lambda match: "+"),
    Transducer(re.compile(_JOINED_AT), lambda match: "@"),
    Transducer(re.compile(_JOINED_DOT), lambda match: "."),
    Transducer(
        re.compile(r"@(?<=\w @) [\w-]++(?: \. [a-z0-9-]++)++"),
        lambda match: match[0].replace(" . ", "."),
    ),
    Transducer(
        _OBFUSCATED_SYMBOLS,
        lambda match: "@" if match["bracketed_at"] or match["bare_at"] else ".",
    ),
)
