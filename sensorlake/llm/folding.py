"""Normalize words obfuscated with homoglyphs, leetspeak or invisible characters."""

import re
import unicodedata

# Lowercase Cyrillic, Greek and other letters that resemble a Latin letter in upper or lower case.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "ηп",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
SUBSTITUTIONS = dict(zip("01345789@$!", "oieastbgasi"))

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SUBSTITUTION_TABLE = str.maketrans(SUBSTITUTIONS)
_SUBSTITUTION_PATTERN = re.compile(f"[{re.escape(''.join(SUBSTITUTIONS))}]+")
_CLAUSE_DELIMITERS = ".,;:!?"
# Combining strokes and accents that did not compose with their base letter.
_COMBINING_MARKS = range(0x300, 0x370)
_EDGE_PUNCTUATION = re.compile(r"!|[@$]{3,}")


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> int | None:
        character = _HOMOGLYPH_TO_LATIN.get(chr(code_point), chr(code_point))
        category = unicodedata.category(character)
        if category == "Cf" or code_point in _COMBINING_MARKS:
            self[code_point] = None
        elif character in _CLAUSE_DELIMITERS:
            self[code_point] = ord("\n")
        else:
            # "1" can stand for "i" or "l", so both must normalize to the same letter.
            self[code_point] = ord(
                character.replace("l", "i") if category[0] in "LMN" else " "
            )
        return self[code_point]


_TRANSLATION_TABLE = _LazyTranslationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase, deobfuscated words, preserving accents and numbers."""
    return _normalize_text(text).split()


def normalize_clauses(text: str) -> list[list[str]]:
    """Return the words of ``normalize_words``, grouped into punctuation-delimited clauses."""
    return [
        words
        for clause in _normalize_text(text).split("\n")
        if (words := clause.split())
    ]


def _normalize_text(text: str) -> str:
    return _SUBSTITUTION_PATTERN.sub(
        _decode_leetspeak, unicodedata.normalize("NFKC", text).lower()
    ).translate(_TRANSLATION_TABLE)


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak only within words. At word boundaries, "!" and runs of symbols are punctuation."""
    text = run.string
    start = run.start()
    end = run.end()
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if not (follows_letter or precedes_letter):
        return run[0]
    symbols = run[0] if follows_letter else " " + run[0].lstrip("!")
    return (
        symbols if precedes_letter else _EDGE_PUNCTUATION.sub(".", symbols)
    ).translate(_SUBSTITUTION_TABLE)
