"""Weighted lexicon matching with Aho-Corasick, on text normalised to undo obfuscation."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

STEM_WILDCARD = "*"
# Smoothing term added to the word count when computing match density, so that one match in three
# words does not weigh a hundred times more than one in three hundred.
LENGTH_PRIOR = 20

# Cyrillic, Greek and Latin homoglyphs of ASCII letters, plus leetspeak digits.
# The digit 1 can mean either i or l, so both letters are normalised to i.
HOMOGLYPHS = {
    "a": "АаΑαɑ4",
    "b": "ВвьΒβ8",
    "c": "Ссϲ",
    "d": "ԁđ",
    "e": "ЕеєΕε3",
    "g": "ɡ9",
    "h": "НнһΗ",
    "i": "ІіӏΙιıłlL1",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "пΝη",
    "o": "ОоΟοσø0",
    "p": "РрΡρ",
    "r": "г",
    "s": "Ѕѕ5",
    "t": "ТтΤτ7",
    "u": "υμ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
# Symbols substituted for letters. They may also be punctuation, so both variants are matched.
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}

_HOMOGLYPH_TO_LETTER = {
    char: letter for letter, chars in HOMOGLYPHS.items() for char in chars
}
_NUMBER = re.compile(r"[0-9](?<![\w@$!][0-9])[0-9]*+(?![\w@$])")
_SYMBOL_IN_WORD = re.compile(r"[@$!](?=\w)|\$(?<=\w\$)\$(?!\$)")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, with exception phrases that suppress matches inside them.

    A term ending in ``*`` is a prefix match. ``limit`` is the density (weight per word) at which a
    text scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    limit: float = 0.005

    def score(self, density: float) -> float:
        """Convert a density (weight per word) to a score between 0 and 1."""
        return density**2 / (density**2 + self.limit**2)


class _NormalisationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __init__(self, form: str) -> None:
        self.form = form

    def __missing__(self, code_point: int) -> str:
        normalised = unicodedata.normalize(
            self.form, _HOMOGLYPH_TO_LETTER.get(chr(code_point), chr(code_point))
        )
        visible = [
            c for c in normalised if unicodedata.category(c) not in ("Mn", "Me", "Cf")
        ]
        letters = "".join(_HOMOGLYPH_TO_LETTER.get(c) or c.lower() for c in visible)
        self[code_point] = "".join(
            c if unicodedata.category(c)[0] in "LMN" else " " for c in letters
        )
        return self[code_point]


_WITH_ACCENTS = _NormalisationTable("NFKC")
_WITHOUT_ACCENTS = _NormalisationTable("NFKD")


def normalise_words(text: str) -> list[str]:
    """Split text into lowercase words, normalising homoglyphs and leetspeak digits.

    Invisible characters are removed. Standalone numbers are not treated as leetspeak and all map
    to the same token.
    """
    return (
        _NUMBER.sub("2", unicodedata.normalize("NFC", text))
        .translate(_WITH_ACCENTS)
        .split()
    )


def normalised_variants(text: str) -> Iterator[list[str]]:
    """Yield the normalised words and, if needed, an unaccented variant with symbols as letters."""
    yield normalise_words(text)
    substituted, n_substitutions = _SYMBOL_IN_WORD.subn(_symbols_to_letters, text)
    if n_substitutions or not text.isascii():
        yield _NUMBER.sub("2", substituted).translate(_WITHOUT_ACCENTS).split()


class LexiconMatcher:
    """A lexicon compiled into an Aho-Corasick automaton that matches all entries in one pass."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        weighted_terms = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *weighted_terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := normalise_words(term):
                key = (
                    " "
                    + " ".join(words)
                    + ("" if term.endswith(STEM_WILDCARD) else " ")
                )
                self._automaton.add_word(key, (len(key), weight))
        self._automaton.make_automaton()

    def measure(self, text: str) -> tuple[float, int]:
        """Return the match density and match count of the text's highest-scoring variant."""
        return max(map(self._measure_words, normalised_variants(text)))

    def _measure_words(self, words: list[str]) -> tuple[float, int]:
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = sorted(
            (end + 1 - length, weight is not None, end, weight)
            for end, (length, weight) in matches
        )
        exception_end, max_weight_by_start = -1, {}
        for start, is_term, end, weight in spans:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                max_weight_by_start[start] = max(
                    max_weight_by_start.get(start, 0.0), weight
                )
        return sum(max_weight_by_start.values()) / (len(words) + LENGTH_PRIOR), len(
            max_weight_by_start
        )


def _symbols_to_letters(signs: re.Match) -> str:
    return "".join(SYMBOL_TO_LETTER[symbol] for symbol in signs[0])


def _weighted_terms(weight: float, terms: str) -> dict[str, float]:
    return {term.strip(): weight for term in terms.split(",")}


# Common abusive English terms, weighted by how rarely they are benign. Other abuse is learned from
# labelled data.
ENGLISH_ABUSE = Lexicon(
    weights={
        **_weighted_terms(
            2.0, "kill yourself, hope you die, piece of shit, waste of oxygen, fuck you"
        ),
        **_weighted_terms(
            1.0, "idiot*, moron*, imbecile*, cretin*, scum, scumbag*, asshole*, bitch*"
        ),
        **_weighted_terms(
            1.0,
            "fuck*, motherfuck*, dumbass*, dickhead*, douchebag*, shithead*, wanker*",
        ),
        **_weighted_terms(
            0.7, "stupid, loser, losers, pathetic, bastard, bastards, subhuman, shut up"
        ),
        **_weighted_terms(
            0.5, "worthless, disgusting, dumb, jerk, shit, bullshit, vermin, lowlife*"
        ),
        **_weighted_terms(
            0.3, "trash, garbage, clown, clowns, freak, fool, creep, filth, hate you"
        ),
    },
    exceptions=(
        *("trash can", "trash bag", "trash bin", "take out the trash", "move to trash"),
        *("garbage can", "garbage truck", "garbage collection", "garbage collector"),
        *(
            "clown fish",
            "circus clown",
            "pond scum",
            "soap scum",
            "idiot proof",
            "idiot savant",
        ),
        *(
            "keep it simple stupid",
            "dumb terminal",
            "dumb luck",
            "jerk chicken",
            "knee jerk",
        ),
        *(
            "freak accident",
            "april fool",
            "scope creep",
            "pathetic fallacy",
            "losers bracket",
        ),
    ),
)
