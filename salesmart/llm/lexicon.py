"""Weighted lexicon matching with Aho-Corasick, on text normalized to undo obfuscated spellings."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np

# Cyrillic and Greek homoglyphs of Latin letters.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁɡıαβεικνορτυχ", "abekmhopctyxsijdgiabeikvoptux"
)
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")
_LEETSPEAK_PATTERN = re.compile("[0-9@$!]+")

# Common insults in English, German, French and Spanish. A trailing * matches any suffix.
INSULTS = (
    *(
        "asshole*",
        "bastard*",
        "bitch*",
        "clown",
        "cretin*",
        "disgusting",
        "dumbass*",
        "fuck*",
        "idiot*",
        "imbecil*",
    ),
    *(
        "kill yourself",
        "loser*",
        "moron*",
        "pathetic",
        "piece of shit",
        "scum*",
        "stupid*",
        "trash",
        "worthless",
    ),
    *("abschaum", "arschloch", "dummkopf", "vollidiot*"),
    *("abruti*", "connard*", "crétin*", "salaud*"),
    *("cabrón", "estúpid*", "gilipollas", "imbécil*"),
)
# Allowlist of harmless phrases that contain one of the terms above.
EXCEPTIONS = (
    *(
        "bastard file",
        "circus clown",
        "clown fish",
        "idiot proof",
        "idiotyp*",
        "pathetic fallacy",
        "pond scum",
    ),
    *(
        "scumbl*",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash bin*",
        "trash can*",
        "trash collect*",
    ),
)

# Defaults before training: the log-odds of a text with no matches, and the increase for one match per 100 words.
PRIOR_BIAS = -5.0
PRIOR_WEIGHT = 8.0
# Added to the word count so that a single match does not dominate the score of a short text.
PADDING_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases that suppress matches, and the bias (log-odds of a text with no matches)."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, PRIOR_WEIGHT)
    )
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = PRIOR_BIAS


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _normalize_code_point(code_point: int) -> int:
    """Map homoglyphs to Latin letters, word separators to a space, and invisible characters to 0."""
    category = unicodedata.category(chr(code_point))
    if category == "Cf" or 0x300 <= code_point < 0x370:
        return 0
    return _HOMOGLYPHS.get(code_point, code_point) if category[0] in "LMN" else ord(" ")


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits next to a letter and symbols before one. Standalone numbers and trailing symbols are not decoded."""
    prev_char = run.string[run.start() - 1 : run.start()]
    next_char = run.string[run.end() : run.end() + 1]
    if next_char.isalpha():
        encoded = run[0] if prev_char.isalpha() else run[0].lstrip("!")
        return encoded.translate(_LEETSPEAK_TABLE).rjust(len(run[0]))
    return (
        run[0].rstrip("@$!").translate(_LEETSPEAK_TABLE).ljust(len(run[0]))
        if prev_char.isalpha()
        else run[0]
    )


class TextNormalizer:
    """Normalizes text to lowercase, deobfuscated words with a single space before and after each."""

    def __init__(self):
        self._codes = np.array(
            [_normalize_code_point(code_point) for code_point in range(1 << 16)],
            np.uint16,
        )

    def __call__(self, text: str) -> str:
        text = _LEETSPEAK_PATTERN.sub(
            _decode_leetspeak, f" {unicodedata.normalize('NFKC', text).lower()} "
        )
        code_units = self._codes.take(
            np.frombuffer(text.encode("utf-16-le"), np.uint16)
        )
        code_units = code_units[code_units != 0]
        is_word_char = code_units != ord(" ")
        return " " + code_units[1:][
            is_word_char[1:] | is_word_char[:-1]
        ].tobytes().decode("utf-16-le")


class LexiconMatcher:
    """A lexicon compiled into one Aho-Corasick automaton. Term ids follow the order of ``lexicon.weights``."""

    _EXCEPTION = -1

    def __init__(self, lexicon: Lexicon):
        self._fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        entries = [
            *enumerate(lexicon.weights),
            *((self._EXCEPTION, phrase) for phrase in lexicon.exceptions),
        ]
        patterns = {
            self._fold(term)[: -1 if term.endswith("*") else None]: term_id
            for term_id, term in entries
        }
        # The digit 1 is normalized to "i" but can also represent "l", so register both spellings.
        for pattern, term_id in (
            {
                pattern.replace("l", "i"): term_id
                for pattern, term_id in patterns.items()
            }
            | patterns
        ).items():
            if pattern.strip():
                self._automaton.add_word(
                    pattern, (term_id, len(pattern), len(pattern.rstrip()))
                )
        self._automaton.make_automaton()

    def densities(self, text: str) -> dict[int, float]:
        """Return each term's matches per 100 words. If several terms start at the same word, only the longest counts."""
        normalized = self._fold(text)
        raw_matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        matches = sorted(
            (end + 1 - length, -length, term_id, trimmed_length)
            for end, (term_id, length, trimmed_length) in raw_matches
        )
        term_counts = Counter()
        prev_start = -1
        exception_end = 0
        for start, _, term_id, trimmed_length in matches:
            if term_id == self._EXCEPTION:
                exception_end = max(exception_end, start + trimmed_length)
            elif start != prev_start and start + trimmed_length > exception_end:
                term_counts[term_id] += 1
            prev_start = start
        num_words = normalized.count(" ") - 1
        return {
            term_id: 100 * count / (num_words + PADDING_WORDS)
            for term_id, count in term_counts.items()
        }
