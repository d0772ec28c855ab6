"""High-recall patterns that propose spans of personal data, and the features of each proposal. All of it is SQL.

The patterns never step back over an unbounded run, so their time is linear in the text, and a very long run of digits
or labels cannot overflow the stack of the JVM's matcher.
"""

from __future__ import annotations

from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")

_CONTEXT_CHARACTERS = 32
_PREFIX_SUM_BLOCK_SIZE = 128


def let(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and then ``body``, in which ``name`` stands for it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_chars_sql(characters: str) -> str:
    return f"length(regexp_replace(value, r'[^{characters}]+', ''))"


def _has_digits_sql(least: int, most: int) -> str:
    return f"array_contains(sequence({least}, {most}), {_count_chars_sql('0-9')})"


_DIGITS_SQL = "regexp_replace(value, '[^0-9]+', '')"
_LUHN_TERMS_SQL = f"transform(split(reverse({_DIGITS_SQL}), ''), (digit, place) -> int(digit) * (1 + place % 2))"
_LUHN_CHECK_SQL = f"aggregate({_LUHN_TERMS_SQL}, 0, (total, term) -> total + term - if(term > 9, 9, 0)) % 10 = 0"
_OCTETS_CHECK_SQL = r"forall(split(value, r'\.'), part -> part RLIKE r'^0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$')"
_MOD_97_CHECK_SQL = (
    "aggregate(split(replace(concat(substring(value, 5), left(value, 4)), ' '), ''), 0,"
    " (rest, sign) -> (rest * if(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97) = 1"
)


class CandidateGenerator(NamedTuple):
    """Proposes the leftmost, non-overlapping matches of ``pattern`` in texts that hold one of the ``clues``.

    A match for which the SQL condition ``proof`` holds is personal data whatever its context. The proven matches of the
    ``base`` generators are the base spans.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = tuple("0123456789")
    proof: str = "false"
    base: bool = False


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues=("@",),
        proof="true",
        base=True,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        proof=_OCTETS_CHECK_SQL,
        base=True,
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        proof=f"if({_has_digits_sql(14, 19)}, {_LUHN_CHECK_SQL}, false)",
        base=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clues=("+",),
        proof=_has_digits_sql(10, 15),
        base=True,
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at | @ )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        clues=("[at]", "(at)", " @ ", " dot "),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        clues=(":",),
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?![\w-])",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        proof=_MOD_97_CHECK_SQL,
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
)

# Words that announce personal data, and words that announce other numbers and codes.
_PII_KEYWORDS = (
    "account|amex|api|bearer|call|card|carte|client|contact|e-?mail|fax|host|iban|ip|karte|key|mastercard|mobile"
    "|password|phone|reach|secret|security|server|ssn|tarjeta|tel|telefon|token|visa|write"
)
_NON_PII_KEYWORDS = (
    "barcode|build|checksum|commit|date|dated|digest|invoice|isbn|item|order|part|population|release|sha|sku|ticket"
    "|time|timestamp|total|tracking|version"
)
_UNITS = "bytes|dollars|eur|euros|km|ms|people|units|usd"

FEATURES = {
    "characters": "length(value)",
    "digits": _count_chars_sql("0-9"),
    "letters": _count_chars_sql("A-Za-z"),
    "capitals": _count_chars_sql("A-Z"),
    "dots": _count_chars_sql("."),
    "colons": _count_chars_sql(":"),
    "dashes": _count_chars_sql("/-"),
    "spaces": _count_chars_sql(" "),
    "brackets": _count_chars_sql(r"()\[\]"),
    "first_group": "length(regexp_extract(value, '[0-9A-Za-z]+', 0))",
    "leading_zero": "int(startswith(value, '0'))",
    "personal_cue": rf"int(before RLIKE r'(?i)(?<![a-z])({_PII_KEYWORDS})(?![a-z])')",
    "impersonal_cue": rf"int(before RLIKE r'(?i)(?<![a-z])({_NON_PII_KEYWORDS})(?![a-z])')",
    "unit_follows": rf"int(after RLIKE r'(?i)^ ?({_UNITS})\b')",
    "continues_before": r"int(before RLIKE r'([\w+/]|[0-9)][ .-]?\(?)\z')",
    "continues_after": r"int(after RLIKE r'^(\w|\)?[ .-]?[0-9])')",
}


def _running_totals_sql(numbers: str) -> str:
    """The running totals of an array variable, taken in blocks because appending to one long array is quadratic."""
    size = _PREFIX_SUM_BLOCK_SIZE

    def total(first: str, count: str, start: str) -> str:
        return f"aggregate(slice({numbers}, {first} + 1, {count}), {start}, (total, number) -> total + number)"

    block_total = total(f"block * {size}", str(size), "totals[block]")
    blocks = f"sequence(0, int(size({numbers}) DIV {size}))"
    before = f"aggregate({blocks}, array(0L), (totals, block) -> concat(totals, array({block_total})))"
    within = total(
        f"place - place % {size}",
        f"place % {size} + 1",
        f"earlier[int(place DIV {size})]",
    )
    return let("earlier", before, f"transform({numbers}, (unused, place) -> {within})")


def candidates_sql(generator: CandidateGenerator, text: str) -> str:
    """SQL for the generator's proposals in a text: an array of ``start``, ``end``, ``proven`` and ``features``.

    Offsets count code points. They are summed from the lengths of the matches and of the gaps between them, which also
    give the context, so the text is never searched for a position.
    """
    fields = (
        "'start', ends[number] - length(value), 'end', ends[number],"
        f" 'proven', {generator.proof}, 'features', array({', '.join(FEATURES.values())})"
    )
    one = let(
        "after",
        f"left(gaps[number + 1], {_CONTEXT_CHARACTERS})",
        f"named_struct({fields})",
    )
    one = let("before", f"substring(gaps[number], -{_CONTEXT_CHARACTERS})", one)
    placed = let(
        "ends",
        _running_totals_sql("steps"),
        f"transform(matches, (value, number) -> {one})",
    )
    placed = let(
        "steps",
        "transform(matches, (value, number) -> length(gaps[number]) + length(value))",
        placed,
    )
    placed = let(
        "gaps",
        f"if(size(matches) > 0, split({text}, r'{generator.pattern}', -1), NULL)",
        placed,
    )
    found = let(
        "matches", f"regexp_extract_all({text}, r'{generator.pattern}', 0)", placed
    )
    has_clue = " OR ".join(f"contains({text}, '{clue}')" for clue in generator.clues)
    return f"if({has_clue}, {found}, array())"
