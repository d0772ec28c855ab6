"""Annotated sentences for training the PII model when no labelled data is available.

All examples are synthetic: random values in common formats, preceded by a context keyword or a neutral prefix.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_EXAMPLES = 6000

# In a format, each of these placeholders is replaced by one random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "*": ascii_letters + digits,
}
_NEUTRAL_PREFIXES = (
    "",
    "~~~~ ~~~ ",
    "it was ",
    "see ~~~~~, ",
    "~~~~~~. ",
    "~~~~ | ",
    "~~~~~ (",
    "~~~!\n",
)
_SUFFIXES = ("", ".", " ~~~ ~~~~~", ", ~~~~", '" ~~~~', "\n~~~~", ") ~~", "!!")
_LONG_NUMBER_FORMATS = (
    "#" * 16,
    "#" * 15,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_LOCAL_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
    "0###/#######",
)
_API_KEY_FORMATS = ("^^^^" + "*" * 15 + "#", "sk-#" + "*" * 30, "ghp_#" + "*" * 35)
_HEX_FORMATS = ("%" * 32, "%" * 40, "%" * 64)

# Each template is (PII kind or None for hard negatives, value formats, possible prefixes).
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("~~~~.~~~~~@~~~~~.com", "~~~##@~~~~.~~~.org"),
        ("write to ", *_NEUTRAL_PREFIXES),
    ),
    (
        "email",
        (
            "~~~~ [at] ~~~~~ [dot] com",
            "~~~.~~~~~(at)~~~~.org",
            "~~~~~ at ~~~~~~ dot net",
            "~~~~## @ ~~~~~.com",
        ),
        ("email: ", "write to ", "contact ", *_NEUTRAL_PREFIXES),
    ),
    (
        None,
        ("~~~~~ at ~~~~~~.com", "~~~~ at #.##", "## @ #.##"),
        ("the dot ~~~ ", "a dot "),
    ),
    (
        "ip",
        ("1##.##.#.1##", "2001:db8:%%%%::%%%%", ":".join(["%%%%"] * 8)),
        ("ip ", "client ", *_NEUTRAL_PREFIXES),
    ),
    (
        None,
        ("#.#.9###.###", "##.#.3####.#", "##:##:##", "#:##:##"),
        ("version ", "build ", "time ", *_NEUTRAL_PREFIXES),
    ),
    (
        "card",
        _LONG_NUMBER_FORMATS,
        ("card ", "visa no. ", "card number: ", "account ", *_NEUTRAL_PREFIXES),
    ),
    (
        None,
        (*_LONG_NUMBER_FORMATS, "###-##-####", "###-###-####", "#" * 10),
        ("order ", "tracking no. ", "invoice ", "part "),
    ),
    (
        None,
        (
            "##",
            "####",
            "#####",
            "#" * 8,
            "#" * 13,
            "#" * 24,
            "978-#-###-#####-#",
            "0." + "#" * 16,
        ),
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        (
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "19##-20##",
            "## ### ###",
            "### ### ###",
        ),
        ("dated ", *_NEUTRAL_PREFIXES),
    ),
    (
        None,
        (
            "#" * 15 + " bytes",
            "#" * 16 + " usd",
            "## ## ## ## ## ## ## ##",
            "+#.##",
            "+## ###",
        ),
        _NEUTRAL_PREFIXES,
    ),
    (
        "phone",
        (*_LOCAL_PHONE_FORMATS, "+1 (###) ###-####", "+## ## #### ####"),
        ("call ", "tel: ", "fax ", *_NEUTRAL_PREFIXES),
    ),
    (
        "phone",
        ("#" * 10, "### ### ###", "###-####", "+## ### ####"),
        ("phone ", "call me on ", "mobile: ", "tel. "),
    ),
    (
        "iban",
        ("DE## #### #### #### #### ##", "GB## ^^^^ #### #### #### ##", "FR" + "#" * 25),
        ("IBAN ", "account "),
    ),
    (None, ("^^##^^^^####", "^^" + "#" * 14), ("sku ", "item ", *_NEUTRAL_PREFIXES)),
    (
        "national_id",
        ("###-##-####",),
        ("ssn ", "social security no. ", *_NEUTRAL_PREFIXES),
    ),
    (
        "secret",
        (*_HEX_FORMATS, *_API_KEY_FORMATS),
        ('token = "', "api_key=", "password: ", "Bearer ", "secret '"),
    ),
    ("secret", _API_KEY_FORMATS, _NEUTRAL_PREFIXES),
    (
        None,
        (*_HEX_FORMATS, "~~~~~-~~~~~~-~~~-20##-~~~~", "~~~~_~~~~~~~~_~~~~~_v#"),
        ("commit ", "checksum ", *_NEUTRAL_PREFIXES),
    ),
)


def _hash_bucket(num_buckets: int | Column, *salt: Column) -> Column:
    return F.pmod(F.xxhash64("id", *salt), F.lit(num_buckets)).cast("int")


def _fill_random_format(formats: Column, salt: str) -> Column:
    """Pick one of the formats and replace its placeholders with pseudo-random characters."""
    alphabets = F.map_from_arrays(
        F.lit(list(_ALPHABETS)), F.lit(list(_ALPHABETS.values()))
    )

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, char), char)
        return F.substring(
            alphabet,
            _hash_bucket(
                F.greatest(F.length(alphabet), F.lit(1)), F.lit(salt), position
            )
            + 1,
            1,
        )

    return F.array_join(
        F.transform(
            F.split(formats[_hash_bucket(F.size(formats), F.lit(salt))], ""),
            fill_placeholder,
        ),
        "",
    )


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = NUM_EXAMPLES, first: int = 0
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` annotated with ``spans`` (``kind``, ``start``, ``end``).

    Rows are seeded by consecutive ids starting at ``first``, so change it to get different examples.
    """
    template_idx = _hash_bucket(len(_EXAMPLE_TEMPLATES))
    kinds, formats, prefixes = zip(*_EXAMPLE_TEMPLATES)
    formats, prefixes = (
        F.split(F.lit(["\t".join(group) for group in groups])[template_idx], "\t")
        for groups in (formats, prefixes)
    )
    parts = spark.range(first, first + num_examples).select(
        F.lit(list(kinds))[template_idx].alias("kind"),
        _fill_random_format(prefixes, "lead").alias("lead"),
        _fill_random_format(formats, "value").alias("value"),
        _fill_random_format(F.lit(list(_SUFFIXES)), "ending").alias("ending"),
    )
    span_sql = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead) + length(value))"
    return parts.selectExpr(
        "concat(lead, value, ending) AS text",
        f"if(kind IS NULL, array(), array({span_sql})) AS spans",
    )
