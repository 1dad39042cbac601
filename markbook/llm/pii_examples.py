"""Synthetic labelled lines for training the default CRF when no annotated text is available.

Each line has one or two phrases surrounded by random filler. A phrase is an entity in a typical context, or a
hard negative. In a pattern, `#` is a digit, `%` a hexadecimal digit, `*` a letter or digit, `^` a capitalised
word, `~` a word, `&` a month and `$` a street type. No value is taken from real personal data.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from markbook.llm.pii_features import CUE_WORDS, Span

_TITLES = [
    f"{title.title()}{suffix} "
    for title in CUE_WORDS["title"].split()
    for suffix in ("", ".")
]
_SECRET_PREFIXES = [
    f"{name}{sep}"
    for name in CUE_WORDS["secret"].split()
    for sep in (' = "', ": ", "=", " is ", " ")
]
_PASSWORD_PREFIXES = [
    f"{name}{sep}"
    for name in ("password", "passwd", "secret")
    for sep in (' = "', ": ", "=")
]
_CUES_IN_PROSE = [f"{word} " for words in CUE_WORDS.values() for word in words.split()]
_DATES = [
    "19##-0#-1#",
    "1#/0#/19##",
    "2#.0#.20##",
    "# & 19##",
    "1# & 19##",
    "& #, 19##",
    "& 1#, 19##",
]
_PHONES = ["(###) ###-####", "###-###-####", "###.###.####", "(###) ### ####"]
_OBFUSCATED_EMAILS = [
    "~ [at] ~ [dot] com",
    "~.~ (at) ~ (dot) org",
    "~## [at] ~ [dot] ~ [dot] net",
]
_ORDER_NUMBERS = ["#" * 6, "#" * 9, "#" * 10, "#" * 16, "978-#-##-######-#", "AB-####"]

# Each entry is (entity type, possible prefixes, value patterns).
ENTITY_PHRASES = [
    ("person", _TITLES, ["^", "^ ^", "^ ^", "^ ^ ^"]),
    (
        "person",
        ["my name is ", "My name is ", "Name: ", "full name: "],
        ["^", "^ ^", "^ ^"],
    ),
    (
        "address",
        ["", "at ", "to ", "Address: "],
        ["## ^ $", "### ^ $", "#### ^ ^ $", "# ^ $"],
    ),
    (
        "address",
        ["", "at ", "to ", "Address: "],
        ["^ $ #", "^ $ ##", "^ $ ###", "^ ^ $ ##"],
    ),
    (
        "birth_date",
        ["born on ", "born ", "date of birth: ", "DOB: ", "birthday is "],
        _DATES,
    ),
    ("local_phone", ["", "", "call ", "Phone: "], _PHONES),
    (
        "local_phone",
        ["call ", "call me at ", "Tel. ", "mobile: ", "fax "],
        ["0## #### ####", "###-####", "#" * 10],
    ),
    (
        "national_id",
        ["", "SSN ", "SSN: ", "social security number is "],
        ["###-##-####"],
    ),
    ("national_id", ["passport ", "passport number ", "SSN: "], ["#" * 9, "X#######"]),
    (
        "iban",
        ["", "IBAN ", "account "],
        ["DE?? #### #### #### #### ##", "ES??" + "#" * 20, "GB?? TEST #### #### ####"],
    ),
    (
        "ipv6",
        ["", "from ", "host "],
        ["2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%", "2001:db8::%%%", "fe80::%%%%:%%%%:%%"],
    ),
    (
        "secret",
        _SECRET_PREFIXES,
        [
            "#" + "%" * 39,
            "%" * 31 + "#",
            "sk_#" + "*" * 24,
            "*" * 19 + "#",
            "^##*~",
            "~#",
        ],
    ),
    ("secret", _PASSWORD_PREFIXES, ["~", "~~", "~~~", "^^", "~-~-~"]),
    ("spelled_email", ["", "write to "], _OBFUSCATED_EMAILS),
]
HARD_NEGATIVE_PHRASES = [
    (
        ["", "on ", "since ", "published "],
        [*_DATES, "19##", "& 20##", "##:##", "##:##:##", "20##-20##"],
    ),
    (
        ["", "version ", "Version ", "CC BY-NC ", "section "],
        ["#", "#.#", "#.#.#", "v#.##", "###.###.#.###"],
    ),
    (["", "order ", "number ", "ISBN ", "id: "], _ORDER_NUMBERS),
    (
        ["", "", "pages ", "total "],
        [
            "#### #### #### ####",
            "####-####-####-####",
            "###-###",
            "###-####",
            "#,###.##",
        ],
    ),
    (
        ["", "commit ", "checksum ", "sha256 = "],
        ["#" + "%" * 39, "%" * 31 + "#", "%%%%%%#", "~#", "~.##", "^#"],
    ),
    (
        ["", "about ", "+", "in "],
        [
            "## ^",
            "### ^ ^",
            "# ~ way",
            "## ~ st",
            "(19##)",
            "(#) ###",
            "# # ## ###",
            "##",
        ],
    ),
    (
        ["the name of ", "a name. ", "name ", "name, ", "NAME ", "miss ", "# ms. "],
        ["^", "^ ~", "~ ^"],
    ),
    (
        ["the key ", "token ", "call ", "born ", "security ", "secret "],
        ["#", "## ~", "in 19##", "~ ###"],
    ),
    (_CUES_IN_PROSE, ["~", "~ ~", "~, ~", "~. ^"]),
]


def generate_synthetic_lines(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` lines with their ground-truth spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        line, spans = "", []
        for _ in range(rng.randint(1, 2)):
            line += _generate_filler(rng, at_least=1 if line else 0)
            phrase = (
                rng.choice(ENTITY_PHRASES)
                if rng.random() < 0.55
                else (None, *rng.choice(HARD_NEGATIVE_PHRASES))
            )
            entity_type, prefixes, patterns = phrase
            prefix = _fill_pattern(rng.choice(prefixes), rng)
            value = _fill_pattern(rng.choice(patterns), rng)
            line += prefix
            if entity_type:
                spans.append((len(line), len(line) + len(value), entity_type))
            line += (
                value
                + '"' * prefix.count('"')
                + rng.choice([" ", " ", " ", ". ", ", ", "!! ", " | "])
            )
        yield (line + _generate_filler(rng, at_least=0)).rstrip(), spans


def _generate_filler(rng: random.Random, at_least: int) -> str:
    words = rng.choices(
        ["~ ", "~ ", "~ ", "~, ", "~. ^ ", "the ", "of ", "at "],
        k=rng.randint(at_least, 3),
    )
    return _fill_pattern("".join(words), rng)


def _fill_pattern(pattern: str, rng: random.Random) -> str:
    """Fill a pattern's placeholders with random values, replacing `??` with IBAN check digits."""
    choices = {
        "#": string.digits,
        "%": "0123456789abcdef",
        "*": string.ascii_letters + string.digits,
        "&": CUE_WORDS["month"].title().split(),
        "$": CUE_WORDS["street"].title().split(),
    }
    value = ""
    for symbol in pattern:
        if symbol in "^~":
            word = "".join(
                rng.choices(string.ascii_lowercase + "éñü", k=rng.randint(4, 9))
            )
            value += word.title() if symbol == "^" else word
        else:
            value += rng.choice(choices.get(symbol, symbol))
    if "??" in value:
        rotated = (value[4:] + value[:2] + "00").replace(" ", "")
        remainder = int("".join(str(int(char, 36)) for char in rotated)) % 97
        value = value.replace("??", f"{98 - remainder:02}")
    return value
