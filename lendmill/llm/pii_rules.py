"""PII detection rules: regex patterns that extract candidate spans, and labeling functions that vote on them.

All repetitions are possessive or anchored to the start of a run, so no input can cause catastrophic backtracking or a
stack overflow.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*HIGH_CONFIDENCE_KINDS, "national_id", "secret", "address", "name")

# Gazetteers: common given names, words indicating that a capitalized phrase is not a person, street types, top-level
# domains, and well-known access key prefixes.
GIVEN_NAMES = """
    ahmed alice ana andreas anna anne antonio barbara bob carlos carmen charles claire daniel david elena elizabeth emma
    fatima francisco george hans isabel james jane javier jean jennifer john jorge josé joseph juan julia karl klaus
    laura linda lucía luis manuel maria marie martin mary maría michael michel mohammed nathalie nicolas olivia patricia
    paul peter petra philippe pierre priya richard robert sabine sarah sophie stefan susan thomas ursula wei william
""".split()
NON_PERSON_WORDS = """
    agency association bank committee commons company corporation council department foundation group hotel inc
    institute licence license licensed ltd ministry museum public republic school software states university
""".split()
STREET_WORDS = (
    "avenue boulevard court drive lane place road square street terrace way".split()
)
TOP_LEVEL_DOMAINS = "at au be br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org ru uk us".split()
KEY_PREFIXES = "akia aiza ghp_ glpat- pk_live_ sk- sk_live_ xoxb- xoxp-".split()

# Greetings and titles that precede a name but are not part of it.
SALUTATIONS = "Dear Dr Frau Hello Herr Hi Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM_SQL = f"""aggregate(
    transform(
        split(reverse({_DIGITS_SQL}), ''),
        (digit, place) -> int(if(place % 2 = 1, translate(digit, '0123456789', '0246813579'), digit))),
    0, (total, digit) -> total + digit)"""
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_LOCAL_PART_PATTERN = "[A-Za-z0-9._%+-]"


def _any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


@dataclass(frozen=True)
class PatternDetector:
    """A regex whose leftmost, non-overlapping matches are candidate spans of one ``kind``.

    Attributes:
        needs: A cheap prefilter regex. Text that does not match it cannot match ``pattern``.
        check: A SQL predicate that holds for a valid ``value`` of this kind.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    check: str = "boolean(null)"


# Matches from these detectors that pass validation are always PII, regardless of the labeling function votes.
HIGH_CONFIDENCE_DETECTORS = (
    PatternDetector(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_PATTERN})){_LOCAL_PART_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "true",
    ),
    PatternDetector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check=f"value rlike '^(?:{_OCTET_PATTERN}[.]){{3}}{_OCTET_PATTERN}$'",
    ),
    PatternDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        check=f"length({_DIGITS_SQL}) between 16 and 19 and {_LUHN_SUM_SQL} % 10 = 0",
    ),
    PatternDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=f"length({_DIGITS_SQL}) between 8 and 15",
    ),
)

DETECTORS = (
    *HIGH_CONFIDENCE_DETECTORS,
    PatternDetector(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    PatternDetector(
        "email",
        r"(?i)(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]",
    ),
    PatternDetector(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        check="value not rlike '^(?:000|666|9)|-00-|0000$'",
    ),
    PatternDetector(
        "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+"
    ),
    PatternDetector(
        "address", rf"(?<![0-9.-])[0-9]{{1,5}}+(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}+"
    ),
    PatternDetector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of(SALUTATIONS)} ){_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN})++",
        " ",
    ),
)

# Common formats for each kind. These patterns, like those in the next two mappings, are matched case-insensitively.
COMMON_FORMAT_PATTERNS = {
    "email": r"^[a-z][\w.+-]{0,63}(?:@| ?[\[(]at)",
    "ip": r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
    "card": r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
    "phone": r"^(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[.-])[0-9]{3,4}[ .-][0-9]{4}$",
    "secret": r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$",
}

# Gazetteer patterns for each kind. Card numbers are recognized by the prefixes of the major issuers.
KNOWN_VALUE_PATTERNS = {
    "email": rf"\W{_any_of(TOP_LEVEL_DOMAINS)}$",
    "card": r"^(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[ -]?[0-9]){11,17}$",
    "secret": rf"^{_any_of(KEY_PREFIXES)}",
    "address": rf" {_any_of(STREET_WORDS)}\b",
    "name": rf"\b{_any_of(GIVEN_NAMES)} ",
}

# Keywords shortly before a span that indicate its kind.
CONTEXT_PATTERNS = {
    "email": r"\b(?:e-?mail|contact|write to|mailto)\b",
    "ip": r"\b(?:ip|host|client|login from)\b",
    "card": r"\b(?:card|visa|mastercard|amex|karte|carte|tarjeta)\b",
    "phone": r"\b(?:call|fax|mobile|phone|tel|telefon|téléphone|teléfono)\b",
    "national_id": r"\b(?:ssn|social security|tax id)\b",
    "secret": r"(?:key|token|secret|password|bearer)\W{1,5}$",
    "address": r"\b(?:address|lives? at|ship to)\b",
    "name": rf"\b(?:{_any_of(SALUTATIONS)}\.?|name is|name:|signed,?) $",
}

# Keywords immediately before a span that indicate a non-personal identifier.
NON_PII_CONTEXT_WORDS = "build checksum commit digest hash invoice isbn md5 order release serial sha1 sha256 v version".split()


def build_labeling_functions() -> dict[str, Column]:
    """Build a vote column for each labeling function: 1 for PII, -1 for not PII, 0 to abstain.

    The expressions read a candidate's ``kind`` and ``value``, its validation result (``passes``), and the text
    ``before`` and ``after`` it.
    """
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    is_repetitive = value.rlike(r"^\W*+([0-9])(?:\W*+\1)++$|^(\p{L}++)(?: \2)++$")
    is_non_pii_value = _matches_kind_pattern(
        value, {"name": rf"\b{_any_of(NON_PERSON_WORDS)}\b", "ip": r"^(?:0|127|255)\."}
    )
    has_non_pii_context = before.rlike(
        rf"(?i)\b{_any_of(NON_PII_CONTEXT_WORDS)}\W{{0,4}}$"
    )
    is_partial_token = before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(
        r"^(?:\p{L}|[.,-]?\p{N})"
    )
    return {
        "regex_check": _vote(F.col("passes"), against=~F.col("passes")),
        "regex_layout": _vote(
            _matches_kind_pattern(value, COMMON_FORMAT_PATTERNS), against=is_repetitive
        ),
        "gazetteer": _vote(
            _matches_kind_pattern(value, KNOWN_VALUE_PATTERNS), against=is_non_pii_value
        ),
        "context_words": _vote(
            _matches_kind_pattern(before, CONTEXT_PATTERNS), against=has_non_pii_context
        ),
        "context_edges": _vote(F.lit(False), against=is_partial_token),
    }


def _matches_kind_pattern(text: Column, patterns: Mapping[str, str]) -> Column:
    matches = F.lit(False)
    for kind, pattern in patterns.items():
        matches = F.when(
            F.col("kind") == kind, text.rlike(f"(?iu){pattern}")
        ).otherwise(matches)
    return matches


def _vote(in_favour: Column, against: Column) -> Column:
    return F.when(against, -1).when(in_favour, 1).otherwise(0)
