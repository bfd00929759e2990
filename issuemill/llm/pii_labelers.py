"""Labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain.

Each is a column expression over the fields of a candidate. Individual labelers may be noisy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for well-formed values of each kind.
FORMATS = {
    "email": r"^[A-Za-z0-9].*[A-Za-z]{2}$",
    "ip": r"^(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})$",
    "card": r"^[2-6][0-9]{3}([ -]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?$",
    "phone": r"^(?:\+[1-9].*|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4})$",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "address": r"^[1-9]",
}
# Common dummy values entered in place of real data.
PLACEHOLDER_PATTERN = r"^\D?([0-9])(?:\D{0,2}\1){3,18}$|^127\.0\.0\.1$|^123-45-6789$|^1234[ -]?5678|^no-?reply@"

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrea Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Karen Klaus Laura Linda Luis Manuel Maria Marie Mark Mary María Michael Michel
    Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer Garcia García
    González Hernandez Hoffmann Jackson Johnson Jones Lee Leroy Lopez López Martin Martinez Martínez
    Meyer Miller Moore Moreau Müller Petit Pérez Rodriguez Schmidt Schneider Smith Sánchez Taylor
    Thompson Wagner Weber White Williams Wilson
""".split()
# Words that begin sentences, or name organisations, places and documents.
NON_PERSON_WORDS = """
    Airport Avenue Bank City College Commons Company Dear Foundation Hello Hospital Inc Institute
    License Museum Park Public Road School Street The University Version
""".split()
# Mail providers, card issuers, calling codes and IBAN countries.
KNOWN_ISSUERS = {
    "email": r"(?i)\b(?:gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\b",
    "card": r"^(?:4|5[1-5]|3[47]|6011|65)",
    "phone": r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
    "iban": r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
}

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number.
CUES = {
    "email": "contact|e-?mail|mail|write",
    "ip": "address|client|host|ip",
    "card": "amex|card|carte|credit|karte|mastercard|tarjeta|visa",
    "phone": "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    "ssn": "social security|ssn",
    "iban": "account|compte|cuenta|iban|konto",
    "birthdate": "birth|birthday|born|dob|geboren|nacimiento|naissance",
    "address": "address|lives|resides|ship",
    "name": "dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|señor|señora|signed",
}
NEGATIVE_CUES = (
    "build|invoice|isbn|order|part|published|released|serial|sku|tracking|version"
)


def _vote(approves: Column | None = None, objects: Column | None = None) -> Column:
    always_false = F.lit(False)
    return (
        F.when(always_false if approves is None else approves, 1)
        .when(always_false if objects is None else objects, -1)
        .otherwise(0)
    )


def _matches(candidate: Column, field: str, patterns: Mapping[str, str]) -> Column:
    """Check a field against the pattern for the candidate's kind; null if there is no pattern."""
    return F.coalesce(
        *(
            F.when(candidate["kind"] == kind, candidate[field].rlike(pattern))
            for kind, pattern in patterns.items()
        )
    )


def _name_words(candidate: Column) -> Column:
    return F.when(candidate["kind"] == "name", F.split(candidate["value"], " "))


def _trailing_cue_pattern(cues: str) -> str:
    return rf"(?iU)\b(?:{cues})(?:\W+(?:me|us|at|is|on|to|no|number)){{0,3}}\W+$"


def well_formed(candidate: Column) -> Column:
    """Regex: vote 1 if the value matches the expected format for its kind, -1 if it does not."""
    matches_format = _matches(candidate, "value", FORMATS)
    return _vote(matches_format, ~matches_format)


def checksum(candidate: Column) -> Column:
    """Regex: vote 1 if the checksum is valid, -1 if it is invalid."""
    return _vote(candidate["checksum"], ~candidate["checksum"])


def filler(candidate: Column) -> Column:
    """Regex: vote -1 if the value is a placeholder."""
    return _vote(objects=candidate["value"].rlike(PLACEHOLDER_PATTERN))


def given_name(candidate: Column) -> Column:
    """Gazetteer: vote 1 if a name starts with a known given name."""
    return _vote(_name_words(candidate)[0].isin(GIVEN_NAMES))


def family_name(candidate: Column) -> Column:
    """Gazetteer: vote 1 if a name ends with a known family name."""
    return _vote(_name_words(candidate)[1].isin(FAMILY_NAMES))


def impersonal_word(candidate: Column) -> Column:
    """Gazetteer: vote -1 if a name contains a word from ``NON_PERSON_WORDS``."""
    return _vote(
        objects=F.arrays_overlap(_name_words(candidate), F.lit(NON_PERSON_WORDS))
    )


def known_issuer(candidate: Column) -> Column:
    """Gazetteer: vote 1 if the value has a known issuer, -1 for a card or IBAN without one."""
    is_known = _matches(candidate, "value", KNOWN_ISSUERS)
    return _vote(is_known, ~is_known & candidate["kind"].isin("card", "iban"))


def cue(candidate: Column) -> Column:
    """Context: vote 1 if the span is preceded by a keyword for its kind."""
    return _vote(
        _matches(
            candidate,
            "before",
            {kind: _trailing_cue_pattern(CUES[kind]) for kind in CUES},
        )
    )


def counter_cue(candidate: Column) -> Column:
    """Context: vote -1 if the span is preceded by a keyword that indicates non-PII."""
    return _vote(
        objects=candidate["before"].rlike(_trailing_cue_pattern(NEGATIVE_CUES))
    )


def embedded(candidate: Column) -> Column:
    """Context: vote -1 if the span is part of a longer token or number."""
    token_continues = candidate["after"].rlike(r"^(?:\w|[ ./-][0-9])")
    return _vote(
        objects=candidate["before"].rlike(r"(?:\w|[0-9][ ./-])\z") | token_continues
    )


LABELERS = (
    well_formed,
    checksum,
    filler,
    given_name,
    family_name,
    impersonal_word,
    known_issuer,
    cue,
    counter_cue,
    embedded,
)
