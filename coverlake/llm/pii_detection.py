"""Detect PII and credentials in text."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from coverlake.llm.person_names import (
    FAMILY,
    FEMALE,
    GENDERS,
    INTRODUCTION,
    MALE,
    PARTICLE,
    TITLES,
)

PERSON = "person"


@dataclass(frozen=True, order=True)
class Mention:
    """A detected value at code point offset ``start``. Each part of a name is a separate mention with a ``role``."""

    start: int
    value: str
    kind: str
    role: str = ""

    @property
    def end(self) -> int:
        return self.start + len(self.value)


@dataclass(frozen=True)
class Detector:
    """A regex detector that trims and validates each match (or its ``value`` group, if any) to produce mentions.

    ``cue`` is a simple prefilter pattern that every match contains. It lets RE2 skip most texts cheaply.
    """

    kind: str
    cue: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    trim: Callable[[str], str] = str

    def find(self, text: str) -> Iterator[Mention]:
        for match in re.finditer(self.pattern, text):
            group = "value" if match.groupdict().get("value") else 0
            if self.accepts(value := self.trim(match[group])):
                yield Mention(match.start(group), value, self.kind)


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(account: str) -> int:
    """Compute the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    account = account.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
    )


def _is_iban(value: str) -> bool:
    return len(value.replace(" ", "")) >= 15 and iban_remainder(value) == 1


def _trim_iban(value: str) -> str:
    """Strip trailing uppercase words or amounts that the regex matched as extra IBAN groups."""
    while " " in value and not _is_iban(value):
        value = value.rpartition(" ")[0]
    return value


def _is_card(value: str) -> bool:
    """Check for a card number. Any 16-digit value passes, since a mistyped number still leaks most of the real one."""
    digits = extract_digits(value)
    return len(digits) == 16 or digits[0] in "3456" and passes_luhn(digits)


def _looks_secret(value: str) -> bool:
    """Return whether a value looks like a secret rather than an ordinary word."""
    return len(value) >= (16 if value.isalpha() else 6) and any(map(str.isalnum, value))


def _is_ipv6(value: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(value)) >> 124 > 0 and any(
            map(str.isdigit, value)
        )
    except ValueError:
        return False


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_-]?key)[\"']?\s{0,3}[:=]"
_PASSWORD_NAME = r"(?i:passw(?:or)?d|passwort|mot de passe|contraseña) {0,3}[:=] {0,3}"
_SECRET_PREFIX = (
    r"AIza|AKIA|gh[opsu]_|github_pat_|glpat-|sk-|[ps]k_(?:live|test)_|xox[abp]-"
)
SECRET_PREFIX = re.compile(_SECRET_PREFIX)
_BASE64_LINE = r"[A-Za-z0-9+/=]++"

# Street types follow the name in English, are suffixed to it in German, and precede it in French and Spanish.
_ENGLISH_STREET = "Street|Avenue|Road|Lane|Boulevard|St|Ave|Rd|Blvd"
_GERMAN_STREET = r"straße|strasse|str\.|gasse|allee"
_FRENCH_STREET = (
    "(?:rue|avenue|boulevard|impasse) (?:de la |de l['’]|des |de |du |d['’])?"
)
_SPANISH_STREET = "(?:Calle|Avenida|Paseo) (?:de la |del |de )?"
_PROPER_NOUN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_STREET_NAME = f"{_PROPER_NOUN}(?:[ -]{_PROPER_NOUN}){{0,2}}"
_HOUSE_NUMBER = r"(?<![\w.,-])[1-9][0-9]{0,4}[A-Za-z]?(?!\w)"
STREET_WORDS = re.compile(f"(?:{_GERMAN_STREET})(?= )|(?<= ){_FRENCH_STREET}")

# Context labels for numbers that cannot be identified by format alone.
_NUMBER = r"(?: (?:id|no\.?|number))"
_PHONE_LABEL = (
    r"(?i:(?:t[eé]l|telefon|teléfono|(?:t[eé]l[eé])?phone|mobile?|fax)"
    rf"{_NUMBER}?(?: is)?|call(?: me| us)?(?: at| on)?)\.?:? "
)
_SSN_LABEL = rf"(?i:(?:ssn|social security){_NUMBER}?(?: is)?):? "
_DOCUMENT_LABEL = (
    rf"(?i:(?:medical record|member|passport|patient|policy){_NUMBER}(?: is)?):? "
)
_DATE = r"\d{4}-\d\d-\d\d\b|\d\d?[./-]\d\d?[./-]\d{4}\b"

# Obfuscated email separators, such as "[at]" and "(dot)", used to hide addresses from crawlers.
SPELLED_AT, SPELLED_DOT = (rf" ?[\[(](?i:{word})[\])] ?" for word in ("at", "dot"))
_MAILBOX = r"(?<![\w.%+-])[\w.%+-]++(?:(?<=\b[DOdo])'[\w.%+-]++)?"

# In order of precedence: each detector's matches are masked before the next one runs.
DETECTORS = (
    Detector(
        "private_key",
        "PRIVATE KEY-----",
        rf"BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----\s*+(?P<value>{_BASE64_LINE}(?:\s++{_BASE64_LINE}(?=[\r\n-]|\Z))*+)",
        _looks_secret,
    ),
    Detector(
        "secret",
        r"://[^\s/:@]*:",
        r"://[^\s/:@]*+:(?P<value>[^\s/@]++)@",
        lambda value: value[0].isalnum(),
    ),
    Detector(
        "email",
        f"@|{SPELLED_AT}",
        rf"{_MAILBOX}(?:@|{SPELLED_AT})(?:[\w-]++(?:\.|{SPELLED_DOT}))+[^\W\d_]{{2,}}",
    ),
    Detector("secret", r"\.eyJ", r"(?a)(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++"),
    Detector(
        "secret",
        _PASSWORD_NAME,
        rf"{_PASSWORD_NAME}(?P<value>\w(?:[\w!#$%*+/?@^~-]|&(?!\w++=)){{7,}})",
        lambda value: _looks_secret(value.rstrip("!?")),
    ),
    Detector(
        "secret",
        _SECRET_NAME,
        rf"""{_SECRET_NAME}\s{{0,3}}(["'])?(?P<value>(?(1)[^\s"'\0]{{6,}}|[\w+/-]{{8,}}))""",
        _looks_secret,
    ),
    Detector(
        "secret", "Bearer ", r"(?a)\bBearer (?P<value>[\w.~+/-]{15,}\w)", _looks_secret
    ),
    Detector(
        "secret",
        rf"(?:{_SECRET_PREFIX})[\w-]{{16}}",
        rf"(?a)\b(?:{_SECRET_PREFIX})[\w-]{{16,}}",
    ),
    Detector(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}",
        r"(?a)\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
        _is_iban,
        _trim_iban,
    ),
    Detector(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        rf"(?a)(?<!\w)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    ),
    Detector(
        "ipv6",
        r"(?i):[\da-f]{0,4}:",
        r"(?ai)(?<![\w:])[\da-f]{4}(?::[\da-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
    ),
    Detector(
        "mac",
        r"(?i:(?:[:-][\da-f]{2}){5})",
        r"(?ai)(?<!\w)(?<!\b[\da-f]{2}[:-])[\da-f]{2}([:-])[\da-f]{2}(?:\1[\da-f]{2}){4}(?!\1?\w)",
        lambda value: ":" in value or any(map(str.isalpha, value)),
    ),
    Detector(
        "card",
        r"\d{4}[ -]?\d{4}",
        r"(?a)(?<![\w+])(?<!\d\.)(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))(?!\w)",
        _is_card,
    ),
    Detector("ssn", r"\d{3}-\d\d-\d{4}", r"(?a)(?<![\w-])\d{3}-\d\d-\d{4}(?!\w|-\d)"),
    Detector(
        "ssn",
        rf"{_SSN_LABEL}\d",
        rf"(?a)\b{_SSN_LABEL}(?P<value>\d{{3}} ?\d\d ?\d{{4}})\b",
    ),
    Detector(
        "document",
        _DOCUMENT_LABEL,
        rf"(?a)\b{_DOCUMENT_LABEL}(?P<value>(?:[A-Z]{{1,3}}-?)?\d{{6,12}}[A-Z]?)\b",
    ),
    Detector(
        "phone",
        r"\d{3}[ .-]\d{4}",
        r"(?a)(?<![\w+])(?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w|-\d)",
    ),
    Detector(
        "phone",
        r"\+\d",
        r"(?a)(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}(?!\w)",
        lambda value: len(extract_digits(value)) >= 9,
    ),
    Detector(
        "phone",
        rf"{_PHONE_LABEL}\(?\d",
        rf"\b{_PHONE_LABEL}(?!{_DATE})(?P<value>\(?[0-9]{{2,5}}\)?(?:[ ./-]?[0-9]){{5,10}})(?!\w)",
    ),
    Detector(
        "street",
        rf"\d[A-Za-z]? (?:\S+ ){{1,3}}(?:{_ENGLISH_STREET})\b",
        rf"(?P<value>{_HOUSE_NUMBER} {_STREET_NAME}) (?:{_ENGLISH_STREET})\b",
    ),
    Detector(
        "street",
        rf"(?:{_GERMAN_STREET}) \d",
        rf"\b{_PROPER_NOUN}(?:{_GERMAN_STREET}) {_HOUSE_NUMBER}",
    ),
    Detector(
        "street",
        rf"\d[A-Za-z]?,? {_FRENCH_STREET}",
        rf"{_HOUSE_NUMBER},? {_FRENCH_STREET}{_STREET_NAME}\b",
    ),
    Detector(
        "street",
        _SPANISH_STREET,
        rf"\b{_SPANISH_STREET}(?P<value>{_STREET_NAME},? {_HOUSE_NUMBER})",
    ),
)

_TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_TITLE = "|".join(_TITLE_GENDERS)
_GIVEN_NAME = "|".join(GENDERS)
_NAME_CUE = (
    rf"(?:{_TITLE}|{_GIVEN_NAME}|{INTRODUCTION})\.? (?:(?:{PARTICLE}) )?\p{{Lu}}"
)
_NAME_PART = regex.compile(
    r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}[\p{Ll}\p{M}]++(?:-\p{Lu}[\p{Ll}\p{M}]++)?(?!\w)"
)
_NAME = regex.compile(
    rf"\b(?:(?P<title>{_TITLE})\.?(?: (?:{'|'.join(TITLES[None])})\b\.?)*"
    rf"|(?P<introduction>{INTRODUCTION})(?! (?:{_TITLE})\b)"
    rf"|(?P<part>{_GIVEN_NAME}))"
    rf"(?:(?: (?P<part>{_GIVEN_NAME}))? (?:{PARTICLE}) (?P<part>{_NAME_PART.pattern})"
    rf"|(?: (?:\p{{Lu}}\. )?(?P<part>{_NAME_PART.pattern})){{1,2}})"
)

# Tokenization patterns, from coarsest to finest.
_TOKENS = [
    regex.compile(pattern)
    for pattern in (r"""[^\s"'\0]+""", r"[\w+/-]+", r"(?:\b\w['’])?\w+")
]


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (index, text, mentions) for each text with mentions. Mentions are sorted and do not overlap."""
    cues = [*(detector.cue for detector in DETECTORS), _NAME_CUE]
    finders = [*(detector.find for detector in DETECTORS), _find_names]
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(f"(?:{cue})" for cue in cues))
    )
    texts = texts.take(candidate_indices)
    cue_masks = np.column_stack([pc.match_substring_regex(texts, cue) for cue in cues])
    for index, text, cue_mask in zip(
        candidate_indices.tolist(), texts.to_pylist(), cue_masks
    ):
        mentions, masked_text = [], text
        for finder_index in np.flatnonzero(cue_mask):
            new_mentions = list(finders[finder_index](masked_text))
            mentions += new_mentions
            masked_text = _mask_mentions(masked_text, new_mentions)
        if mentions:
            yield index, text, sorted(
                [*mentions, *_find_repeat_mentions(masked_text, mentions)]
            )


def replace_mentions(
    text: str, mentions: list[Mention], replacements: list[str]
) -> str:
    parts, position = [], 0
    for mention, replacement in zip(mentions, replacements):
        parts += [text[position : mention.start], replacement]
        position = mention.end
    return "".join([*parts, text[position:]])


def _find_names(text: str) -> Iterator[Mention]:
    """Find person names by matching capitalised words after a title, an introduction or a known given name.

    The last word is treated as the family name, unless it is the only word after an introduction.
    """
    for match in _NAME.finditer(text):
        given_names = list(zip(match.starts("part"), match.captures("part")))
        family_name = (
            None
            if match["introduction"] and len(given_names) == 1
            else given_names.pop()
        )
        gender = _TITLE_GENDERS.get(match["title"]) or GENDERS.get(
            match.captures("part")[0]
        )
        for start, name in given_names:
            yield Mention(
                start,
                name,
                PERSON,
                GENDERS.get(name) or gender or (FEMALE if name[-1] in "aаα" else MALE),
            )
        if family_name:
            yield Mention(*family_name, PERSON, FAMILY)


def _find_repeat_mentions(text: str, mentions: list[Mention]) -> Iterator[Mention]:
    """Find other occurrences of detected names and credentials in the same text that lack identifying context."""
    searchable = [
        m
        for m in mentions
        if m.kind == PERSON or m.kind == "secret" and _looks_secret(m.value)
    ]
    by_value = {mention.value: mention for mention in reversed(searchable)}
    by_value |= {
        value.upper(): mention
        for value, mention in by_value.items()
        if mention.kind == PERSON
    }
    for pattern in _TOKENS if by_value else ():
        matches = (match for match in pattern.finditer(text) if match[0] in by_value)
        repeats = [
            replace(by_value[match[0]], start=match.start(), value=match[0])
            for match in matches
        ]
        text = _mask_mentions(text, repeats)
        yield from repeats


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    return replace_mentions(
        text, mentions, ["\0" * len(mention.value) for mention in mentions]
    )
