"""Keyed, format-preserving surrogate generation for PII mentions.

Each mention is normalized to a canonical form that is independent of formatting. Its *identity* is an HMAC of that
form, and its *template* records only the character class at each position. Surrogates are generated from these two, so
the tables used to resolve collisions never contain raw PII.
"""

from __future__ import annotations

import hmac
import ipaddress
import re
import string
import unicodedata
from dataclasses import dataclass, field
from random import Random

from coverlake.llm.person_names import (
    FAMILY,
    NAME_POOLS,
    inflect_family_name,
    detect_script,
)
from coverlake.llm.pii_detection import (
    PERSON,
    SECRET_PREFIX,
    SPELLED_AT,
    SPELLED_DOT,
    STREET_WORDS,
    Mention,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# In a template, each key is a placeholder for any character of its alphabet. A backslash escapes a literal character,
# and an exclamation mark after a card number requires a valid Luhn check digit.
_ALPHABETS = {
    "0": string.digits,
    "1": string.digits[1:],
    "a": "aeiou",
    "b": "bcdfghjklmnpqrstvwxyz",
    "f": "abcdef",
    "A": "AEIOU",
    "B": "BCDFGHJKLMNPQRSTVWXYZ",
    "F": "ABCDEF",
    "α": "αβγδεζηθικλμνξοπρστυφχψω",
    "б": "абвгдежзиклмнопрстуфхцчшэюя",
    "+": string.ascii_letters + string.digits + "+/",
}
_OCTET_RANGES = {1: (1, 9), 2: (10, 99), 3: (100, 223)}

# A format can run out of unused values, so a surrogate may grow by one character each time this many attempts fail.
_ATTEMPTS_PER_LENGTH = 8


@dataclass(frozen=True)
class SurrogateGenerator:
    key: bytes = field(repr=False)

    def identity(self, kind: str, canonical: str) -> bytes:
        return hmac.digest(self.key, f"{kind}\0{canonical}".encode(), "sha256")[:16]

    def describe(self, mention: Mention) -> tuple[bytes, str, str]:
        """Return the mention's identity, kind and template, which together form its entity key."""
        canonical = _canonicalize(mention)
        return (
            self.identity(mention.kind, canonical),
            mention.kind,
            _build_template(mention, canonical),
        )

    def draw(self, identity: bytes, kind: str, template: str, attempt: int) -> str:
        """Generate an entity's surrogate in canonical form. Each attempt uses a different deterministic seed."""
        rng = Random(
            hmac.digest(
                self.key, identity + f"{template}\0{attempt}".encode(), "sha256"
            )
        )
        extra_length = attempt // _ATTEMPTS_PER_LENGTH
        if kind == PERSON and template.partition(" ")[0] in NAME_POOLS:
            return _draw_name(rng, *template.split(), attempt)
        if kind == "ipv4":
            ranges = [
                (0, 255) if extra_length else _OCTET_RANGES[len(octet)]
                for octet in template.split(".")
            ]
            return ".".join(str(rng.randint(*bounds)) for bounds in ranges)
        if kind == "ipv6":
            return str(ipaddress.IPv6Address("2001:db8::") + rng.getrandbits(96))

        tokens = re.findall(r"(?s)\\.|[^!]", template)
        insert_pos = next(
            (pos for pos, token in enumerate(tokens) if len(token) == 1), len(tokens)
        )
        tokens[insert_pos:insert_pos] = (
            tokens[insert_pos : insert_pos + 1] or ["0"]
        ) * extra_length
        value = "".join(
            token[1:] or rng.choice(_get_alphabet(token)) for token in tokens
        )
        if kind == "card":
            luhn_valid = template.endswith("!")
            return value[:-1] + rng.choice(
                [d for d in string.digits if passes_luhn(value[:-1] + d) == luhn_valid]
            )
        if kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02}{value[4:]}"
        return value


def format_surrogate(mention: Mention, surrogate: str) -> str:
    """Format a surrogate to match the mention's separators, case, country code or feminine suffix."""
    value = mention.value
    if mention.kind in ("card", "iban", "mac", "phone", "private_key", "ssn", "street"):
        surrogate_chars = list(surrogate)
        formatted = list(value)
        positions = _find_identifying_positions(mention)[-len(_canonicalize(mention)) :]
        for pos in reversed(positions):
            use_upper = mention.kind in ("mac", "street") and value[pos].isupper()
            formatted[pos] = (
                surrogate_chars.pop().upper() if use_upper else surrogate_chars.pop()
            )
        formatted.insert(positions[0], "".join(surrogate_chars))
        return "".join(formatted)
    if mention.kind == PERSON:
        if mention.role == FAMILY and _canonicalize(mention) != value.lower():
            surrogate = inflect_family_name(surrogate, feminine=True)
        return surrogate.upper() if value.isupper() else surrogate.title()
    if mention.kind == "email":
        pairs = zip(_deobfuscate_email(value).ljust(len(surrogate)), surrogate)
        separators = iter(re.findall(f"[@.]|{SPELLED_AT}|{SPELLED_DOT}", value))
        return "".join(
            next(separators) if new in "@." else new.upper() if old.isupper() else new
            for old, new in pairs
        )
    return surrogate


def _deobfuscate_email(address: str) -> str:
    return re.sub(SPELLED_DOT, ".", re.sub(SPELLED_AT, "@", address))


def _find_identifying_positions(mention: Mention) -> list[int]:
    """Return the positions of identifying characters, excluding separators and street type words."""
    value = mention.value
    if mention.kind == "street":
        value = STREET_WORDS.sub(lambda word: " " * len(word[0]), value)
    extra_chars = "+/" if mention.kind == "private_key" else ""
    return [
        pos
        for pos, character in enumerate(value)
        if character.isalnum() or character in extra_chars
    ]


def _canonicalize(mention: Mention) -> str:
    value = mention.value
    match mention.kind:
        case "card" | "ssn":
            return extract_digits(value)
        case "phone":
            return extract_digits(re.sub(r"^\+\d{1,3}(?=\D)|^0", "", value))[-10:]
        case "private_key":
            return "".join(value[pos] for pos in _find_identifying_positions(mention))
        case "mac" | "street":
            return "".join(
                value[pos] for pos in _find_identifying_positions(mention)
            ).lower()
        case "email":
            return _deobfuscate_email(value).lower()
        case "iban":
            return value.replace(" ", "")
        case "ipv4":
            return ".".join(str(int(octet)) for octet in value.split("."))
        case "ipv6":
            return str(ipaddress.IPv6Address(value))
        case "document" | "secret":
            return value
    return (
        inflect_family_name(value.lower(), feminine=False)
        if mention.role == FAMILY
        else value.lower()
    )


def _build_template(mention: Mention, canonical: str) -> str:
    """Build the format template for a mention.

    Non-identifying parts are preserved: a top-level domain, a card's first digit, an IBAN country code, a token prefix.
    For a private key only the length is preserved, since its character classes would help to recover it.
    """
    if mention.kind == PERSON and detect_script(canonical) in NAME_POOLS:
        return f"{detect_script(canonical)} {mention.role}"
    match mention.kind:
        case "card":
            return (
                _escape_literal(canonical[0])
                + _slots(canonical[1:])
                + "!" * passes_luhn(canonical)
            )
        case "email":
            name, dot, tld = canonical.rpartition(".")
            return _slots(name) + _escape_literal(dot + tld)
        case "iban":
            return _escape_literal(canonical[:2]) + _slots(canonical[2:])
        case "ipv4":
            return re.sub(r"\d", "0", canonical)
        case "private_key":
            return "+" * len(canonical)
        case "street":
            return _slots(canonical).replace("0", "1", 1)
        case "mac" | "secret" if set(canonical) <= set(string.hexdigits):
            return "".join(
                "0" if c.isdigit() else "F" if c.isupper() else "f" for c in canonical
            )
        case "secret" if prefix := SECRET_PREFIX.match(canonical):
            return _escape_literal(prefix[0]) + _slots(canonical[prefix.end() :])
    return _slots(canonical)


def _escape_literal(text: str) -> str:
    return "".join("\\" + character for character in text)


def _slots(text: str) -> str:
    return "".join(map(_get_placeholder, text))


def _get_placeholder(character: str) -> str:
    if not character.isalnum():
        return _escape_literal(character)
    base = unicodedata.normalize("NFD", character)[0]
    return (
        next((key for key, alphabet in _ALPHABETS.items() if base in alphabet), None)
        or _get_alphabet(character)[0]
    )


def _get_alphabet(placeholder: str) -> str:
    """Return the characters that can replace a placeholder.

    Outside ``_ALPHABETS``, these are the characters with the same category and script in its block of 128 code points.
    """
    if placeholder in _ALPHABETS:
        return _ALPHABETS[placeholder]
    block = map(chr, range(ord(placeholder) & ~127, (ord(placeholder) | 127) + 1))
    char_class = unicodedata.category(placeholder), detect_script(placeholder)
    return "".join(
        c for c in block if (unicodedata.category(c), detect_script(c)) == char_class
    )


def _draw_name(rng: Random, script: str, role: str, attempt: int) -> str:
    """Sample a common name on the first attempt. Retries use increasingly many syllables, so names never run out."""
    pool = NAME_POOLS[script]
    if not attempt:
        return rng.choice(pool.names[role]).lower()
    syllables = (
        rng.choice(pool.consonants) + rng.choice(pool.vowels)
        for _ in range(2 + attempt // 3)
    )
    return "".join(syllables) + rng.choice(pool.endings[role])
