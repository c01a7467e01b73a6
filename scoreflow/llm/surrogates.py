"""Generate keyed, format-preserving surrogates for pseudonymising entities."""

from __future__ import annotations

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, cached_property
from itertools import count

from scoreflow.llm.entities import (
    FEMALE_NAME,
    GIVEN_NAMES,
    MALE_NAME,
    SURNAME,
    iban_remainder,
    lower_case,
    luhn_remainder,
    symbols_of,
)

FORMAT_PRESERVING_ATTEMPTS = 12
"""After this many collisions a format is considered exhausted, and each retry adds a character."""

# Per script: (vowels, consonants, female given-name suffix, male given-name suffix).
_SCRIPTS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz", "a", "o"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрстфх", "а", "ий"),
    "GREEK": ("αεηιο", "βγδζθκλμνπρστφχ", "α", "ος"),
}
_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
_HEX_LETTERS = "abcdef"


@dataclass(frozen=True)
class SurrogateGenerator:
    key: bytes = field(repr=False)
    genders: dict[str, str]
    """Maps each known given name to its entity kind."""

    def propose(self, kind: str, value: str, attempt: int = 0) -> str:
        """Generate a surrogate that varies with `attempt` and is unpredictable without the key.

        Preserves separators and each character's script and class (digit, vowel or consonant).
        Card numbers keep their first digit, IBANs keep their country code, and check digits stay
        valid. Emails that share a domain share a surrogate domain with the same TLD. A known given
        name maps to another of the same gender and script; an unknown one gets a matching suffix.
        """
        rng = self._draws(kind, value, attempt)
        extra_length = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
        if attempt == 0 and (kind, value) in self._next_names:
            return self._next_names[kind, value]
        if kind in (*GIVEN_NAMES, SURNAME):
            return _generate_name(kind, value, extra_length, rng)
        if kind == "ipv4" and not extra_length:
            return ".".join(
                str(_pick(_OCTETS[len(octet)], rng)) for octet in value.split(".")
            )
        if kind == "email":
            local_part, _, domain = value.rpartition("@")
            domain_prefix, _, tld = domain.rpartition(".")
            domain_prefix = _randomise_characters(
                domain_prefix, self._draws("domain", domain, 0)
            )
            return f"{_randomise_characters(local_part + '0' * extra_length, rng)}@{domain_prefix}.{tld}"
        surrogate = _randomise_characters(value + "0" * extra_length, rng)
        if kind == "card":
            body = value[0] + surrogate[1:-1]
            return f"{body}{(luhn_remainder(value) - luhn_remainder(body + '0')) % 10}"
        if kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + surrogate[4:]):02}{surrogate[4:]}"
        return surrogate

    def _draws(self, *seed_parts: object) -> Iterator[int]:
        """Yield an infinite stream of 32-bit integers derived from the key and `seed_parts`."""
        for counter in count():
            digest = hmac.digest(
                self.key, ascii((*seed_parts, counter)).encode(), hashlib.sha256
            )
            yield from (
                int.from_bytes(digest[i : i + 4], "big") for i in range(0, 32, 4)
            )

    @cached_property
    def _next_names(self) -> dict[tuple[str, str], str]:
        """A keyed cyclic permutation of known names per gender and script, to avoid self-maps."""
        groups: dict[tuple[str, str], set[str]] = {}
        for name, kind in self.genders.items():
            groups.setdefault((kind, _get_script(name[0])), set()).add(lower_case(name))
        replacements = {}
        for (kind, _), names in groups.items():
            cycle = sorted(
                names, key=lambda name: (next(self._draws("cycle", name)), name)
            )
            replacements |= {(kind, name): cycle[i - 1] for i, name in enumerate(cycle)}
        return replacements


def match_formatting(mention: str, kind: str, surrogate: str) -> str:
    """Apply the case and separators of `mention` to `surrogate`."""
    if kind in (*GIVEN_NAMES, SURNAME):
        return (
            surrogate.upper()
            if mention.isupper() and len(mention) > 1
            else surrogate.title()
        )
    if kind == "email" and len(surrogate) != len(mention):
        return surrogate.upper() if mention.isupper() else surrogate
    symbols = iter(symbols_of(surrogate))
    replacements = [
        (next(symbols) if char.isalnum() else char, char.isupper()) for char in mention
    ]
    return "".join(
        symbol.upper() if is_upper else symbol for symbol, is_upper in replacements
    ) + "".join(symbols)


def _pick(choices: Sequence, rng: Iterator[int]) -> object:
    return choices[next(rng) % len(choices)]


def _get_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


@cache
def _get_replacement_characters(character: str) -> str:
    """Return the characters that can replace the given letter or digit."""
    if character.isalpha() and _get_script(character) in _SCRIPTS:
        vowels, consonants = _SCRIPTS[_get_script(character)][:2]
        unaccented = unicodedata.normalize("NFD", character.lower())[0]
        candidates = vowels if unaccented in vowels else consonants
        return candidates.upper() if character.isupper() else candidates
    block_chars = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    char_class = unicodedata.category(character), _get_script(character)
    return "".join(
        other
        for other in block_chars
        if (unicodedata.category(other), _get_script(other)) == char_class
    )


def _randomise_characters(text: str, rng: Iterator[int]) -> str:
    symbols = symbols_of(text)
    is_hex = set(symbols) <= set(string.hexdigits) and not symbols.isalpha()

    def get_candidates(character: str) -> str:
        if is_hex and character.isalpha():
            return _HEX_LETTERS.upper() if character.isupper() else _HEX_LETTERS
        return _get_replacement_characters(character)

    return "".join(
        _pick(get_candidates(char), rng) if char.isalnum() else char for char in text
    )


def _generate_name(kind: str, value: str, extra_length: int, rng: Iterator[int]) -> str:
    """Generate a name of alternating consonants and vowels, roughly as long as `value`."""
    if _get_script(value[0]) not in _SCRIPTS:
        return _randomise_characters(value + value[0] * extra_length, rng)
    vowels, consonants, female_suffix, male_suffix = _SCRIPTS[_get_script(value[0])]
    num_syllables = max(2, len(value) // 2) + extra_length
    stem = "".join(
        _pick(letters, rng)
        for letters in [consonants, vowels] * num_syllables + [consonants]
    )
    return stem + {FEMALE_NAME: female_suffix, MALE_NAME: male_suffix}.get(kind, "")
