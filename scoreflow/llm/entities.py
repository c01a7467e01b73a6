"""Detect mentions of PII and secrets in text, and resolve each to a canonical entity value."""

from __future__ import annotations

import ipaddress
from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

FEMALE_NAME, MALE_NAME, GIVEN_NAME = GIVEN_NAMES = (
    "female_name",
    "male_name",
    "given_name",
)
SURNAME = "surname"

# Common given names in Latin, Cyrillic and Greek script.
_FEMALE_NAMES = """
    Alice Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Hannah Isabel
    Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Monika Olivia Patricia
    Sarah Sophie Susan Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна Γεωργία Ελένη
    Κατερίνα Μαρία Σοφία
""".split()
_MALE_NAMES = """
    Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John José Joseph
    Juan Jürgen Klaus Louis Mark Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan
    Thomas William Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей Γιάννης Γιώργος
    Δημήτρης Κώστας Νίκος
""".split()
# Maps each honorific to the kind of given name that follows it.
_TITLES = (
    dict.fromkeys(
        "Mrs Ms Miss Frau Mme Madame Sra Señora Госпожа Κυρία".split(), FEMALE_NAME
    )
    | dict.fromkeys("Mr Sir Herr Monsieur Sr Señor Господин Κύριος".split(), MALE_NAME)
    | dict.fromkeys("Dr Prof".split(), GIVEN_NAME)
)
# Gendered suffixes of Russian, Greek and Polish surnames. These are never replaced.
_GENDERED_ENDING = regex.compile(
    "(?<=..)(?:ова?|ева?|ина?|ск(?:ий|ая)|ος|ου|ης|sk[ia])$"
)

_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}{0,30}(?:-\p{Lu}\p{L}{1,30})?"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']?[ \t]{0,8}"""
)
_SECRET_VALUE_PATTERN = r"""[ \t]{0,8}["']?(?P<it>[^\s"',;]{5,}[^\W_])"""


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str
    """The canonical value, shared by all spellings of the same entity."""


def symbols_of(text: str) -> str:
    """Return only the alphanumeric characters of `text`."""
    return "".join(filter(str.isalnum, text))


def lower_case(text: str) -> str:
    """Lowercase `text`, preserving its length."""
    return "".join(character.lower()[0] for character in text)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv6(text: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(text)) >> 124 > 0
    except ValueError:
        return False


@dataclass(frozen=True)
class _EntityPattern:
    kind: str
    cue: str
    """An RE2 prefilter that matches every text with such a mention, with few false positives."""
    pattern: str
    """The full regex. Its named group `it` captures the mention."""
    canonical: Callable[[str], str] = str
    is_valid: Callable[[str], bool] = bool

    def find(self, text: str) -> Iterator[Mention]:
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(value := self.canonical(match["it"])):
                yield Mention(*match.span("it"), self.kind, value)


# In priority order: when two mentions overlap, the earlier pattern takes precedence.
_ENTITY_PATTERNS = (
    _EntityPattern(
        "email",
        "@",
        r"(?<![\w.%+-])[.%+_-]*+(?P<it>\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}\p{L}{2,24})",
        lower_case,
    ),
    _EntityPattern(
        "secret",
        "AKIA|gh[pousr]_",
        r"\bAKIA(?P<it>[A-Z0-9]{16})\b|\bgh[pousr]_(?P<it>[A-Za-z0-9]{20,})",
    ),
    _EntityPattern(
        "secret",
        f"{_SECRET_LABEL_PATTERN}=",
        f"{_SECRET_LABEL_PATTERN}={_SECRET_VALUE_PATTERN}",
    ),
    # A purely alphabetic value after a colon is more likely to be prose than a secret.
    _EntityPattern(
        "secret",
        f"{_SECRET_LABEL_PATTERN}:",
        f"{_SECRET_LABEL_PATTERN}:{_SECRET_VALUE_PATTERN}",
        is_valid=lambda value: not value.isalpha(),
    ),
    _EntityPattern(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b(?P<it>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b",
        symbols_of,
        lambda value: iban_remainder(value) == 1,
    ),
    _EntityPattern(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"(?<!\w|\d\.)(?P<it>(?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)",
    ),
    _EntityPattern(
        "ipv6",
        "[0-9A-Fa-f]:[0-9A-Fa-f]*:",
        r"(?i)(?<![\w:])(?P<it>[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){1,7})(?![\w:])",
        lower_case,
        lambda value: _is_ipv6(value) and not symbols_of(value).isalpha(),
    ),
    _EntityPattern(
        "ssn",
        "-[0-9]{2}-",
        r"(?<![\w-])(?P<it>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        symbols_of,
    ),
    _EntityPattern(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<!\w)(?:\((?P<it>[0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4})"
        r"|(?P<it>[0-9]{3}(?P<mark>[.-])[0-9]{3}(?P=mark)[0-9]{4}))(?!\d)",
        symbols_of,
    ),
    _EntityPattern(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<![\w+]|\d\.)(?P<it>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
        r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)",
        symbols_of,
        # Skip the Luhn check for 16 digits: a mistyped card number is still sensitive.
        lambda value: len(value) == 16 or luhn_remainder(value) == 0,
    ),
    _EntityPattern(
        "phone",
        r"\+[0-9]",
        r"(?<!\w)\+(?:[17]|[0-9]{3}(?=[ .-])|[0-9]{2})[ .-]?\(?"
        r"(?P<it>[0-9](?:[ .()-]{0,2}[0-9]){6,11})(?!\d)",
        symbols_of,
    ),
)


@dataclass(frozen=True)
class EntityDetector:
    """Detects structured entities by regex, and person names by honorific or known given name."""

    female_names: Sequence[str] = tuple(_FEMALE_NAMES)
    male_names: Sequence[str] = tuple(_MALE_NAMES)

    def find(self, texts: pa.Array) -> list[list[Mention]]:
        """Return each text's non-overlapping mentions, sorted by position.

        Only texts that pass the Arrow regex prefilter are scanned in Python.
        """
        mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
        name_prefilter = (
            rf"(?:{self._alternatives([*_TITLES, *self.genders])})\.? \p{{Lu}}"
        )
        for prefilter, find_mentions in [
            *((p.cue, p.find) for p in _ENTITY_PATTERNS),
            (name_prefilter, self._people),
        ]:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, prefilter)
            ).to_pylist():
                for mention in find_mentions(texts[row].as_py()):
                    _insert_if_no_overlap(mentions[row], mention)
        return mentions

    @cached_property
    def genders(self) -> dict[str, str]:
        """A mapping from each known given name to `MALE_NAME` or `FEMALE_NAME`."""
        return dict.fromkeys(self.male_names, MALE_NAME) | dict.fromkeys(
            self.female_names, FEMALE_NAME
        )

    @staticmethod
    def _alternatives(words: Sequence[str]) -> str:
        return "|".join(
            regex.escape(word, special_only=True, literal_spaces=True) for word in words
        )

    @cached_property
    def _person(self) -> regex.Pattern:
        return regex.compile(
            rf"\b(?:(?P<title>\L<titles>)\.? (?:(?P<given>{_CAPITALISED}) )?|(?P<given>\L<names>) )"
            rf"(?:\p{{Lu}}\. )?(?P<surname>{_CAPITALISED})\b",
            titles=list(_TITLES),
            names=list(self.genders),
        )

    def _people(self, text: str) -> Iterator[Mention]:
        """Detect full names, then yield every occurrence of their given names and surnames."""
        name_kinds = {}
        for person in self._person.finditer(text):
            name_kinds.setdefault(_GENDERED_ENDING.sub("", person["surname"]), SURNAME)
            if given_name := person["given"]:
                name_kinds.setdefault(
                    given_name, self.genders.get(given_name) or _TITLES[person["title"]]
                )
        name_kinds |= {word.upper(): kind for word, kind in name_kinds.items()}
        for match in (
            regex.finditer(rf"\b(?:{_CAPITALISED}|\p{{Lu}}+)\b", text)
            if name_kinds
            else ()
        ):
            word = (
                match[0]
                if match[0] in name_kinds
                else _GENDERED_ENDING.sub("", match[0])
            )
            if word in name_kinds:
                yield Mention(
                    match.start(),
                    match.start() + len(word),
                    name_kinds[word],
                    lower_case(word),
                )


def _insert_if_no_overlap(mentions: list[Mention], candidate: Mention) -> None:
    position = bisect(mentions, candidate)
    neighbours = mentions[max(position - 1, 0) : position + 1]
    if all(
        other.end <= candidate.start or candidate.end <= other.start
        for other in neighbours
    ):
        mentions.insert(position, candidate)
