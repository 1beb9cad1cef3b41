"""Detect and redact PII using regex matching, checksum validation and context scoring."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from moundwork.llm.support.tasks import map_texts

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_WORD = regex.compile(r"\p{L}+")
_NOT_A_DIGIT = regex.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``sign`` is a short prefilter regex, valid in both Java and Python, that every match contains.
    A validated match starts at ``score`` and is boosted if a context word from ``cues`` is nearby.
    If ``base`` is true, validated matches are always reported, regardless of score.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    cues: frozenset[str]
    sign: str = "[0-9]"
    base: bool = False


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate the mod-97 checksum of an IBAN (ISO 13616)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return int(number) % 97 == 1


def _is_card(fewest: int, most: int, match: str) -> bool:
    digits = _NOT_A_DIGIT.sub("", match)
    return fewest <= len(digits) <= most and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 8 <= len(_NOT_A_DIGIT.sub("", match)) <= 15


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Country codes grouped by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Context words in English, German, French and Spanish.
_EMAIL_CONTEXT_WORDS = _words("email mail mailto contact kontakt courriel correo")
_NETWORK_CONTEXT_WORDS = _words(
    "ip ipv address host server client adresse serveur servidor"
)
_CARD_CONTEXT_WORDS = _words(
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = _words(
    "phone tel call mobile fax telefon handy téléphone portable teléfono móvil"
)
_BANK_CONTEXT_WORDS = _words(
    "iban account bank transfer konto compte banque virement cuenta banco"
)
_SSN_CONTEXT_WORDS = _words("ssn social security taxpayer")
_NEGATIVE_CONTEXT_WORDS = _words(
    "version build isbn sku serial order invoice tracking dummy placeholder"
)

# (*SKIP) does not change the matches. It stops the engine from retrying at every later position in
# a run that has just failed, which would take quadratic time on a very long word or number.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.7,
        _EMAIL_CONTEXT_WORDS,
        sign="@",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]+(*SKIP)(?:\.[0-9]+){3}",
        _is_ipv4,
        0.6,
        _NETWORK_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9]++(?:[\x20-][0-9]++)*+",
        partial(_is_card, 16, 19),
        0.7,
        _CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        0.6,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        rf"\b(?:{_IBAN})\b",
        passes_mod97,
        0.8,
        _BANK_CONTEXT_WORDS,
        sign="[A-Z][0-9]{2}",
    ),
    Recognizer(
        "short_card",
        r"(?<!\w|[0-9][\x20.-])[34](?:[\x20-]?[0-9]){12,14}(?!\w|[\x20.-][0-9])",
        partial(_is_card, 13, 15),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.4,
        _SSN_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,8}){1,4}(?![\w-])",
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
        0.6,
        _NETWORK_CONTEXT_WORDS,
        sign=":[0-9A-Fa-f]",
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``pii_spans`` column, with spans ordered by recognizer and then by start offset.

    Matches of one kind are leftmost and non-overlapping. A match that fails validation is dropped
    without retrying its substrings. Base kinds (email, ip, card, phone) are always reported and
    may overlap each other. Other kinds must reach ``min_score`` and must not be fully covered by
    earlier spans.

    Null or empty text has no spans. Each row is scanned in full, independently and in linear time,
    so duplicates get identical results and there is no shuffle. Empty input returns an empty result.
    """
    find_spans = partial(map, _PiiScanner(recognizers, min_score).spans)
    candidate_text = _prefilter_text(col(text_col), recognizers)
    return docs.withColumn(
        "pii_spans", map_texts(candidate_text, find_spans, SPANS_SCHEMA)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span that ``find_pii`` detects with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the earliest span's placeholder. Null text stays null.
    """
    redact = partial(map, _PiiScanner(recognizers, min_score).redacted)
    text = col(text_col)
    candidate_text = _prefilter_text(text, recognizers)
    redacted = map_texts(candidate_text, redact, "string")
    return docs.withColumn(
        text_col, when(candidate_text.isNull(), text).otherwise(redacted)
    )


def _prefilter_text(text: Column, recognizers: Sequence[Recognizer]) -> Column:
    """Null out text that no recognizer can match, so most prose never leaves the JVM."""
    prefilter = "|".join(dict.fromkeys(recognizer.sign for recognizer in recognizers))
    return when(text.rlike(prefilter), text)


class _PiiScanner:
    def __init__(self, recognizers: Sequence[Recognizer], min_score: float) -> None:
        self.min_score = min_score
        self.steps = [
            (
                recognizer,
                regex.compile(recognizer.sign),
                regex.compile(recognizer.pattern),
            )
            for recognizer in recognizers
        ]

    def spans(self, text: str) -> list[Span]:
        accepted_spans = []
        covered = bytearray(len(text))
        for span, is_base in self._confirmed(text) if text else ():
            has_uncovered_chars = covered.find(0, span.start, span.end) >= 0
            if is_base or (span.score >= self.min_score and has_uncovered_chars):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                accepted_spans.append(span)
        return accepted_spans

    def redacted(self, text: str) -> str:
        parts, cursor = [], 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    def _confirmed(self, text: str) -> Iterator[tuple[Span, bool]]:
        for recognizer, prefilter, pattern in self.steps:
            for match in pattern.finditer(text) if prefilter.search(text) else ():
                if recognizer.confirm(match[0]):
                    score = _score(recognizer, text, *match.span())
                    yield Span(recognizer.kind, *match.span(), score), recognizer.base


def _score(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(_WORD.findall(context.lower()))
    evidence = bool(context_words & recognizer.cues) - bool(
        context_words & _NEGATIVE_CONTEXT_WORDS
    )
    return round(min(max(recognizer.score + CONTEXT_WEIGHT * evidence, 0.0), 1.0), 6)
