"""Detection and masking of personally identifiable information (PII).

Regular expressions find candidate spans, which are validated with the Luhn checksum for payment
cards, mod-97 for IBANs and format rules for other kinds. Nearby keywords then raise or lower each
span's score. Every pattern runs in linear time, even on long or pathological input.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tallygrid.llm.tasks import make_text_udf

CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.35

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_WORD = re.compile(r"[^\W\d_]+")

# Context keywords that suggest a non-personal identifier, such as an order or version number.
_NON_PII_KEYWORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII. `score` is the base score before context adjustment.

    A `fallback` recognizer's span is reported only if no other span already contains it.
    """

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]
    fallback: bool = False


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate the checksum of an IBAN (ISO 7064, MOD 97-10)."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _make_regex_finder(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    """Build a function that yields the spans of the leftmost non-overlapping matches.

    If the pattern has a capturing group, the group's span is used instead of the full match.
    """
    regex = re.compile(pattern)
    return lambda text: (match.span(regex.groups) for match in regex.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost non-overlapping email spans, scanning from each @ instead of each word."""
    search_start = 0
    for domain_match in _AT_DOMAIN.finditer(text):
        at_index, end = domain_match.span()
        start = search_start + len(
            text[search_start:at_index].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < at_index:
            yield start, end
        search_start = end if start < at_index else at_index


_find_iban_candidates = _make_regex_finder(
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield valid IBAN spans, trimming short trailing words that were matched as extra groups."""
    for start, end in _find_iban_candidates(text):
        while end > start and not _is_iban(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end


def _extract_digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    return (
        len(found) >= 12
        and 12 <= len(digits := _extract_digits(found)) <= 19
        and passes_luhn(digits)
    )


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _is_iban(found: str) -> bool:
    iban = found.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod97(iban)


def _is_social_security_number(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_like_secret(found: str) -> bool:
    return len(set(found)) >= 8 and 0 < len(_extract_digits(found)) < len(found)


def _words(keywords: str) -> frozenset[str]:
    return frozenset(keywords.split())


_CARD_KEYWORDS = _words("amex card carte credit debit karte mastercard tarjeta visa")
_PHONE_KEYWORDS = _words("call fax mobile phone tel telefon teléfono téléphone")

# The first five kinds score high enough that context cannot push them below the default threshold.
RECOGNIZERS = (
    Recognizer(
        "email",
        _find_emails,
        bool,
        0.9,
        _words("contact correo courriel email mail mailto"),
    ),
    Recognizer(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip_address,
        0.85,
        _words("address client host ip login server"),
    ),
    Recognizer(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.85,
        _CARD_KEYWORDS,
    ),
    Recognizer(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.85,
        _PHONE_KEYWORDS,
    ),
    Recognizer(
        "iban",
        _find_ibans,
        _is_iban,
        0.9,
        _words("account bank compte cuenta iban konto"),
    ),
    Recognizer(
        "ssn",
        _make_regex_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.4,
        _words("security social ssn taxpayer"),
    ),
    Recognizer(
        "secret",
        _make_regex_finder(r"""[=:] ?["']?([A-Za-z0-9_+-][A-Za-z0-9_+/-]{19,}+)"""),
        _looks_like_secret,
        0.3,
        _words("apikey authorization key passwd password secret token"),
    ),
    # Fallbacks for fixed-format numbers, which are detectable even when other digits follow them.
    Recognizer(
        "local_phone",
        _make_regex_finder(r"(?:\+1 ?\(|\()[0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])"),
        _is_phone,
        0.6,
        _PHONE_KEYWORDS,
        fallback=True,
    ),
    Recognizer(
        "bare_card",
        _make_regex_finder(r"[2-6](?<![\w.].)[0-9]{14,15}(?!\w)"),
        _is_card,
        0.6,
        _CARD_KEYWORDS,
        fallback=True,
    ),
)


def find_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a `pii` column with the `kind`, `start`, `end` and `score` of each span found in `text`.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then by recognizer
    order; spans of different kinds may overlap. Null or empty text has no spans. Each row is
    processed in full and independently, so duplicate rows and null ids pass through and there is
    no shuffle. An existing `pii` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> list[list[Span]]:
        return [
            _spans(text or "", min_score, recognizers) for text in texts.to_pylist()
        ]

    return docs.withColumn("pii", make_text_udf(detect_batch, _SPANS_SCHEMA)("text"))


def mask_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share the first span's placeholder. Null text stays null; no rows are dropped.
    """

    def mask_batch(texts: pa.Array) -> list[str | None]:
        return [
            t and _mask_spans(t, _spans(t, min_score, recognizers))
            for t in texts.to_pylist()
        ]

    return docs.withColumn("text", make_text_udf(mask_batch, "string")("text"))


def _spans(
    text: str, min_score: float, recognizers: Sequence[Recognizer]
) -> list[Span]:
    candidates = [
        (recognizer.kind, start, end, _score_span(recognizer, text, start, end))
        for recognizer in recognizers
        for start, end in recognizer.propose(text)
        if recognizer.confirm(text[start:end])
    ]
    fallback_kinds = {
        recognizer.kind for recognizer in recognizers if recognizer.fallback
    }
    spans, max_end = [], 0
    for kind, start, end, score in sorted(candidates, key=lambda span: span[1]):
        if score >= min_score and (end > max_end or kind not in fallback_kinds):
            spans.append((kind, start, end, score))
            max_end = max(max_end, end)
    return spans


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(_WORD.findall(context.lower()))
    context_sign = bool(context_words & recognizer.context) - bool(
        context_words & _NON_PII_KEYWORDS
    )
    return round(
        min(1.0, max(0.0, recognizer.score + context_sign * CONTEXT_WEIGHT)), 4
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
