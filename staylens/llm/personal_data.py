"""Detect and redact personally identifiable information (PII).

A regex finds candidate spans, a validator such as a checksum verifies them, and nearby context words
raise or lower their scores. All patterns run in time linear in the text length, and no step shuffles.
"""

import ipaddress
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"

# Context window size on each side of a match, and the score adjustments for context words.
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5
# Minimum entropy, in bits per character, for a value to count as randomly generated.
MIN_SECRET_ENTROPY_BITS = 3.0

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def _extract_digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


def is_card_number(found: str) -> bool:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _iban_pattern() -> str:
    """Build a case-insensitive regex for IBANs of each country's exact length, compact or in groups of four."""

    def pattern_for_length(length: int, countries: str) -> str:
        num_groups, remainder = divmod(length - 4, 4)
        tail = f" ?[A-Z0-9]{{{remainder}}}" if remainder else ""
        return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{num_groups}}}{tail}"

    alternatives = "|".join(
        pattern_for_length(*entry) for entry in IBAN_LENGTHS.items()
    )
    return rf"(?ai)\b(?=..[0-9])(?:{alternatives})\b"


def is_iban(found: str) -> bool:
    """Validate the ISO 13616 mod-97 checksum."""
    code = found.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in code[4:] + code[:4])
    return int(number) % 97 == 1


def is_ipv4(found: str) -> bool:
    """Check that no octet exceeds 255. Leading zeros are allowed."""
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(found: str) -> bool:
    """Check for a valid IPv6 address with at least three groups, which excludes `a::b` in source code."""
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return sum(map(bool, found.split(":"))) >= 3


def is_phone_number(found: str) -> bool:
    """Check that the match has 9 to 15 digits."""
    return 9 <= len(_extract_digits(found)) <= 15


def is_social_security_number(found: str) -> bool:
    """Check that the area, group and serial numbers are all in ranges that can be issued."""
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_random_looking(found: str) -> bool:
    """Check that the match has both letters and digits, and enough entropy to rule out a placeholder."""
    bits = -sum(
        count * math.log2(count / len(found)) for count in Counter(found).values()
    )
    return (
        bool(_extract_digits(found))
        and any(map(str.isalpha, found))
        and bits >= MIN_SECRET_ENTROPY_BITS * len(found)
    )


@dataclass(frozen=True)
class Recognizer:
    """A detector for one PII type.

    `hint` is a cheap RE2 prefilter that must match every text that `pattern` matches, so most texts skip
    the slower search. `supporting` and `doubting` are space-separated positive and negative context words.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    confirms: Callable[[str], bool] = bool
    supporting: str = ""
    doubting: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that pass validation. Rejected matches are not retried."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                yield Span(
                    self.kind,
                    *match.span(),
                    self._score_in_context(text, *match.span()),
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        context_words = set(regex.findall(r"\p{L}+", context.lower()))
        bonus = (
            POSITIVE_CONTEXT_BONUS
            if context_words.intersection(self.supporting.split())
            else 0
        )
        penalty = (
            NEGATIVE_CONTEXT_PENALTY
            if context_words.intersection(self.doubting.split())
            else 0
        )
        return round(min(max(self.score + bonus - penalty, 0.0), 1.0), 6)


PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax telefon téléphone teléfono"
)
ORDER_CONTEXT_WORDS = "order invoice serial isbn sku tracking"
SECRET_PREFIX_PATTERN = (
    r"""(?i)(?:(?:key|token|secret|passw(?:or)?d)["']?[ \t]*[:=]|bearer )"""
)

# PII types identifiable by format alone: context cannot lower their score below `MIN_SCORE`.
# The lookbehinds prevent the search from restarting inside a character run that just failed to match.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.9,
        supporting="email mail contact write courriel correo",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        score=0.7,
        confirms=is_ipv4,
        supporting="ip address host client server login",
        doubting="version release build section",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        hint=r"[0-9]([ -]?[0-9]){12}",
        score=0.7,
        confirms=is_card_number,
        supporting="card credit debit visa mastercard amex karte carte tarjeta",
        doubting=ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.7,
        confirms=is_phone_number,
        supporting=PHONE_CONTEXT_WORDS,
        doubting=ORDER_CONTEXT_WORDS,
    ),
)

# The last two types resemble other numbers, so they need a positive context word to reach `MIN_SCORE`.
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        kind="iban",
        pattern=_iban_pattern(),
        hint=r"[A-Za-z]{2}[0-9]{2} ?[A-Za-z0-9]{4}",
        score=0.8,
        confirms=is_iban,
        supporting="iban account bank transfer konto compte cuenta",
    ),
    # The span covers only the secret value, not the name it is assigned to.
    Recognizer(
        kind="secret",
        pattern=SECRET_PREFIX_PATTERN + r"""[ \t]*+["']?\K[^\s"',;]{8,}+""",
        hint=SECRET_PREFIX_PATTERN,
        score=0.6,
        confirms=is_random_looking,
        supporting="api access auth authorization credentials private",
        doubting="public example sample placeholder",
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=r":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        confirms=is_ipv6,
        supporting="ip ipv address host client server login",
        doubting="fingerprint checksum",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"-[0-9]{2}-[0-9]{4}",
        score=0.35,
        confirms=is_social_security_number,
        supporting="ssn social security taxpayer",
        doubting=ORDER_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w+(]|[0-9)][ .-]?)\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}){1,4}(?![ .-]?[0-9])",
        hint=r"[0-9]{2}\)?[ .-][0-9]{2}",
        score=0.3,
        confirms=is_phone_number,
        supporting=PHONE_CONTEXT_WORDS,
        doubting=ORDER_CONTEXT_WORDS,
    ),
)


def _detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ).to_pylist():
            spans_by_row[row] += (
                span
                for span in recognizer.spans(texts[row].as_py())
                if span.score >= min_score
            )
    return spans_by_row


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in the full text that score at least `min_score`, ordered by recognizer, then start.

    Null and empty texts return an empty array. Spans of different types may overlap. Rows are processed
    independently: duplicates get identical results, other columns are ignored and empty input yields no rows.
    """

    @F.arrow_udf(SPANS_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            zip(
                Span._fields,
                (pa.string(), pa.int64(), pa.int64(), pa.float64()),
                strict=True,
            )
        )
        return pa.array(
            _detect_spans(texts, recognizers, min_score), pa.list_(span_type)
        )

    return find_spans(F.make_valid_utf8(text))


def redact_pii(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each span detected by `find_pii_spans` with a tag such as [EMAIL].

    Overlapping spans are merged and use the first span's tag. Nulls and texts without spans are unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _detect_spans(texts, recognizers, min_score)
        redacted = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        has_spans = pa.array(map(bool, spans_by_row), pa.bool_())
        return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))

    return redact(F.make_valid_utf8(text))
