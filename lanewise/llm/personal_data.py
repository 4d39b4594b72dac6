"""Personal data (PII) detection: regexes find spans, validators confirm them, and context words adjust scores.

All logic uses column expressions, so a scan needs no shuffle or Python UDF. The patterns use possessive
quantifiers and lookbehinds so that long runs of digits or letters match in linear time without stack growth.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import let, prefix_sums, total
from lanewise.llm.corpus import text_or_empty
from lanewise.llm.redaction import redact_spans

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.2

# Context words suggesting that a number identifies an object rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "ticket",
    "tracking",
    "version",
)

_SPANS_TYPE = "array<struct<start: bigint, rank: int, end: bigint, kind: string, recognizer: string, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of personal data.

    The leftmost non-overlapping matches of ``pattern`` that pass ``is_valid`` get ``score`` as their base score.
    ``trigger`` is a cheap prefilter pattern that every match contains; texts without it are skipped.
    """

    name: str
    kind: str
    trigger: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: tuple[str, ...]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _weighted_digit_sum(
    digits: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    return total(
        F.transform(
            F.split(digits, ""),
            lambda digit, index: term_fn(F.ascii(digit) - ord("0"), index),
        )
    )


def passes_luhn(digits: Column) -> Column:
    """Validate a card's Luhn checksum: every second digit from the right is doubled and its digits are summed."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _weighted_digit_sum(F.reverse(digits), luhn_term) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Validate an IBAN's mod-97 checksum, where A to Z map to 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid(digits: Column) -> Column:
        return F.when(
            F.length(digits).between(min_digits, max_digits), passes_luhn(digits)
        ).otherwise(False)

    return lambda match: let(_extract_digits(match), is_valid)


def _is_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_ipv6(match: Column) -> Column:
    n_groups = F.regexp_count(match, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(match, F.lit("::"))
    well_formed = ~match.rlike(":::|[^:]{5}|^:[^:]|[^:]:$") & match.rlike("[0-9]")
    return well_formed & (
        ((n_double_colons == 0) & (n_groups == 8))
        | ((n_double_colons == 1) & n_groups.between(3, 7))
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _is_routing_number(match: Column) -> Column:
    return (
        _weighted_digit_sum(
            match, lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]
        )
        % 10
        == 0
    )


def _always_valid(_match: Column) -> Column:
    return F.lit(True)


# Country codes by IBAN length.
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
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Context words that often appear near each kind of personal data.
_EMAIL_WORDS = ("contact", "e-mail", "email", "mail", "mailto", "write")
_IP_WORDS = ("address", "client", "host", "ip", "login", "server")
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "telephone",
    "téléphone",
)
_ACCOUNT_WORDS = ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer")

# These base scores are high enough that negative context never drops a span below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        name="email",
        kind="email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=_always_valid,
        score=0.9,
        supporting_words=_EMAIL_WORDS,
    ),
    Recognizer(
        "ip",
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.75,
        _IP_WORDS,
    ),
    Recognizer(
        "card",
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        _make_card_validator(14, 19),
        0.8,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.75,
        _PHONE_WORDS,
    ),
)

# Recognizers with a base score below MIN_SCORE need a nearby supporting word to reach the threshold.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        name="iban",
        kind="iban",
        trigger="[0-9]",
        pattern=rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        is_valid=passes_mod97,
        score=0.9,
        supporting_words=_ACCOUNT_WORDS,
    ),
    Recognizer(
        name="ipv6",
        kind="ip",
        trigger=":",
        pattern=r"(?<![\w:])(?=[0-9A-Fa-f]{0,4}:)[0-9A-Fa-f:]{6,39}+(?![\w:])",
        is_valid=_is_ipv6,
        score=0.6,
        supporting_words=_IP_WORDS,
    ),
    Recognizer(
        name="short_card",
        kind="card",
        trigger="[0-9]",
        pattern="[0-9](?:[ -]?[0-9])++",
        is_valid=_make_card_validator(12, 13),
        score=0.3,
        supporting_words=_CARD_WORDS,
    ),
    Recognizer(
        name="national_phone",
        kind="phone",
        trigger="[0-9]",
        pattern=r"[+(0-9][ ()/0-9-]{7,18}[0-9](?![0-9])",
        is_valid=lambda match: ~match.startswith("+")
        & F.length(_extract_digits(match)).between(9, 12),
        score=0.3,
        supporting_words=_PHONE_WORDS,
    ),
    Recognizer(
        name="social_security",
        kind="ssn",
        trigger="[0-9]",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=_is_social_security_number,
        score=0.4,
        supporting_words=("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        name="bank_routing",
        kind="routing",
        trigger="[0-9]",
        pattern=r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])",
        is_valid=_is_routing_number,
        score=0.3,
        supporting_words=("aba", "routing"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``personal_data`` column: an array of (kind, start, end, score, recognizer) per row.

    Offsets are zero-based code point positions, and ends are exclusive. Spans are sorted by start, then by the
    order of ``recognizers``; spans from different recognizers may overlap. A score increases by SUPPORT if a
    supporting word appears within CONTEXT_CHARS of the span, without crossing another match of the recognizer,
    and decreases by DOUBT if a negative context word does. Null and empty texts return an empty array. Each row
    is scanned independently, regardless of id or length. An existing ``personal_data`` column is overwritten,
    and an empty corpus returns no rows.
    """
    return docs.withColumn(
        "personal_data", personal_data_spans(text_or_empty(), recognizers, min_score)
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``redacted_text``, with personal data replaced by placeholders such as ``<EMAIL>`` and ``<CARD>``.

    Uses the same spans as ``find_personal_data``; overlapping spans share the first span's placeholder. Null and
    empty texts return an empty string. An existing ``redacted_text`` column is overwritten, and an empty corpus
    returns no rows.
    """
    spans_expr = personal_data_spans(text_or_empty(), recognizers, min_score)
    return docs.withColumn(
        "redacted_text",
        let(spans_expr, lambda spans: redact_spans(text_or_empty(), spans)),
    )


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the personal data spans in a text column, as described in ``find_personal_data``."""

    def find_spans_for_trigger(trigger: str) -> Column:
        span_arrays = [
            _find_spans(text, rule, rank)
            for rank, rule in enumerate(recognizers)
            if rule.trigger == trigger
        ]
        return F.when(text.rlike(trigger), F.concat(*span_arrays)).otherwise(
            _empty_spans()
        )

    spans = F.concat(
        *map(
            find_spans_for_trigger,
            dict.fromkeys(recognizer.trigger for recognizer in recognizers),
        )
    )
    sorted_spans = F.sort_array(
        F.filter(spans, lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score", "recognizer")
    return F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a recognizer's validated spans. Offsets are cumulative lengths of the alternating gaps and matches."""

    def build_valid_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            span = F.struct(
                (ends[index] - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                ends[index].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.lit(recognizer.name).alias("recognizer"),
                _score_match(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return F.when(recognizer.is_valid(match), span)

        return F.filter(F.transform(matches, build_span), lambda span: span.isNotNull())

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return let(
            prefix_sums(lengths), lambda ends: build_valid_spans(matches, gaps, ends)
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(
            F.exists(matches, lambda match: recognizer.is_valid(match)), spans
        ).otherwise(_empty_spans())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ",
        F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS),
        F.substring(after, 1, CONTEXT_CHARS),
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        ).cast("int")

    score = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.supporting_words)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)
