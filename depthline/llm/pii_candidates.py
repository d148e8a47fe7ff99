"""Candidate PII spans and the features used to classify them, implemented entirely in Spark SQL.

The patterns use possessive quantifiers and match only at the start of a run of their characters,
so they run in linear time and do not overflow the stack on texts of any length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthline.llm.expressions import find_all, let, running

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

CONTEXT_CHARS = 32

# Context keywords that indicate each kind of PII, and keywords that indicate non-PII identifiers.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv6|address|host|server|client|from",
    "card": "card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon",
    "national_id": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "secret": "token|key|apikey|secret|password|passwd|bearer|credential",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|sku|serial|version|commit|checksum|sha|md5|hash|build|ref|ticket|item|part|"
    "tracking|timestamp|total"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(find_all(F.reverse(digits), "."), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def _is_card(value: Column, min_digits: int = 16) -> Column:
    return let(
        _extract_digits(value),
        lambda d: F.length(d).between(min_digits, 19) & _passes_luhn(d),
    )


def _is_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6(value: Column) -> Column:
    n_groups = F.size(F.split(value, ":"))
    n_double_colons = F.regexp_count(value, F.lit("::"))
    return F.when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & value.rlike("[0-9]")
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return F.aggregate(find_all(rotated, "[A-Z0-9]"), F.lit(0), update_mod97) == 1


CHECKSUMS = {"card": lambda value: _is_card(value, min_digits=13), "iban": _is_iban}


class PatternRecognizer(NamedTuple):
    """A regex that finds candidate spans for one kind of PII, with a format validator.

    A well-formed match from a `decisive` recognizer is PII regardless of context. `needs` is a
    cheaper prefilter pattern: texts that do not match it are skipped.
    """

    kind: str
    needs: str
    pattern: str
    well_formed: Callable[[Column], Column]
    decisive: bool = False


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_SEPARATOR = r" ?[\[(]{}[\])] ?"

RECOGNIZERS = (
    PatternRecognizer(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        decisive=True,
    ),
    PatternRecognizer(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, decisive=True
    ),
    PatternRecognizer(
        "card", "[0-9]", r"[0-9](?:[ -]?[0-9]){15,}+", _is_card, decisive=True
    ),
    PatternRecognizer(
        "phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, decisive=True
    ),
    PatternRecognizer(
        "email",
        r"[\[(]",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_OBFUSCATED_SEPARATOR.format('at')}[a-z0-9-]++"
        rf"(?:(?:\.|{_OBFUSCATED_SEPARATOR.format('dot')})[a-z0-9-]++)++",
        lambda value: value.rlike("[A-Za-z]{2}$"),
    ),
    PatternRecognizer(
        "ip",
        ":",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        _is_ipv6,
    ),
    PatternRecognizer(
        "card",
        "[0-9]",
        r"(?<!\d)(?:\d{13,19}|\d{4}([ -])(?:\d{6}\1\d{4,5}|(?:\d{4}\1){2}\d{4}))(?!\d)",
        CHECKSUMS["card"],
    ),
    PatternRecognizer(
        "phone",
        "[0-9]",
        r"(?=[(0-9])(?<![\w+.-])(?:\(\d{2,4}\) ?|\d{2,4}[ .-]?)\d{3,4}[ .-]?\d{4}(?!\w)",
        lambda value: value.rlike(r"^(\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}$"),
    ),
    PatternRecognizer(
        "national_id",
        "[0-9]",
        r"(?=[0-9])(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        lambda value: value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
    ),
    PatternRecognizer(
        "iban",
        "[0-9]",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        CHECKSUMS["iban"],
    ),
    PatternRecognizer(
        "secret",
        "[0-9]",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        lambda value: value.rlike("[0-9][A-Za-z]") & value.rlike("[A-Za-z][0-9]"),
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return the spans matched by all recognizers. Spans may overlap.

    Each span has a `kind`, `start`, exclusive `end`, `value`, the context `before`
    and `after` it, and the `well_formed` and `decisive` flags.
    """
    prefilters = sorted({recognizer.needs for recognizer in RECOGNIZERS})

    def run_recognizers(prefilter_matches: Column) -> Column:
        span_arrays = [
            F.when(
                prefilter_matches[prefilters.index(recognizer.needs)],
                _find_match_spans(text, index),
            )
            for index, recognizer in enumerate(RECOGNIZERS)
        ]
        return F.concat(*(spans.otherwise(F.array()) for spans in span_arrays))

    return let(
        F.array(*(text.rlike(pattern) for pattern in prefilters)), run_recognizers
    )


def span_features(span: Column) -> Column:
    """Return a candidate span's format and context features as an array of doubles."""
    value = span.value
    before = span.before
    after = span.after
    keywords = F.create_map(
        *(
            F.lit(text)
            for kind in KINDS
            for text in (kind, _keyword_pattern(CONTEXT_KEYWORDS[kind]))
        )
    )

    def char_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    features = [
        *(span.kind == kind for kind in KINDS),
        span.well_formed,
        F.length(value),
        *map(char_ratio, ("[0-9]", "[A-Z]", "[g-zG-Z]", "[^A-Za-z0-9]")),
        char_ratio("[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"),
        F.regexp_like(before, keywords[span.kind]),
        before.rlike(_keyword_pattern(NON_PII_KEYWORDS)),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[\w/#$]\z|[0-9][.,]\z") | after.rlike(r"^(?:[\w/]|[.,][0-9])"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _keyword_pattern(keywords: str) -> str:
    return f"(?i)(?<![a-z])(?:{keywords})(?![a-z])"


def _find_match_spans(text: Column, index: int) -> Column:
    """Return one recognizer's spans. Spark has no match offsets, so sum the match and gap lengths."""
    recognizer = RECOGNIZERS[index]

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (ends[i + 1] - F.length(value)).alias("start"),
                ends[i + 1].alias("end"),
                value.alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
                recognizer.well_formed(value).alias("well_formed"),
                F.lit(recognizer.decisive).alias("decisive"),
            )

        return F.transform(matches, build_span)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda v, i: (F.length(gaps[i]) + F.length(v)).cast("long")
        )
        return let(
            running(lengths, lambda acc, x: acc + x),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(find_all(text, recognizer.pattern), to_spans)
