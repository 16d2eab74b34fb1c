"""Detect and redact personally identifiable information (PII).

Regular expressions with validators detect email addresses, IP addresses, card numbers and phone numbers. A skip-chain
conditional random field adds context-dependent entities: names, secrets and other identifying numbers.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import RowAnnotator, annotate, decode, private_name
from loanloom.llm.crf import Span, Tagger, calibrate, fit_tagger
from loanloom.llm.lexicon import Lexicon
from loanloom.llm.natural_text import load_library_pages
from loanloom.llm.pii_examples import (
    generate_annotated_examples,
    build_standard_lexicon,
)

NUM_TRAINING_TEXTS = 1000

# Maximum fraction of PII-free natural text pages that the standard tagger may flag.
FALSE_POSITIVE_RATE = 0.005

_NOT_DIGIT = re.compile("[^0-9]")


def _is_email(match: re.Match) -> bool:
    return match["rest"] is not None


def _is_ip_address(match: re.Match) -> bool:
    return match["rest"] is not None and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _NOT_DIGIT.sub("", match[0])
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15


# Maps each kind to a required character (used as a prefilter), a pattern and a validator. The optional `rest` group
# lets an incomplete match be consumed in one pass instead of being retried from each of its characters.
_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (".", re.compile(r"[0-9][0-9]*(?P<rest>(?:\.[0-9]+){3})?"), _is_ip_address),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return, for each kind in turn, the leftmost non-overlapping matches that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _PATTERNS.items()
        if required_char in text
        for match in filter(is_valid, pattern.finditer(text))
    ]


@cache
def fit_standard_tagger(lexicon: Lexicon | None = None) -> Tagger:
    """Train a `name`, `number` and `secret` tagger on synthetic examples and calibrate it on real English and code.

    To improve recall, pass a lexicon from `build_standard_lexicon` with longer name lists, or use `fit_tagger` on real
    annotated texts. Training takes a few seconds and is cached per process.
    """
    tagger = fit_tagger(
        list(generate_annotated_examples(NUM_TRAINING_TEXTS, seed=1)),
        lexicon or build_standard_lexicon(),
    )
    return calibrate(tagger, load_library_pages(is_held_out=True), FALSE_POSITIVE_RATE)


def _combine_spans(text: str, tagger_spans: list[Span]) -> list[Span]:
    pattern_spans = find_pattern_spans(text)
    is_covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        is_covered[start:end] = b"\1" * (end - start)
    return pattern_spans + sorted(
        span for span in tagger_spans if not all(is_covered[span.start : span.end])
    )


def _make_span_annotator(
    tagger: Tagger, build_result: Callable[[str, list[Span]], object]
) -> RowAnnotator:
    tag = tagger.start()

    def annotate_batch(texts: list[bytes]) -> Iterator[tuple]:
        decoded = list(map(decode, texts))
        return (
            (build_result(text, _combine_spans(text, tagger_spans)),)
            for text, tagger_spans in zip(decoded, tag(decoded))
        )

    return annotate_batch


def find_personal_data(
    documents: DataFrame, tagger: Tagger, *, text: str = "text"
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and exclusive `end` (in code points) of all PII in the text.

    Pattern spans come first, then tagger spans sorted by kind, with each kind in text order. The tagger only adds
    spans, skipping any that the patterns already cover. Null or empty text has no spans.
    """
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return annotate(
        documents,
        text,
        schema,
        lambda: _make_span_annotator(tagger, lambda _, spans: list(map(tuple, spans))),
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as `<EMAIL>`. Overlapping spans are merged under the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_personal_data(
    documents: DataFrame, tagger: Tagger, *, text: str = "text"
) -> DataFrame:
    """Redact PII in the text column, preserving all rows and columns. Nulls and texts without PII are unchanged."""
    redacted_column = private_name("redacted")

    def make_annotator() -> RowAnnotator:
        return _make_span_annotator(
            tagger, lambda raw_text, spans: redact(raw_text, spans) if spans else None
        )

    annotated_df = annotate(
        documents, text, f"{redacted_column} string", make_annotator
    )
    return annotated_df.withColumn(text, F.coalesce(redacted_column, text)).drop(
        redacted_column
    )
