"""Detect and mask personally identifiable information (PII) using only built-in Spark expressions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower their score. Everything is a projection of the text column: there is no shuffle and no
Python on the executors.

The patterns use possessive quantifiers and look-behinds so that matching takes linear time and cannot
overflow the stack, however long a run of letters or digits is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike, as_column
from labmeter.llm.documents import text_or_empty

MIN_SCORE = 0.4

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2
_SPANS_PER_BLOCK = 256
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of ``value`` pass the Luhn checksum used by payment cards."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit.cast("int")]).otherwise(
            digit.cast("int")
        ),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Check whether an IBAN equals 1 modulo 97, with its first four characters moved to the end and A-Z as 10-35."""
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4].|1?.?.?)$"),
    )


def _has_phone_length(number: Column) -> Column:
    return F.regexp_count(number, F.lit("[0-9]")).between(8, 15)


def _is_issuable_ssn(number: Column) -> Column:
    return ~number.rlike("^(000|666|9)|-00-|-0000$")


def _digit_run_pattern(min_digits: int, max_digits: int) -> str:
    """Build a regex for a complete digit run in the given length range, allowing a space or hyphen between digits."""
    return rf"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){{{min_digits - 1},{max_digits - 1}}}+(?![ -]?[0-9])"


@dataclass(frozen=True)
class Recognizer:
    """The detection rule for one kind of PII.

    The leftmost non-overlapping matches of ``pattern`` that pass ``validator`` get ``score``. A word
    from ``support`` within 40 characters adds 0.3, and one from ``doubt`` subtracts 0.2. ``trigger`` is
    a cheaper prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    validator: Callable[[Column], Column] | None = None
    support: Sequence[str] = ()
    doubt: Sequence[str] = ()


_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "imei")

# These four recognizers meet the default threshold regardless of context.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    trigger="@",
    score=0.7,
    support=("email", "mail", "contact", "write", "courriel", "correo"),
    doubt=("ssh", "git", "npm"),
)
IP = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    trigger="[0-9]",
    score=0.6,
    validator=_has_valid_octets,
    support=("ip", "address", "host", "server", "client", "login"),
    doubt=("version", "release", "section", "build"),
)
CARD = Recognizer(
    "card",
    _digit_run_pattern(16, 19),
    "[0-9]",
    0.7,
    passes_luhn,
    _CARD_WORDS,
    _SERIAL_WORDS,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    "[0-9]",
    0.6,
    _has_phone_length,
    _PHONE_WORDS,
    _SERIAL_WORDS,
)

IBAN = Recognizer(
    "iban",
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| [0-9][A-Z0-9]{0,2})?(?![A-Za-z0-9])",
    trigger="[0-9]",
    score=0.7,
    validator=passes_mod97,
    support=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
)

# These three are prone to false positives, and reach the default threshold only with a supporting context word.
SHORT_CARD = Recognizer(
    "short_card",
    _digit_run_pattern(13, 15),
    "[0-9]",
    0.25,
    passes_luhn,
    _CARD_WORDS,
    _SERIAL_WORDS,
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?=[(0-9])(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
    trigger="[0-9]",
    score=0.25,
    support=_PHONE_WORDS,
    doubt=_SERIAL_WORDS,
)
SSN = Recognizer(
    "ssn",
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    trigger="[0-9]",
    score=0.25,
    validator=_is_issuable_ssn,
    support=("ssn", "social security", "taxpayer"),
    doubt=_SERIAL_WORDS,
)

RECOGNIZERS = (EMAIL, IP, CARD, PHONE, IBAN, SHORT_CARD, LOCAL_PHONE, SSN)


def detect_pii_spans(
    text: ColumnLike,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``(kind, start, end, score)`` PII spans, ordered by recognizer and then by start.

    Positions are zero-based code point offsets and ``end`` is exclusive. Spans of different kinds may overlap.
    A null or empty text has no spans.
    """
    text = text_or_empty(text)
    triggers = list(dict.fromkeys(recognizer.trigger for recognizer in recognizers))

    def run_recognizers(triggered: Column) -> Column:
        no_spans = F.array().cast(_SPANS_SCHEMA)
        span_arrays = [
            F.when(
                triggered[triggers.index(recognizer.trigger)],
                _find_matches(text, recognizer),
            ).otherwise(no_spans)
            for recognizer in recognizers
        ]
        return F.filter(F.concat(*span_arrays), lambda span: span["score"] >= min_score)

    return _let(
        F.array(*[text.rlike(trigger) for trigger in triggers]), run_recognizers
    )


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` found by :func:`detect_pii_spans`.

    Rows are processed independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    spans = detect_pii_spans(text_col, recognizers, min_score)
    return docs.select(F.col(id_col).alias("doc_id"), spans.alias("spans"))


def mask_spans(text: ColumnLike, spans: ColumnLike) -> Column:
    """Replace each span in the text with ``<kind>``. Overlapping spans share the mask of the first, longest one."""
    text = as_column(text)
    sortable = F.transform(
        spans,
        lambda span: F.struct(
            span.start, (-span.end).alias("order"), span.end, span.kind
        ),
    )

    def mask(sorted_spans: Column, utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_segment(span: Column, offset: Column) -> Column:
            masked = F.concat(
                slice_text(offset, span.start), F.lit("<"), span.kind, F.lit(">")
            )
            return F.when(span.isNull(), slice_text(offset, F.length(text))).when(
                span.start >= offset, masked
            )

        max_ends = F.array_prepend(_prefix_scan(F.greatest, sorted_spans["end"]), 0)
        return F.array_join(F.zip_with(sorted_spans, max_ends, render_segment), "")

    # UTF-32 is fixed-width, so a position can be located without scanning the preceding text.
    inputs = F.struct(
        F.array_sort(sortable).alias("ordered"), F.encode(text, "UTF-32").alias("wide")
    )
    return F.when(
        text.isNotNull(),
        _let(inputs, lambda bound: mask(bound["ordered"], bound["wide"])),
    )


def _find_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return a scored span for every match. The score is null if the validator rejects the match.

    Spark does not return match offsets. The text alternates between gaps and matches, so their cumulative
    lengths give the offsets, and the adjacent gaps provide the context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            add,
            F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match)),
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, matches[i], gaps[i], gaps[i + 1]).alias(
                    "score"
                ),
            ),
        )

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, recognizer.pattern))
        return _let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(
    recognizer: Recognizer, match: Column, text_before: Column, text_after: Column
) -> Column:
    context_chars = F.lit(_CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(text_before, context_chars), F.left(text_after, context_chars)
    )
    score = F.lit(recognizer.score)
    for words, delta in (
        (recognizer.support, _CONTEXT_BOOST),
        (recognizer.doubt, -_CONTEXT_PENALTY),
    ):
        if words:
            words_pattern = "|".join(rf"\Q{word}\E" for word in words)
            score += F.when(
                context.rlike(rf"(?iU)\b(?:{words_pattern})\b"), delta
            ).otherwise(0.0)
    score = F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 6)
    return F.when(recognizer.validator(match), score) if recognizer.validator else score


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it inside other lambdas."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(
    combine: Callable[[Column, Column], Column], numbers: Column
) -> Column:
    """Compute the cumulative sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so the results are built in blocks; otherwise a text with a million
    matches would take quadratic time.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial).cast("array<int>"),
            lambda acc, value: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), value))
            ),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SPANS_PER_BLOCK)
        )
        return F.transform(
            starts, lambda start: F.slice(values, start, _SPANS_PER_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        initials = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                initials,
                lambda block, init: F.slice(scan(block, init), 2, F.size(block)),
            )
        )

    return _let(_let(numbers, split_into_blocks), scan_blocks)
