"""Detect and mask PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

A chain of transducers normalises the text, handling homoglyphs, invisible characters, spelled-out
digits, and spelled-out "at" and "dot". Each transducer records the alignment between its output and input.
Detectors run on both the original and the normalised text. Spans found in the normalised text are
mapped back to source offsets, so that masking replaces exactly the obfuscated characters.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.tables import OperatorInput, read_table, with_computed_columns

# Cyrillic, Greek and punctuation homoglyphs, and their ASCII equivalents in the same order.
HOMOGLYPHS = "авекмнорстухіјѕԁАВЕКМНОРСТУХІЈЅ" + "αικνορτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" + "‐‒–−。"
ASCII_EQUIVALENTS = (
    "abekmhopctyxijsdABEKMHOPCTYXIJS" + "aikvoptuABEZHIKMNOPTYX" + "----."
)

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"),
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
)

# A bare "at" is a common word, so it is only read as "@" before a spelled-out domain ending in one of these TLDs.
TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "biz",
    "io",
    "co",
    "uk",
    "de",
    "fr",
    "es",
    "eu",
    "ru",
)

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"


class Span(NamedTuple):
    """A PII match as code point offsets, end exclusive. `disguised` marks matches found only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool


class Detector:
    """Detects one kind of PII using a regex and a validator for its matches.

    `run` is the pattern's leading character class. After a failed match, the search does not retry within
    the same run of those characters, which would take quadratic time and could never match.
    """

    def __init__(
        self,
        pattern: str,
        validator: Callable[[str], bool] = bool,
        run: str | None = None,
    ):
        self._here = re.compile(pattern)
        self._accepts = validator
        self._ahead = re.compile(f"(?<!{run}){pattern}") if run else self._here

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of valid, leftmost non-overlapping matches. Rejected matches are not rescanned."""
        position = 0
        while match := self._here.match(text, position) or self._ahead.search(
            text, position
        ):
            position = match.end()
            if self._accepts(match[0]):
                yield match.span()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


DETECTORS = {
    "email": Detector(
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", run="[A-Za-z0-9._%+-]"
    ),
    "ip": Detector(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip_address, run="[0-9]"),
    "card": Detector(r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    "phone": Detector(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(_extract_digits(text)) <= 15
    ),
}


class Alignment(NamedTuple):
    """Maps transducer output to source offsets: edit `i` rewrote the range `sources[i]` as `starts[i]` to `ends[i]`."""

    starts: list[int]
    ends: list[int]
    sources: list[tuple[int, int]]

    def source_of(self, start: int, end: int) -> tuple[int, int]:
        """Map an output span back to its source span."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self.starts, position) - 1
        if position < self.ends[edit_index]:
            return self.sources[edit_index]
        source_position = self.sources[edit_index][1] + position - self.ends[edit_index]
        return source_position, source_position + 1


class Transducer(NamedTuple):
    """Replaces each match of `pattern` with the result of `rewrite`."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment with the input."""
        pieces = []
        alignment = Alignment([0], [0], [(0, 0)])
        for match in self.pattern.finditer(text):
            if (replacement := self.rewrite(match)) != match[0]:
                pieces += [text[alignment.sources[-1][1] : match.start()], replacement]
                alignment.starts.append(alignment.ends[-1] + len(pieces[-2]))
                alignment.ends.append(alignment.starts[-1] + len(replacement))
                alignment.sources.append(match.span())
        return "".join(pieces) + text[alignment.sources[-1][1] :], alignment


_HOMOGLYPH_TABLE = str.maketrans(HOMOGLYPHS, ASCII_EQUIVALENTS)
_WORD_TO_DIGIT = {
    word: str(digit) for words in DIGIT_WORDS for digit, word in enumerate(words)
}


def _normalise_character(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalised = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPH_TABLE)
    return normalised if normalised.isascii() else character


def _deobfuscate_symbol(match: re.Match) -> str:
    return "@" if match[1].lower() in ("at", "@") else "."


_OBFUSCATED_DOMAIN_PATTERN = rf"(?:[a-z0-9-]++(?:\.| dot )){{0,5}}[a-z0-9-]++ dot (?:{'|'.join(TOP_LEVEL_DOMAINS)})\b"

TRANSDUCERS = (
    # Normalise homoglyphs, full-width and invisible characters. Accented Latin letters are left unchanged.
    Transducer(re.compile(r"[^\x00-\x7f\xc0-\xff]"), _normalise_character),
    # Convert spelled-out digits: "five" -> "5".
    Transducer(
        re.compile(
            rf"\b(?=\w{{2,6}}+\b)(?:{'|'.join(_WORD_TO_DIGIT)})\b", re.IGNORECASE
        ),
        lambda match: _WORD_TO_DIGIT.get(match[0].lower(), match[0]),
    ),
    # Restore "@" in "jo at example dot org", "jo at example[.]org" and "jo AT example.org", not "open at example.org".
    Transducer(
        re.compile(
            rf" (at(?= (?i:{_OBFUSCATED_DOMAIN_PATTERN}|[\w.-]++ ?[\[({{<] ?(?:dot|\.) ?[\])}}>]))|AT|@) (?=\w)"
        ),
        _deobfuscate_symbol,
    ),
    # Restore delimited symbols such as "[at]", "(dot)", "{.}" and "_at_".
    Transducer(
        re.compile(r"(?: [\[({<]|[\[({<_]) ?((?i:at|dot)|[@.]) ?(?:[\])}>] ?|_)"),
        _deobfuscate_symbol,
    ),
    Transducer(re.compile(r" (?<=\w )((?i:dot)|\.) (?=\w)"), _deobfuscate_symbol),
    # Join space-separated digits ("1 9 2.1 6 8" -> "192.168") and restore phone prefixes ("plus 44" -> "+44").
    Transducer(re.compile(r" (?<=(?<![0-9])[0-9] )(?=[0-9](?![0-9]))"), lambda _: ""),
    Transducer(re.compile(r"[Pp+](?i:(?<=\+)|(?<=\bp)lus) (?=[0-9])"), lambda _: "+"),
)

_PII_PREFILTER_PATTERN = re.compile("[0-9@]")


def find_spans(text: str) -> list[Span]:
    """Return PII spans ordered by kind, then start. Obfuscated spans within a plain span of that kind are omitted."""
    normalised, alignments = text, []
    for transducer in TRANSDUCERS:
        normalised, alignment = transducer.apply(normalised)
        alignments.insert(0, alignment)
    if not _PII_PREFILTER_PATTERN.search(normalised):
        return []
    spans = []
    for kind, detector in DETECTORS.items():
        plain_spans, obfuscated_spans = list(detector.find(text)), set()
        for start, end in detector.find(normalised) if normalised != text else ():
            for alignment in alignments:
                start, end = alignment.source_of(start, end)
            n_preceding = bisect_right(plain_spans, (start, len(text)))
            if not n_preceding or plain_spans[n_preceding - 1][1] < end:
                obfuscated_spans.add((start, end))
        spans += [
            Span(kind, *span, span in obfuscated_spans)
            for span in sorted([*plain_spans, *obfuscated_spans])
        ]
    return spans


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span with a `[KIND]` placeholder. Overlapping spans are merged and use the first span's kind."""
    pieces, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            pieces += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(pieces) + text[position:]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Detect PII in `text` and add the `spans` (kind, start, end, disguised) and `masked_text` columns.

    Null text is treated as empty. Rows are processed independently with no shuffle, so duplicate rows get
    the same result. Runtime is linear in text length. Empty input returns no rows.
    """

    def detect_and_mask(batch: pa.RecordBatch) -> tuple[list, list]:
        texts = [
            text.decode(errors="replace")
            for text in batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        spans = list(map(find_spans, texts))
        return spans, list(map(mask, texts, spans))

    operator_input = OperatorInput(documents, text="text")
    masked_df = with_computed_columns(
        operator_input.rows, detect_and_mask, f"spans {_SPANS_TYPE}, masked_text string"
    )
    return operator_input.result(masked_df, "spans", "masked_text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plain PII counts by kind, and the spans of both plain and obfuscated matches."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    counts = {
        kind: F.size(plain_spans) - F.size(F.array_remove(plain_spans["kind"], kind))
        for kind in DETECTORS
    }
    return find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
