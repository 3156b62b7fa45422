"""PII detection tests. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm.personal_data import (
    find_personal_data,
    find_spans,
    personal_data_spans,
)
from tests.llm.corpora import documents
from tests.support import assert_same_rows, collect_rows


def reference_pii_spans(text):
    def extract_digits(match):
        return re.findall("[0-9]", match)

    def is_luhn_valid(match):
        weighted = "".join(
            str(int(digit) * (1 + i % 2))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(map(int, weighted)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.ann [at] example [dot] org"),
        ("email", "jo(AT)mail(.)example{dot}com"),
        ("email", "jo dot ann at mail dot example dot com"),
        ("email", "jo at example[.]org"),
        ("email", "jo AT example.org"),
        ("email", "jo @ example . org"),
        ("email", "j\u043e\uff20ex\u0430mple.\u200borg"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "１９２．０．２．１７"),
        ("card", "four one one one 1111 1111 one one one one"),
        ("card", "4111\u00a01111\u200b1111 ١١١١"),
        ("phone", "plus one five five five zero one zero zero one nine nine"),
        ("phone", "+49 drei null fünf 555 0100"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguise):
    text = f"🙂 ﬁve\u200b or two [at] é: {disguise}, and so on"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text)
    ] == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        "open at example.org",
        "meet at the dot",
        "one or two, at six",
        "v1.2.3",
        "Привет, мир",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_spans(text) == []


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ 0(é",
                "b.c",
                "1.",
                "256",
                "007",
                "4111111111111111",
                " at ",
                "two",
                "\u200b",
            ]
        )
    )
)
def test_unobfuscated_spans_match_reference(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_pii_spans(text)


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "7", "7.", "+1 ", "a@", "a dot ", " at a", "six "):
        find_spans("@" + fragment * 60_000)
    assert time.process_time() - start_time < 20


def test_masks_pii_in_text(spark):
    rows = [
        (1, "Write to jo [at] example.org or 192.0.2.1."),
        (2, None),
        (3, "+4222222222222"),
    ]
    result = find_personal_data(documents(spark, rows)).select("doc_id", "masked_text")
    assert_same_rows(
        collect_rows(result),
        [(1, "Write to [EMAIL] or [IP]."), (2, ""), (3, "[PHONE]")],
    )


def test_sample_matches_reference(spark, sample_dir):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans = reference_pii_spans(row["text"] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(collect_rows(personal_data_spans(spark, sample_dir)), expected)
