"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartquote.llm import personal_data, spans
from cartquote.llm.deobfuscation import DeobfuscatedText
from tests.llm.samples import create_documents_df, make_edge_case_documents


def find_reference_spans(text: str) -> list[tuple]:
    """Find PII spans by applying the base patterns directly, without optimization."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        doubled = (
            digit * (1 + n % 2) for n, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    matched_spans = [
        (kind, *match.span(), True)
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(matched_spans, key=lambda span: span[1])


PII_FRAGMENTS = [
    *"a@._+- (é0",
    "a.b",
    "@c.d",
    "1.2",
    ".256",
    ".007",
    "4111 1111",
    "+1",
    "000000",
    " dot ",
]
OBFUSCATION_FRAGMENTS = [
    "two",
    "\u200b",
    "ﬃ",
    "[at]",
    " dot ",
    "&#64;",
    "&#1;",
    "%2e",
    "_dot_",
    "triple ",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=3, max_size=25).map("".join))
def test_base_spans_match_reference(text):
    base_spans = [span for span in personal_data.find_pii_spans(text) if span.is_base]
    assert base_spans == find_reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(AT)mail(.)example{dot}org"),
        ("email", "jo dot doe at example dot com"),
        ("email", "jo at theatre dot org"),
        ("email", "jo at the [dot] example"),
        ("email", "jo @ example.com"),
        ("email", "jо\u200be＠ехample．com"),
        ("email", "oﬃce@example.org"),
        ("email", "jo&#64;example&#x2e;c&#111;m"),
        ("email", "jo%40example%2Ecom"),
        ("email", "jo_at_mail_dot_example_DOT_com"),
        ("email", "jo-AT-example-DOT-com"),
        ("email", "jo @ mail . example . com"),
        ("email", "jo\r\n[at]  example  [dot]\tcom"),
        ("card", "4111 l111 1I11 1111"),
        ("phone", "+44 2O 7946 O958"),
        ("phone", "plus one two three four five six seven eight nine"),
        ("phone", "oh double seven double oh nine triple oh one two"),
        ("ip", "one nine two dot zero dot two dot Seven"),
        ("ip", "192[.]0[.]2[.]٤٢"),
        ("card", "four one one one, 1111 1111 １１１１".replace(",", "")),
        ("phone", "plus one 202 five five five-zero one four two"),
        ("phone", "null drei null, zwei drei eins, zwei fünf eins null"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguised):
    text = f"😀 ﬁrst two\u200b lines… write: {disguised}, thanks"
    obfuscated_spans = [
        span for span in personal_data.find_pii_spans(text) if not span.is_base
    ]
    assert [(span.kind, text[span.start : span.end]) for span in obfuscated_spans] == [
        (kind, disguised)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com at one or two. The dot is red.",
        "one plus two is three; order 1234567890 came on 2024-01-02",
        "un " * 12,
        "We met at the dot com party, and worked at another dot com firm.",
        "Say one, two, three, four, five, six, seven, eight, nine. Then: "
        "neun acht sieben sechs fünf vier drei zwei eins null!",
        "example.com/a-look-at-the-dot-com-years, 100%40, 1234567890l, oh, double 2 trains 12345",
        "a_at_" * 20_000
        + " " * 100_000
        + "&#" * 50_000
        + "&#9999999; "
        + "1O" * 50_000,
        "a" * 300_000
        + "@ "
        + "1" * 300_000
        + ".1.1.1 "
        + "at " * 50_000
        + "two " * 50_000,
    ],
    ids=[
        "words",
        "numbers",
        "stutter",
        "phrases",
        "counting",
        "links",
        "half hidden",
        "long runs",
    ],
)
def test_text_without_pii_has_no_false_positives(text):
    assert personal_data.find_pii_spans(text) == []


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(["X", " ", *OBFUSCATION_FRAGMENTS])).map("".join))
def test_unchanged_characters_map_to_source_offsets(text):
    deobfuscated = DeobfuscatedText(text)
    source_spans = [
        deobfuscated.source_span(*match.span())
        for match in re.finditer("X", deobfuscated.text)
    ]
    assert source_spans == [match.span() for match in re.finditer("X", text)]


def test_summary_and_redaction_handle_edge_cases(spark):
    text = "é 192.0.2.1@example.com or al [at] example.org"
    docs = create_documents_df(spark, [(1, text), *make_edge_case_documents()])
    summaries = spans.summarize_spans(
        personal_data.find_personal_data(docs), personal_data.KINDS
    ).collect()
    base_spans = "email:2:23,ip:2:11"
    digest = sha256(base_spans.encode()).hexdigest()
    assert tuple(summaries[0]) == (1, 1, 1, 0, 0, digest, f"{base_spans},email:27:46")
    assert [row[1:] for row in summaries[1:]] == [
        (0, 0, 0, 0, sha256().hexdigest(), "")
    ] * 9
    redacted = [
        row.redacted for row in personal_data.redact_personal_data(docs).collect()
    ]
    assert redacted == ["é [EMAIL] or [EMAIL]", *[None] * 9]
    assert (
        personal_data.find_personal_data(create_documents_df(spark, [])).collect() == []
    )
