"""Tests for PII detection against reference regexes and for quasi-identifier redaction. All PII is synthetic."""

from __future__ import annotations

import random
import re

from ledgerloom.llm import personal_data
from ledgerloom.llm.documents import step
from ledgerloom.llm.personal_data import sanitise
from ledgerloom.llm.queries import personal_data_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_rows, sha256, write_corpus
from tests.support import assert_rows_equal


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_entities(rows):
    for doc_id, text in rows:
        spans = [
            (match.start(), priority, entity_type, match.end())
            for priority, (entity_type, (pattern, is_valid)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        spans_text = ",".join(
            f"{entity_type}:{start}:{end}"
            for start, _, entity_type, end in sorted(spans)
        )
        yield doc_id, *[
            sum(span[2] == entity_type for span in spans)
            for entity_type in REFERENCE_PATTERNS
        ], sha256(spans_text)


def assert_entities(report_df, rows):
    actual = report_df.collect()
    assert_rows_equal([row[:-1] for row in actual], expected_entities(rows))
    for row in actual:
        assert (
            sha256(
                ",".join(s for s in row.spans.split(",") if not s.startswith("term:"))
            )
            == row.base_sha256
        )


def test_detects_entities_in_random_fragments(spark, tmp_path):
    fragments = [
        "a@b.co",
        "@",
        ".",
        "-",
        "+",
        " ",
        "_x",
        "😀",
        "é",
        "1.2",
        "0255.3",
        "256",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 01"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "9" * 30 + ".1.1.1", "000000000000"]),
        (None, "a@b.co"),
        (3, texts[3]),
    ]
    assert_entities(personal_data_spans(spark, write_corpus(tmp_path, rows)), rows)


def test_handles_long_repetitive_text_and_many_entities(spark):
    emails_text = " ".join(f"ü user{i}@example.com" for i in range(20_000))
    rows = list(
        enumerate(
            [
                "x" * 500_000 + "@",
                "1 " * 200_000,
                "7" * 500_000,
                "a@b" + ".c" * 100_000,
                emails_text,
            ],
            1,
        )
    )
    expected = [*rows[:3], (4, "[EMAIL]"), (5, " ".join(["ü [EMAIL]"] * 20_000))]
    assert_rows_equal(
        sanitise(documents(spark, rows)).select("doc_id", "sanitised"), expected
    )


def test_overlapping_entities_are_all_masked(spark):
    rows = [
        (1, "é 10.0.0.1@example.com é"),
        (2, "+000000000000."),
        (3, None),
        (4, "room 12"),
    ]
    expected = [
        (1, [("email", 2, 22), ("ip", 2, 10)], "é [EMAIL] é"),
        (2, [("phone", 0, 13), ("card", 1, 13)], "[PHONE]."),
        (3, [], None),
        (4, [], "room 12"),
    ]
    assert_rows_equal(sanitise(documents(spark, rows)).drop("text"), expected)


def test_texts_with_only_non_pii_numbers_are_not_materialised(spark, monkeypatch):
    materialised_dfs = []
    monkeypatch.setattr(
        personal_data,
        "step",
        lambda df: materialised_dfs.append(step(df)) or materialised_dfs[-1],
    )
    rows = [
        (1, "In 1999, 3 + 4 cost $12.50 @ stall 7 (v1.2.3)."),
        (2, "Since 2001: a@example.com"),
    ]
    sanitised_df = sanitise(documents(spark, rows)).select("doc_id", "sanitised")
    assert_rows_equal(sanitised_df, [rows[0], (2, "Since 2001: [EMAIL]")])
    assert_rows_equal(materialised_dfs[0], rows[1:])


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark, as_on_a_cluster):
    # The email appears in 3 of 300 documents. "Quillfeather" occurs only in those, so its disclosure risk is 1.
    # "Orsk" occurs in 4: 1 - log(4/3) / log(100) = 0.94. "Baker" occurs in 30: 1 - log(10) / log(100) = 0.5.
    email_rows = [
        (1, "the baker Quillfeather of Orsk: q@example.com"),
        (2, "Q@example.com is the baker quillfeather of Orsk"),
        (3, "Orsk 😀 baker q@example.com Quillfeather, seldom"),
    ]
    other_rows = [
        (4, "the town of Orsk"),
        (5, "Twice once 10.0.0.1"),
        (6, "twice: 10.0.0.1"),
    ]
    other_rows += [
        (doc_id, "the baker of it" if doc_id < 34 else "the rest of it")
        for doc_id in range(7, 301)
    ]
    rows_by_id = {
        row.doc_id: row
        for row in sanitise(documents(spark, email_rows + other_rows)).collect()
    }
    assert [rows_by_id[doc_id].sanitised for doc_id in range(1, 7)] == [
        "the baker  of [NAME]: [EMAIL]",
        "[EMAIL] is the baker  of [NAME]",
        "[NAME] 😀 baker [EMAIL] , seldom",
        "the town of Orsk",
        " once [IP]",
        ": [IP]",
    ]
    assert [tuple(span) for span in rows_by_id[3].spans] == [
        ("term", 0, 4),
        ("email", 13, 26),
        ("term", 27, 39),
    ]
    assert all(
        row.sanitised == row.text for doc_id, row in rows_by_id.items() if doc_id > 6
    )


def test_report_on_sample_data(spark, samples):
    folder = samples / "sf0.01"
    assert_entities(
        personal_data_spans(spark, folder),
        read_rows(folder, "documents", "doc_id", "text"),
    )
