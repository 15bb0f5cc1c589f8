"""Tests for PII detection and sanitisation. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import ODD_ROWS, documents, with_conflicting_columns
from wickline.llm import personal_data
from wickline.llm.personal_data import (
    KINDS,
    Policy,
    compute_disclosures,
    entity_type_from_list,
    sanitise,
)
from wickline.llm.queries import personal_data_report


def digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(match)[::-1])
    )
    return 12 <= len(digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_ENTITY_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(part) <= 255 for part in match.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(digits(match)) <= 15,
    ),
}


def reference_pii_summary(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_ENTITY_TYPES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    joined = ",".join(span for *_, span in spans)
    return (
        doc_id,
        *(joined.count(kind) for kind in REFERENCE_ENTITY_TYPES),
        hashlib.sha256(joined.encode()).hexdigest(),
    )


def test_detected_entities_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    pieces = [
        "a@b.example",
        "10.0.0.255",
        "4111111111111111",
        "+1 (202) 555-0100",
        "256",
        "007",
    ]
    texts = [
        "".join(rng.choices([*pieces, *"😀é.@_-+1x\n\ufeff  "], k=size % 25))
        for size in range(400)
    ]
    edge_cases = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "+378282246310005",
        "1.1.1.99999999999",
    ]
    rows = [*enumerate(texts + edge_cases), *ODD_ROWS]
    with_conflicting_columns(documents(spark, rows), "spans", "entities").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = personal_data_report(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in report], [reference_pii_summary(*row) for row in rows]
    )
    for row in report:
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_ENTITY_TYPES
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def town_corpus() -> list[tuple]:
    """Build rows where an email always co-occurs with two rare words, only one of which has a common prefix."""
    with_email = [
        f"note {letter}: the Zyxford baker ann@mail.example writes" for letter in "abc"
    ]
    background = [f"note {letter}: the bank writes" for letter in "abc" * 20]
    return list(
        enumerate(
            [
                *with_email,
                *background,
                "the unique bob@mail.example",
                "the unique bob@mail.example",
            ]
        )
    )


def test_disclosure_is_fraction_of_entity_information_content(spark):
    rows = town_corpus()
    actual = {
        row.term: row.disclosure
        for row in compute_disclosures(documents(spark, rows)).collect()
    }
    assert actual["zyxford"] == actual["baker"] == actual["zy*"] == pytest.approx(1)
    assert actual["the"] == pytest.approx(0)
    assert actual["ba*"] == pytest.approx(
        math.log((3 / 63) / (3 / len(rows))) / math.log(len(rows) / 3)
    )
    assert actual["unique"] == pytest.approx(1)


def test_generalises_or_removes_risky_terms_and_preserves_other_text(spark):
    redactions = {
        "\ufeff😀 +378282246310005\ufeff and Carla Voss.": "\ufeff😀 [PHONE]\ufeff and [NAME].",
        "1.2.3.4@host.example 4111 1111 1111 1111": "[EMAIL] [CARD]",
        "a" * 300_000
        + " "
        + "1" * 300_000
        + " c@d.example": "a" * 300_000
        + " "
        + "1" * 300_000
        + " [EMAIL]",
        "".join(f"é u{number}@d.example, " for number in range(5000)): "é [EMAIL], "
        * 5000,
    }
    rows = [*town_corpus(), *ODD_ROWS, *enumerate(redactions, 100)]
    for _, text in rows[:3]:
        redactions[text] = text.replace(
            "Zyxford baker ann@mail.example", "[REMOVED] ba* [EMAIL]"
        )
    redactions["the unique bob@mail.example"] = "the unique [EMAIL]"

    docs = with_conflicting_columns(
        documents(spark, rows), "spans", "entities", "document", "digest"
    )
    cleaned = sanitise(
        docs,
        Policy(
            kinds=(*KINDS, entity_type_from_list("name", ["carla voss"])), min_support=2
        ),
    )
    assert cleaned.dtypes == docs.dtypes
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    assert_same_rows(cleaned.select("doc_id", "text").collect(), expected)


def test_masks_rare_words_at_any_position_only_in_documents_with_entities(spark):
    filler = "the " * 500
    background = ["the bank Elsewhere"] * 20
    texts = [f"Banwell eve@mail.example {filler}Banfield Faraway Banwell", *background]
    cleaned = sanitise(documents(spark, enumerate(texts))).collect()
    assert_same_rows(
        cleaned, enumerate([f"ba* [EMAIL] {filler}ba* [REMOVED] ba*", *background])
    )


def test_masks_identifying_terms_in_all_documents(spark):
    distinct_texts = [
        f"{'the ' * repeats}Zyxford ann@mail.example" for repeats in range(9)
    ]
    duplicate_texts = ["the Quimby bob@mail.example"] * 9
    texts = [
        "Zyxford has diabetes",
        "Quimby has asthma",
        *distinct_texts,
        *duplicate_texts,
        *["the bank has"] * 200,
    ]
    cleaned = dict(sanitise(documents(spark, enumerate(texts))).collect())
    expected = [
        "[REMOVED] has diabetes",
        "Quimby has asthma",
        "[REMOVED] [EMAIL]",
        "the [REMOVED] [EMAIL]",
    ]
    assert [cleaned[doc_id] for doc_id in (0, 1, 2, 11)] == expected


def reference_sanitise(texts: list[str], policy: Policy) -> list[str]:
    """Sanitise by scoring every (email, term) pair. Assumes each token is a lower-case email or term."""
    terms = {
        text: {
            form for term in re.findall(r"\w+", text) for form in (term, f"{term[:2]}*")
        }
        for text in texts
    }
    doc_freq = Counter(term for text in texts for term in terms[text])
    risky_terms, identifying_terms = defaultdict(set), set()
    for entity in {token for text in texts for token in text.split() if "@" in token}:
        entity_texts = [text for text in texts if entity in text.split()]
        for term, cooccurrences in Counter(
            term for text in entity_texts for term in terms[text]
        ).items():
            confidence = cooccurrences / doc_freq[term]
            support = sum(term in terms[text] for text in set(entity_texts))
            disclosure = 1 + math.log(confidence) / math.log(
                len(texts) / len(entity_texts)
            )
            if disclosure >= policy.max_disclosure and support >= policy.min_support:
                risky_terms[entity].add(term)
                identifying_terms |= (
                    {term} if support > 1 and confidence >= policy.certainty else set()
                )

    def mask_token(token: str, text: str) -> str:
        terms_to_mask = identifying_terms.union(
            *(risky_terms[entity] for entity in risky_terms.keys() & text.split())
        )
        if token in terms_to_mask:
            return "[REMOVED]" if f"{token[:2]}*" in terms_to_mask else f"{token[:2]}*"
        return "[EMAIL]" if "@" in token else token

    return [
        " ".join(mask_token(token, text) for token in text.split()) for text in texts
    ]


@pytest.mark.parametrize(
    "policy", [Policy(), Policy(max_disclosure=0.7, min_support=2, certainty=0.5)]
)
def test_sanitise_matches_brute_force_reference(spark, policy, monkeypatch):
    monkeypatch.setattr(personal_data, "_CIRCLES_PER_TASK", 1)
    rng, texts = random.Random(0), []
    for _ in range(300):
        people = [int(90 ** rng.random()) for _ in range(rng.randint(0, 3))]
        names = [
            f"{'abc'[person % 3]}{person}" for person in [*people, rng.randrange(300)]
        ]
        addresses = [
            f"u{person}@{host}.example"
            for person in people
            for host in "de"[: 1 + person % 2]
        ]
        texts += [" ".join([*names, *["the"] * 60, *addresses])] * rng.choice(
            [1, 1, 1, 3]
        )
    cleaned = sanitise(documents(spark, enumerate(texts)), policy).collect()
    assert_same_rows(cleaned, enumerate(reference_sanitise(texts, policy)))


def test_masks_every_entry_in_long_contact_list(spark):
    members = "".join(f"Name{number} u{number}@d.example\n" for number in range(10_000))
    docs = documents(spark, [(0, members), *[(1, "a name")] * 9])
    assert sanitise(docs).filter("doc_id = 0").first().text == "na* [EMAIL]\n" * 10_000


def test_near_duplicate_contact_lists_count_towards_min_support(spark):
    members = "".join(f"Name{number} u{number}@d.example\n" for number in range(10_000))
    docs = documents(spark, [(0, members), (1, f"a {members}"), *[(2, "a name")] * 9])
    assert (
        sanitise(docs, Policy(min_support=2)).filter("doc_id = 0").first().text
        == "na* [EMAIL]\n" * 10_000
    )


def test_masks_overlapping_contact_lists_without_pair_explosion(spark, monkeypatch):
    count_pairs = personal_data._count_pairs
    row_counts = []
    monkeypatch.setattr(
        personal_data,
        "_count_pairs",
        lambda df: row_counts.append(df.count()) or count_pairs(df),
    )
    rng = random.Random(2)
    lists = [
        "".join(f"Name{n} u{n}@d.example\n" for n in rng.sample(range(2000), 1000))
        for _ in range(16)
    ]
    cleaned = sanitise(
        documents(spark, enumerate([*lists, *["a name"] * 500]))
    ).collect()
    assert Counter(row.text for row in cleaned) == {
        "na* [EMAIL]\n" * 1000: 16,
        "a name": 500,
    }
    # Each member is paired only with the few terms common to all lists. Full pairing would give 1,000 rows per member.
    assert sum(row_counts) / (16 * 1000) < 3


@pytest.mark.parametrize(
    "texts", [[], ["one a@b.example here", "two a@b.example here"]]
)
def test_no_disclosure_for_empty_input_or_entity_in_every_document(spark, texts):
    cleaned = sanitise(documents(spark, enumerate(texts))).collect()
    assert_same_rows(
        cleaned, enumerate(text.replace("a@b.example", "[EMAIL]") for text in texts)
    )
