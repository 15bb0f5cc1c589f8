"""Tests for licence scanning, compared against brute-force search."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ODD_ROWS,
    ascii_lower,
    documents,
    prose,
    with_conflicting_columns,
)
from wickline.llm.licence_templates import NOTICES, Template
from wickline.llm.licences import build_rare_word_index, scan_licences
from wickline.llm.queries import licence_report

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction"
)


def reference_licence_summary(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(name.split(), label) for name, label in NAMES.items()]
    matches = [
        (i, label)
        for name, label in phrases
        for i in range(len(words))
        if words[i : i + len(name)] == name
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_report_finds_all_licence_name_occurrences(spark, tmp_path):
    rng = random.Random(0)
    pieces = [*NAMES, *" ".join(NAMES).upper().split(), "licenses", "ccé", "x"]
    texts = [
        "".join(rng.choice(pieces) + rng.choice(" \n-_. ") for _ in range(size))
        for size in range(80)
    ]
    rows = [
        *enumerate([*texts, prose(0, 200_000) + " MIT License", "cc by " * 20_000]),
        *ODD_ROWS,
    ]
    with_conflicting_columns(
        documents(spark, rows), "words", "matches", "labels"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = licence_report(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in report], [reference_licence_summary(*row) for row in rows]
    )
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == (1 if row.labels else 0)


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    cases = {
        MIT_GRANT_TEXT: ["mit"],
        MIT_GRANT_TEXT.replace("any person", "every single person").replace(
            "documentation", "help"
        ): ["mit"],
        MIT_GRANT_TEXT.replace("without restriction", "with some restriction"): [],
        MIT_GRANT_TEXT.replace("free of charge", "of charge free"): [],
        "Permission is hereby granted, free of charge, "
        + "blah " * 21
        + "without restriction": [],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "under the GNU General Public License, version 3.": ["gpl-3.0"],
        "Apache License 1.1": ["apache"],
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": [
            "cc-by-nc-nd"
        ],
        "Text: Creative Commons Attribution 4.0. Maps: Creative Commons Attribution Share Alike": [
            "cc-by",
            "cc-by-sa",
        ],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": ["cc-by-nc-sa"],
    }
    docs = with_conflicting_columns(
        documents(spark, enumerate(cases)), "words", "score"
    )
    actual = sorted(scan_licences(docs).collect())
    assert [row.labels for row in actual] == list(cases.values())
    assert actual[0].score == 1 and 0.7 < actual[1].score < 1


def test_indexed_scan_matches_brute_force_on_edited_notices(spark, monkeypatch):
    rng = random.Random(1)

    def apply_edits(template: Template) -> str:
        words = re.findall(r"\w+", template.text)
        return " ".join(
            rng.choices([word, "", f"{word} more", "other"], [20, 1, 1, 1])[0]
            for word in words
        )

    def brute_force_candidates(words, _postings, templates):
        def template_candidates(index):
            starts = F.sequence(F.lit(-30), F.size(words))
            return F.transform(
                starts,
                lambda start: F.struct(index.alias("template"), start.alias("start")),
            )

        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.lit(len(templates) - 1)), template_candidates
            )
        )

    docs = documents(
        spark,
        enumerate(
            " ".join(map(apply_edits, rng.choices(NOTICES[:16], k=3)))
            for _ in range(80)
        ),
    )
    actual = scan_licences(docs).collect()
    assert sum(match.score < 1 for row in actual for match in row.matches) > 10
    monkeypatch.setattr("wickline.llm.licences._candidates", brute_force_candidates)
    assert_same_rows(actual, scan_licences(docs).collect())


def test_matching_tolerates_cumulative_edits(spark):
    shorter = MIT_GRANT_TEXT.replace("and associated documentation files ", "")
    longer = MIT_GRANT_TEXT.replace(
        "any person", "any natural or legal person"
    ).replace("a copy", "a full or partial copy")
    gapped = MIT_GRANT_TEXT.replace("without", "blah " * 100 + "without")
    actual = sorted(
        scan_licences(
            documents(spark, enumerate([MIT_GRANT_TEXT, shorter, longer, gapped]))
        ).collect()
    )
    assert [row.labels for row in actual] == [["mit"], ["mit"], ["mit"], []]
    assert 0.8 < actual[1].score < 25 / 29 and actual[2].score == 1


def test_text_word_matches_at_most_one_template_word(spark):
    docs = documents(spark, [(0, "key echo"), (1, "echo key echo echo")])
    actual = sorted(
        scan_licences(
            docs, [Template("own", "echo {key} echo echo")], min_score=0.1
        ).collect()
    )
    assert [row.score for row in actual] == pytest.approx([0.5, 1])


def test_common_words_weigh_less_than_rare_ones(spark):
    rows = [
        (0, "key rare lost"),
        (1, "key lost common"),
        *((doc_id, "common") for doc_id in range(2, 60)),
    ]
    scanned = scan_licences(
        documents(spark, rows), [Template("own", "{key} rare common")]
    )
    assert [row.doc_id for row in scanned.collect() if row.labels] == [0]


def test_only_the_rarest_words_are_indexed():
    weights = {"the": 0.5, "rarest": 4.0, "rare": 3.0, "of": 0.5, "words": 2.0}
    entries = [
        {"word": word, "place": position, "weight": weights[word]}
        for position, word in enumerate(weights)
    ]
    assert list(build_rare_word_index([entries], min_score=0.7)) == ["rarest"]
    assert list(build_rare_word_index([entries], min_score=0.6)) == ["rarest", "rare"]


def test_accepts_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licences(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licences(documents(spark, []), [Template("own", "anything goes")])
