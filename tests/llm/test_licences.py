"""Test licence scanning against a naive phrase search. All texts are synthetic."""

import random
import re

from tallyhouse.llm.licences import WORD, scan_licences
from tests.llm.made_up import (
    documents,
    lower_ascii,
    generate_prose,
    uses_python_workers,
)

LICENCE_NAMES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def find_licences_reference(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(WORD, lower_ascii(text))
    candidates = [(i, label) for i in range(len(words)) for label in LICENCE_NAMES]
    return len(words), [
        (i, label)
        for i, label in candidates
        if words[i : i + len(LICENCE_NAMES[label])] == LICENCE_NAMES[label]
    ]


def test_finds_all_licence_name_occurrences(spark):
    rng = random.Random(1)
    fragments = "MIT mit license License licenses Apache general PUBLIC mİt é 2".split()
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", " ", "_", "\n-", "\xa0", ""])
            for _ in range(60)
        )
        for _ in range(200)
    ]
    texts += [None, "", "mit", "General Public License", "mit license " * 20_000]
    texts.append(generate_prose(rng, 50_000) + " Apache License")
    rows = [*enumerate(texts), (None, "MIT License"), (None, "MIT License")]
    scanned_df = scan_licences(documents(spark, rows, "words", "matches"))
    assert not uses_python_workers(scanned_df)
    assert [
        (
            row.doc_id,
            row.n_words,
            [(match.start, match.label) for match in row.matches if match.verbatim],
        )
        for row in scanned_df.collect()
    ] == [(doc_id, *find_licences_reference(text)) for doc_id, text in rows]


def test_fuzzy_notice_match_requires_word_order_and_key_phrases(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    )
    cases = {
        f"Some words first.\n * {notice.upper()}": [("bsd", 3, True)],
        notice.replace("binary", "compiled"): [("bsd", 0, False)],
        notice.replace("permitted", "forbidden"): [],
        " ".join(reversed(notice.split())): [],
        "Licensed under CC BY-NC 4.0. All rights reserved.": [
            ("cc-by-nc", 0, True),
            ("proprietary", 7, True),
        ],
        "All the rights are reserved under a license": [],
    }
    scanned_rows = scan_licences(documents(spark, enumerate(cases))).collect()
    actual = [
        [(match.label, match.start, match.score == 1) for match in row.matches]
        for row in scanned_rows
    ]
    assert actual == list(cases.values())
