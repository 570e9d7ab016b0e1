"""Test PII detection and redaction against reference regexes. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import defaultdict

from tallyhouse.llm.personal_data import RedactionPolicy, find_personal_data, sanitize
from tests.helpers import assert_rows
from tests.llm.made_up import documents, generate_prose, uses_python_workers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def find_entities_reference(text: str | None) -> list[tuple]:
    spans = [
        (*match.span(), kind, match[0])
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_detected_entities_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"ab@@..._-+ ()𝒜é\n",
        "0",
        "17",
        "255",
        "256",
        "0012",
        "a@b.c",
        "1.2.3",
        "+1 555",
        "4111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "+4111111111111111",
        "+411111111117",
        "𝒜 10.0.0.1, " * 5000,
    ]
    rows = [*enumerate(texts), (None, "a@b.c"), (None, "a@b.c")]
    actual_df = find_personal_data(
        documents(spark, rows, "spans"), RedactionPolicy(generalize_from=2)
    )
    assert not uses_python_workers(actual_df)
    assert [
        (row.doc_id, list(map(tuple, row.spans))) for row in actual_df.collect()
    ] == [(doc_id, find_entities_reference(text)) for doc_id, text in rows]


def test_redacts_entities_and_identifying_terms(shuffling_spark):
    rng = random.Random(1)
    clean_texts = [
        *(generate_prose(rng, 30) for _ in range(300)),
        None,
        "",
        "Quillon alone",
        "1 " * 50_000,
        "x" * 500_000 + "@",
    ]
    cases = [(text, text) for text in clean_texts]
    for word in ("the", "of", "and", "to"):
        cases.append((f"Zorvath {word} z@example.com", f" {word} [EMAIL]"))
        cases.append((f"{word} 192.0.2.1 Quillon, Quillons", f"{word} [IP] [NAME], "))
    cases += [("Once only, o@example.com", " , [EMAIL]")] * 5
    cases.append(
        (
            "\ufeff𝒜 +411111111117\ufeff 4111 1111 1111 1111.",
            "\ufeff[NAME] [PHONE]\ufeff [CARD].",
        )
    )
    cases.append(
        (f"z@example.com{' it' * 99} Zorvath Zorvaths", f"[EMAIL]{' it' * 99}  [NAME]")
    )

    def create_docs_df(texts: tuple):
        return documents(
            shuffling_spark, [(None, text) for text in texts], "row", "spans", "removed"
        )

    input_df, expected_df = map(create_docs_df, zip(*cases))
    assert_rows(sanitize(input_df), expected_df.collect())


def assert_sanitized(spark, cases: list[tuple[str, str]]):
    """Assert that each input text is sanitized to its expected text.

    Adds 300 filler documents so that non-identifying words have a high document frequency.
    """
    cases = cases + [("write to it", "write to it")] * 300
    input_df, expected_df = (
        documents(spark, enumerate(texts)) for texts in zip(*cases)
    )
    assert_rows(sanitize(input_df), expected_df.collect())


def test_redacts_name_next_to_unique_email_but_ignores_chance_cooccurrence(spark):
    cases = [("write to Ulmira u@example.com", "write to [NAME] [EMAIL]")]
    cases += [("write to all@example.com", "write to [EMAIL]")] * 40
    cases.append(("write gladly to all@example.com", "write gladly to [EMAIL]"))
    assert_sanitized(spark, cases)


def test_redacts_name_in_passage_repeated_across_documents(spark):
    prefixes = ["it " * count for count in range(50, 70)]
    cases = [
        (f"{prefix}write to Ulmira u@example.com", f"{prefix}write to  [EMAIL]")
        for prefix in prefixes
    ]
    assert_sanitized(spark, cases)


def test_redacts_name_regardless_of_distance_from_entity(spark):
    long_gap, short_gap = " it" * 99, " it"
    cases = [(f"Ulmira{long_gap} u@example.com", f"{long_gap} [EMAIL]")] * 10
    cases += [
        (f"Zorvath{gap} z@example.com", f"{gap} [EMAIL]")
        for gap in [long_gap] * 7 + [short_gap] * 3
    ]
    cases += [
        ("Quill Quills q@example.com", "[NAME] Quills [EMAIL]"),
        ("Quills", "Quills"),
    ]
    assert_sanitized(spark, cases)


def test_redacted_terms_match_all_pairs_scoring(spark):
    rng, policy = random.Random(1), RedactionPolicy()
    texts = [generate_prose(rng, 40) for _ in range(200)]
    for _ in range(60):
        person_ids = [int(rng.expovariate(0.1)) for _ in range(rng.randint(1, 3))]
        text = " ".join(
            f"p{person_id} {generate_prose(rng, 30)} p{person_id}@example.com, 192.0.2.{person_id}"
            for person_id in person_ids
        )
        texts += [text] * rng.choice([1, 1, 5])

    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for *_, entity in find_entities_reference(text):
            docs_by_entity[entity].add(doc_id)
        for term in re.findall(r"\w+", text):
            docs_by_term[term].add(doc_id)

    def compute_disclosure_score(entity: str, term: str) -> float:
        p_entity_given_term = (
            len(docs_by_entity[entity] & docs_by_term[term]) - policy.discount
        ) / len(docs_by_term[term])
        p_entity = len(docs_by_entity[entity]) / (len(texts) + 1)
        return math.log(p_entity_given_term / p_entity) / -math.log(p_entity)

    expected = []
    for doc_id, text in enumerate(texts):
        entities = find_entities_reference(text)
        expected += [(doc_id, *span) for span in entities]
        for term in re.finditer(r"\w+", text):
            score = max(
                (compute_disclosure_score(entity, term[0]) for *_, entity in entities),
                default=0,
            )
            is_inside_entity = any(
                start <= term.start() < end for start, end, *_ in entities
            )
            if score >= policy.generalize_from and not is_inside_entity:
                kind = "removed" if score >= policy.remove_from else "generalized"
                expected.append((doc_id, *term.span(), kind, term[0]))
    actual_df = find_personal_data(documents(spark, enumerate(texts)))
    assert_rows(actual_df.selectExpr("doc_id", "inline(spans)"), expected)
