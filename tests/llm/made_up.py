"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ke lo mi nu pra sen tor ul ve za wé".split()
_STOP_WORDS = "the of and to in is that it".split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences that mix synthetic words with real stop words."""

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return (
            rng.choice(_STOP_WORDS) if rng.random() < 0.4 else synthetic_word
        ) + rng.choice([""] * 9 + ["."])

    return " ".join(generate_word() for _ in range(num_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples.

    Each of ``extra_columns`` is added with the value ``"mine"``, to test column name collisions.
    """
    padded_rows = [
        (doc_id, text, None, (*rest, None)[0], None) for doc_id, text, *rest in rows
    ]
    extra_exprs = [f"'mine' AS `{name}`" for name in extra_columns]
    return create_small_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *extra_exprs
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
