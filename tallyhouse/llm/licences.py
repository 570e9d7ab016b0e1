"""Licence scans with a positional index of rare words, in built-in functions.

One pass counts in how many files each licence word occurs. Each template is then indexed under its
words of highest inverse document frequency (IDF), with their positions. A second pass looks up a
file's words in that index. Every posting implies where its template would start; a start that two
postings agree on is scored by the IDF of the template's words that are in place, and is accepted if
the template's key phrases stand there too. No text is shuffled.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let
from tallyhouse.llm.licence_templates import TEMPLATES, Template

#: After A-Z are lowered, a word is a run of digits, a-z and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: A key phrase may stand this many words outside the place of its template.
PHRASE_SLACK = 4


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.6
) -> DataFrame:
    """For each row: ``doc_id``, ``n_words``, and the ``matches`` in its ``text``, by position.

    A match has its template's ``label`` and ``verbatim``, its ``start`` in words from 0, and a
    ``score``: the share of the template's IDF that is in place, at least ``min_score``. The start
    is negative if the text begins in mid-template.

    Null and empty texts have no words and no matches. Rows with null or repeated ids are scanned
    like any other, other columns are ignored, and an empty table gives no rows.
    """
    wordings = [_tokenize(template.text) for template in templates]
    if min(map(len, wordings), default=0) < 2:
        raise ValueError("Give at least one template, and at least two words in each.")
    lowered = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    files = docs.select(
        "doc_id", F.regexp_extract_all(lowered, F.lit(WORD), 0).alias("words")
    )
    idf = _compute_idf(files, sorted({word for words in wordings for word in words}))

    index = _build_inverted_index(wordings, idf, min_score)
    known = F.array(*(_template_literal(template, idf) for template in templates))

    def verified(alignment: Column) -> Column:
        number = F.pmod(alignment, len(templates))
        return _verify_match(
            known[number], ((alignment - number) / len(templates)).cast("int")
        )

    def is_match(match: Column) -> Column:
        return match.score >= F.when(match.verbatim, 1.0).otherwise(min_score)

    matches = F.filter(
        F.transform(_candidate_alignments(index, len(templates)), verified), is_match
    )
    return files.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        matches.alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _compute_idf(files: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Each word's IDF in thousandths, at least 1. Whole numbers make a full score exactly 1."""
    # The empty word is put in every file, and so counts the files.
    present = F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    counted = files.select(F.explode(F.array_append(present, "")).alias("word"))
    counts = defaultdict(int, counted.groupBy("word").count().collect())
    return {
        word: 1 + round(1000 * math.log((counts[""] + 2) / (counts[word] + 1)))
        for word in vocabulary
    }


def _build_inverted_index(
    wordings: Sequence[list[str]], idf: Mapping[str, int], min_score: float
) -> dict[str, list[int]]:
    """Each rare word's postings, coded so that adding a position times the templates aligns them.

    A template is indexed under its rarest words, until the others and any one of these weigh less
    than ``min_score``. So every match has two postings that agree, and none is missed.
    """
    postings = defaultdict(list)
    for number, words in enumerate(wordings):
        rarest_first = sorted(enumerate(words), key=lambda entry: -idf[entry[1]])
        weights = [idf[word] for _, word in rarest_first]
        for taken, (offset, word) in enumerate(rarest_first):
            if weights[0] + sum(weights[taken:]) < min_score * sum(weights):
                break
            # A word that suffices on its own agrees with itself.
            votes = 2 if idf[word] >= min_score * sum(weights) else 1
            postings[word] += [number - offset * len(wordings)] * votes
    return postings


def _candidate_alignments(index: Mapping[str, list[int]], templates: int) -> Column:
    """The codes ``start * templates + template`` that at least two postings vote for."""
    postings = F.map_from_arrays(F.lit(list(index)), F.lit(list(index.values())))
    places = F.transform(
        "words", lambda word, place: F.when(word.isin(list(index)), place)
    )

    def votes_of(place: Column) -> Column:
        of_word = postings[F.col("words")[place]]
        return F.transform(
            of_word, lambda posting: place.cast("long") * templates + posting
        )

    def repeated(votes: Column) -> Column:
        return F.array_distinct(
            F.filter(votes, lambda vote, at: vote == F.get(votes, at + 1))
        )

    return let(
        F.sort_array(F.flatten(F.transform(F.array_compact(places), votes_of))),
        repeated,
    )


def _template_literal(template: Template, idf: Mapping[str, int]) -> Column:
    words = _tokenize(template.text)
    phrases = [f" {' '.join(_tokenize(phrase))} " for phrase in template.key_phrases]
    return F.struct(
        F.lit(template.label).alias("label"),
        F.lit(template.verbatim).alias("verbatim"),
        F.lit(words).alias("words"),
        F.lit([idf[word] for word in words]).alias("weights"),
        F.lit(sum(idf[word] for word in words)).alias("total"),
        F.lit(phrases).cast("array<string>").alias("phrases"),
    )


def _verify_match(template: Column, start: Column) -> Column:
    """The match of a template at a start. Its score is 0 if a key phrase is missing."""
    in_place = F.transform(
        template.words,
        lambda word, at: F.when(
            F.get("words", start + at) == word, template.weights[at]
        ).otherwise(0),
    )
    share = (
        F.aggregate(in_place, F.lit(0), lambda total, weight: total + weight)
        / template.total
    )
    first = F.greatest(start - PHRASE_SLACK, F.lit(0))
    around = F.slice(
        "words", first + 1, start + F.size(template.words) + PHRASE_SLACK - first
    )
    passage = F.concat(F.lit(" "), F.array_join(around, " "), F.lit(" "))
    has_phrases = F.forall(template.phrases, lambda phrase: passage.contains(phrase))
    return F.struct(
        template.label.alias("label"),
        template.verbatim.alias("verbatim"),
        start.cast("long").alias("start"),
        F.when(has_phrases, share).otherwise(0.0).alias("score"),
    )
