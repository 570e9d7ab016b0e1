"""Main text extraction using two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block of a web page independently by length, link density and stop
word density. Long prose is good, link lists and boilerplate are bad, and the rest is undecided. The
second pass labels each undecided block from its nearest good or bad neighbors.

Both passes process every block and use markup as a signal. Within an article or main content
region, a paragraph or item needs only one good neighbor, a block with few stop words stays
undecided, and a title is kept with the text that follows it. For a paragraph, blocks in the same
container count as its nearest neighbors.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.html_blocks import Block, Region, split_blocks
from tallyhouse.llm.stop_words import STOP_WORDS
from tallyhouse.llm.tasks import make_text_udf


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.25
    max_link_density: float = 0.33
    max_article_link_density: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    #: Medium-length prose, or an article paragraph or item. Needs one good neighbor.
    LIKELY = auto()
    #: Too short or not prose-like enough to classify alone. Needs support on both sides.
    UNCLEAR = auto()


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Append each page's main content as a ``text`` column and drop the ``html`` column.

    Null or empty pages, and pages without main text, yield an empty string. Pages are never
    truncated, duplicate rows are preserved, and nothing is shuffled. Other columns pass through,
    but an existing ``text`` column is replaced.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return [extract_page_text(html or "", rules) for html in html_batch.to_pylist()]

    extract_udf = make_text_udf(pages.sparkSession, lambda: extract_batch, "string")
    return pages.drop("text").withColumn("text", extract_udf("html")).drop("html")


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the main text of a single page, one block per line."""
    blocks = split_blocks(html)
    labels = [classify_block(block, rules) for block in blocks]
    for i in _find_fallback_blocks(blocks, labels, rules):
        labels[i] = Label.GOOD
    selected = _select_blocks_with_titles(
        blocks, labels, _classify_by_context(blocks, labels), rules
    )
    return "\n".join(block.text for block in selected)


def classify_block(block: Block, rules: BlockRules) -> Label:
    """Classify a block independently of its neighbors (first pass)."""
    context = block.place
    in_article = block.place.region > Region.PAGE
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if context.is_furniture or block.link_density > max_link_density:
        return Label.BAD
    if "©" in block.text and not in_article:
        return Label.BAD
    if context.in_heading:
        return Label.UNCLEAR
    is_content = in_article and (block.is_paragraph or block.is_item)
    if len(block.text) < rules.short_length:
        return Label.LIKELY if is_content else Label.UNCLEAR

    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return Label.GOOD
    if stop_density >= rules.low_stop_density or is_content:
        return Label.LIKELY
    return Label.UNCLEAR if in_article or block.is_paragraph else Label.BAD


def _find_fallback_blocks(
    blocks: Sequence[Block], labels: Sequence[Label], rules: BlockRules
) -> list[int]:
    """Return indices of undecided blocks that seed the second pass where there is no long prose.

    A page with no good blocks uses its longest likely block. An article or main content region may
    consist of tables, code or an unknown language, so each of its runs between bad blocks is seeded.
    If the page has long prose elsewhere, the run must also be long, which excludes teasers.
    """

    def get_length(i: int) -> int:
        return len(blocks[i].text)

    no_good_blocks = Label.GOOD not in labels
    likely_indices = [i for i, label in enumerate(labels) if label is Label.LIKELY]
    seed_indices = (
        [max(likely_indices, key=get_length)]
        if no_good_blocks and likely_indices
        else []
    )
    for region, group in groupby(range(len(blocks)), lambda i: blocks[i].place.region):
        region_indices = list(group)
        if region is Region.PAGE or any(
            labels[i] is Label.GOOD for i in region_indices
        ):
            continue
        for is_bad, members in groupby(
            region_indices, lambda i: labels[i] is Label.BAD
        ):
            run = list(members)
            if not is_bad and (
                no_good_blocks or sum(map(get_length, run)) >= rules.long_length
            ):
                longest = max(run, key=get_length)
                seed_indices += [longest] if labels[longest] is Label.LIKELY else run
    return seed_indices


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> list[bool]:
    """Return whether each block is good given its neighbors. Page boundaries count as bad blocks."""
    decided_neighbors = _nearest_labels(labels, Label.GOOD, Label.BAD)
    informative_neighbors = _nearest_labels(labels, Label.GOOD, Label.BAD, Label.LIKELY)
    good_containers = {
        block.container for block, label in zip(blocks, labels) if label is Label.GOOD
    }
    good_mask = []
    for block, label, decided, informative in zip(
        blocks, labels, decided_neighbors, informative_neighbors
    ):
        if label in (Label.GOOD, Label.BAD):
            is_good = label is Label.GOOD
        elif block.container in good_containers and (
            block.is_paragraph or block.place.region > Region.PAGE
        ):
            is_good = True
        elif label is Label.LIKELY:
            is_good = Label.GOOD in decided
        else:
            introduces_text = block.place.in_heading and decided[1] is Label.GOOD
            is_good = introduces_text or (
                Label.GOOD in decided and Label.BAD not in informative
            )
        good_mask.append(is_good)
    return good_mask


def _select_blocks_with_titles(
    blocks: Sequence[Block],
    labels: Sequence[Label],
    good_mask: Sequence[bool],
    rules: BlockRules,
) -> list[Block]:
    """Select good blocks, plus titles separated from their text only by boilerplate or a few links."""
    selected, gap_budget = [], 0
    for block, label, is_good in reversed(list(zip(blocks, labels, good_mask))):
        if label is Label.BAD:
            gap_budget -= 0 if block.place.is_furniture else len(block.text)
        elif is_good or (block.place.is_title and gap_budget > 0):
            selected.append(block)
            gap_budget = rules.short_length if block.place.region > Region.PAGE else 0
        elif block.is_paragraph:
            gap_budget = 0
    return selected[::-1]


def _nearest_labels(
    labels: Sequence[Label], *targets: Label
) -> list[tuple[Label, Label]]:
    """Return each block's nearest preceding and following labels among ``targets``."""

    def update_last(last: Label, label: Label) -> Label:
        return label if label in targets else last

    def find_preceding(labels: Iterable[Label]) -> list[Label]:
        return list(accumulate(labels, update_last, initial=Label.BAD))[:-1]

    return list(zip(find_preceding(labels), reversed(find_preceding(reversed(labels)))))
