"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

Each page is split into blocks. The first pass classifies each block independently by its length, stop word density,
link density and enclosing page section. The second pass resolves short or ambiguous blocks using the labels of
their nearest GOOD or BAD neighbours.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featurequery.llm.batches import with_kernel_columns
from featurequery.llm.html_blocks import Block, split_blocks

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we
    were which will with you
    als auch auf das dem den der des die ein eine einer er es für im ist mit nicht sich sie sind und von wird zu
    au avec ce dans de du elle en est et il la le les ne par pas plus pour que qui sur un une
    al como con del el las lo los más no para pero por se su una y
    """.split())


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    AMBIGUOUS = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters. Stop word density is a fraction of a block's words, and link density of its characters.
    """

    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    most_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add the main ``text`` extracted from each full ``html`` page, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed to one space, and good blocks are joined
    in page order by a blank line. Null or empty ``html``, or a page with no good block, yields an empty string.
    Malformed markup is parsed on a best-effort basis and never fails the job. Does not shuffle.
    """

    def kernel(html: pa.Array) -> dict:
        text = pa.array(
            [html_to_main_text(page or "", rules) for page in html.to_pylist()],
            pa.string(),
        )
        return {"text": text, "n_chars": pc.utf8_length(text).cast(pa.int64())}

    return with_kernel_columns(
        pages, kernel, {"text": "STRING", "n_chars": "BIGINT"}, "html"
    )


def html_to_main_text(html: str, rules: BlockRules) -> str:
    # Drop boilerplate first, so an advert in the middle of an article does not affect its neighbours' labels.
    blocks = [block for block in split_blocks(html) if not block.furniture]
    article_priority = _select_article_priority(blocks, rules)
    has_title = any(
        block.heading == 1 and block.article == article_priority for block in blocks
    )
    labels = [
        _classify_block(block, article_priority, has_title, rules) for block in blocks
    ]
    return "\n\n".join(
        block.text
        for block, is_good in zip(blocks, _classify_by_context(blocks, labels))
        if is_good
    )


def _select_article_priority(blocks: list[Block], rules: BlockRules) -> int:
    """Return the priority of the page section to treat as the article.

    Teasers are often marked up as articles, so a section with no main heading or prose is skipped for one with both.
    """
    priorities = sorted({block.article for block in blocks}, reverse=True) or [0]
    for priority in filter(None, priorities):
        section = [block for block in blocks if block.article == priority]
        has_title = any(block.heading == 1 for block in section)
        has_prose = any(
            _classify_block(block, priority, has_title, rules) is Label.GOOD
            for block in section
        )
        if has_title or has_prose:
            return priority if has_title and has_prose else priorities[0]
    return priorities[0]


def _classify_block(
    block: Block, article_priority: int, has_title: bool, rules: BlockRules
) -> Label:
    """Label a block independently of its neighbours.

    ``article_priority`` identifies the section selected as the article. Blocks outside it are BAD, except that a
    main heading may be AMBIGUOUS if the article has none of its own (``has_title`` is false).
    """
    length = len(block.text)
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    is_prose = length >= rules.long_length and stop_density >= rules.high_stop_density
    if block.link_chars > rules.most_link_density * length and not (
        block.article and block.heading
    ):
        return Label.AMBIGUOUS if block.article and is_prose else Label.BAD
    if block.article < article_priority:
        return Label.AMBIGUOUS if block.heading == 1 and not has_title else Label.BAD
    if is_prose:
        return Label.GOOD
    if not article_priority and "©" in block.text:
        return Label.BAD
    if length >= rules.short_length and stop_density >= rules.low_stop_density:
        return Label.NEAR_GOOD
    return Label.AMBIGUOUS


def _classify_by_context(blocks: list[Block], labels: list[Label]) -> list[bool]:
    """Return whether each block is good, resolving undecided ones from the nearest GOOD or BAD block on each side."""
    labels = _ensure_good_block(blocks, labels)
    order = range(len(blocks))
    before = _find_preceding_good_blocks(blocks, labels, order)
    after = _find_preceding_good_blocks(blocks, labels, order[::-1])[::-1]
    is_good = []
    for block, label, *neighbours in zip(blocks, labels, before, after):
        good_neighbours = [other for other in neighbours if other]
        if label is Label.NEAR_GOOD:
            is_good.append(bool(good_neighbours))
        elif label is Label.AMBIGUOUS:
            # One good neighbour is enough if this block is its sibling, its heading, or in the same article.
            is_related = any(
                other.parent == block.parent or other.article == block.article > 0
                for other in good_neighbours
            )
            is_good.append(
                len(good_neighbours) == 2
                or is_related
                or bool(block.heading and neighbours[1])
            )
        else:
            is_good.append(label is Label.GOOD)
    return is_good


def _ensure_good_block(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Promote the longest candidate block to GOOD if the page has no GOOD block."""
    candidates = [
        i
        for i, (block, label) in enumerate(zip(blocks, labels))
        if label is Label.NEAR_GOOD or (label is Label.AMBIGUOUS and block.article)
    ]
    if Label.GOOD in labels or not candidates:
        return labels
    longest = max(candidates, key=lambda i: len(blocks[i].text))
    return [*labels[:longest], Label.GOOD, *labels[longest + 1 :]]


def _find_preceding_good_blocks(
    blocks: list[Block], labels: list[Label], order: Iterable[int]
) -> list[Block | None]:
    """For each block in ``order``, return the nearest preceding decided block if it is GOOD, otherwise None."""
    preceding, last_good = [], None
    for i in order:
        preceding.append(last_good)
        if labels[i] is Label.GOOD:
            last_good = blocks[i]
        # A BAD block within the same article, such as a row of links, does not reset the context.
        elif labels[i] is Label.BAD and not (
            last_good and last_good.article == blocks[i].article > 0
        ):
            last_good = None
    return preceding
