"""Extract the main text of web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013). Article paragraphs share a few root-to-leaf tag paths
that contain long, punctuated text, while boilerplate is spread over many paths with little text or punctuation.
Length and punctuation are summed per path, combined into one score, smoothed over neighbouring paths and thresholded.
Selection is per path rather than per block, so even a one-word paragraph is retained with its article.

Every visible block is scored. Hints from tags, class/id/role names and headline position only weight the scores.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tideline.llm.batches import map_texts, to_string_list
from tideline.llm.html_blocks import CONTAINERS, DOUBTFUL, HEADINGS, Element, PageParser

# Sentence and clause punctuation in Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?…،؟।。，、；：！？]")

# Fraction of a region's score propagated to its parent region, to a labelled child and to an unlabelled child.
_OUTWARD_SHARE = 0.25
_NAMED_SHARE = 0.1
_NAMELESS_SHARE = 0.5
# Weights for text outside an explicitly marked-up article, and for text before and after an inferred one.
_OUTSIDE_WEIGHT = 0.01
_BEFORE_WEIGHT = 0.02
_AFTER_WEIGHT = 0.1
# A labelled region that starts after this much body text is probably appended to the article, so it is down-weighted.
_BODY_BLOCKS = 2
_BODY_CHARS = 200
_APPENDED_WEIGHT = 0.4


def with_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Add a `text` column with the content blocks of `html` in document order, one per line, whitespace collapsed.

    A path is content if its smoothed score is at least `threshold` times the page's top score. Null, empty and
    boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis, and there is no
    limit on page length or nesting depth. Tied paths are all kept. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. An existing `text` column is replaced; other columns pass through.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, threshold) for html in to_string_list(batch)],
            pa.string(),
        )

    return pages.withColumn("text", map_texts("html", "string", lambda: extract_batch))


def extract_main_text(html: str, threshold: float) -> str:
    page = PageParser(html)
    paths = _build_tag_paths(page)
    scores = _smooth_path_scores(list(dict.fromkeys(paths)))
    # Floor the top score at 1 (one character of plain text) so that boilerplate is not kept just for ranking highest.
    min_score = threshold * max([1.0, *scores.values()])

    # Also keep a heading if the block that follows it is kept.
    lines, keep = [], False
    for block, path in zip(reversed(page.blocks), reversed(paths)):
        is_content_heading = (
            keep
            and block.element.tag in HEADINGS
            and block.element.parent.box.hint >= DOUBTFUL
        )
        if keep := is_content_heading or scores[path] >= min_score:
            lines.append(block.text)
    return "\n".join(reversed(lines))


@dataclass(eq=False)
class TagPath:
    """A path of block-level tags from the root, with aggregate statistics for the text directly under it.

    `region` is the path of the container enclosing that text, and `elements` is the number of elements with this path.
    """

    parent: "TagPath | None" = None
    label: str = ""
    weight: float = 1.0
    is_appended: bool = False
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    region: "TagPath" = field(init=False, repr=False)

    def fused(self) -> float:
        """Return the geometric mean of non-link text length, punctuation count and their per-block averages."""
        length = max(self.chars - self.link_chars, 0)
        punct_count = self.marks
        return (
            length
            * (length / self.blocks)
            * (1 + punct_count)
            * (1 + punct_count / self.blocks)
        ) ** 0.25

    def prior(self) -> float:
        """Return the path's prior weight, or 0 if its link density is too high.

        Appended regions are down-weighted further the more often they repeat, as user comments do.
        """
        appended_weight = (
            _APPENDED_WEIGHT / self.region.elements if self.is_appended else 1.0
        )
        return self.weight * appended_weight * (self.link_chars <= 0.6 * self.chars)


def _build_tag_paths(page: PageParser) -> list[TagPath]:
    """Return the tag path of each block. Elements with different labels or weights get separate paths."""
    (article, is_explicit), blocks = page.article(), page.blocks
    punct_counts = [len(_PUNCTUATION.findall(block.text)) for block in blocks]
    intro_end = _find_intro_end(page, article, punct_counts)
    non_embedded_counts = list(
        accumulate((not block.is_exhibit for block in blocks), initial=0)
    )

    def get_weight(box: Element) -> float:
        if box in article_boxes:
            return box.hint
        position_weight = _BEFORE_WEIGHT if box.first < article.first else _AFTER_WEIGHT
        return box.hint * (_OUTSIDE_WEIGHT if is_explicit else position_weight)

    article_boxes = {article}
    root = TagPath(weight=get_weight(page.root))
    root.region, path_by_key, path_by_box = root, {}, {page.root: root}
    for box in page.boxes:
        parent = path_by_box[box.parent.box]
        if in_article := box.parent.box in article_boxes:
            article_boxes.add(box)
        # Treat a div or td as a paragraph if it is unlabelled and has only text, or if it only wraps embedded content.
        wraps_embedded = (
            non_embedded_counts[box.first]
            == non_embedded_counts[min(box.end, len(blocks))]
        )
        is_paragraph = box.tag in ("div", "td") and (
            wraps_embedded or not (box.has_boxes or box.label)
        )
        is_region = box.tag in CONTAINERS and not is_paragraph
        if (
            key := (parent, box.tag, box.label, is_region, get_weight(box))
        ) not in path_by_key:
            is_appended = (
                parent.is_appended
                or in_article
                and is_region
                and bool(box.label)
                and box.first >= intro_end
            )
            path_by_key[key] = path = TagPath(
                parent, box.label, get_weight(box), is_appended
            )
            path.region = path if is_region else parent.region
        path_by_box[box] = path_by_key[key]
        path_by_key[key].elements += 1

    paths = [path_by_box[block.element] for block in blocks]
    for block, path, punct_count in zip(blocks, paths, punct_counts):
        path.blocks += 1
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.marks += punct_count
    return paths


def _find_intro_end(page: PageParser, article: Element, punct_counts: list[int]) -> int:
    """Return the index of the first block after the article's opening paragraphs, or the block count if not found."""
    paragraphs = chars = 0
    for block in (
        page.blocks[article.first : article.end] if article is not page.root else ()
    ):
        if (
            block.element.tag == "p"
            and block.element.hint >= DOUBTFUL
            and punct_counts[block.number]
        ):
            paragraphs = paragraphs + 1
            chars = chars + len(block.text)
            if paragraphs >= _BODY_BLOCKS and chars >= _BODY_CHARS:
                return block.number + 1
    return len(page.blocks)


def _smooth_path_scores(paths: list[TagPath]) -> dict[TagPath, float]:
    """Smooth path scores by summing them per region and adding the largest share from a parent or child region."""
    region_scores = Counter()
    max_priors = Counter()
    boosts = Counter()
    for path in paths:
        region_scores[path.region] += path.prior() * path.fused()
        max_priors[path.region] = max(max_priors[path.region], path.prior())
    for region, score in list(region_scores.items()):
        if region.parent:
            parent_region = region.parent.region
            share = _NAMED_SHARE if region.label else _NAMELESS_SHARE
            boosts[parent_region] = max(boosts[parent_region], _OUTWARD_SHARE * score)
            boosts[region] = max(boosts[region], share * region_scores[parent_region])
    unweighted = {
        region: region_scores[region] / (prior or 1) + boosts[region]
        for region, prior in max_priors.items()
    }
    return {path: path.prior() * unweighted[path.region] for path in paths}
