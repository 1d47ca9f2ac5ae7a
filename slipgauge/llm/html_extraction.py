"""Main content extraction from web pages, based on line-block text density.

With the markup stripped, a page is a sequence of lines with blanks at its layout boundaries. Text
lengths are summed over a sliding window of lines. The sum rises sharply where body text begins and
drops to zero where it ends, and the text between those two points is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from slipgauge.llm.batches import add_derived_columns, sanitise_text
from slipgauge.llm.markup import Element, Line, extract_text_lines

# Score multiplier for a region with a headline, applied again inside an article or main element.
_EMPHASIS_WEIGHT = 4

# A sibling container under the same headline counts as a continuation if its text is at least this
# fraction of the main region's length.
_MIN_CONTINUATION_RATIO = 0.25

_ROOT_TAGS = ("html", "body")


def extract_articles(
    pages: DataFrame, html_col: str = "html", window: int = 3, min_chars: int = 80
) -> DataFrame:
    """Add a ``text`` column with the blocks of each page's article joined by newlines.

    Body text begins where ``window`` lines contain ``min_chars`` non-link characters, or the page's
    maximum if that is lower. A null, empty or boilerplate-only page yields an empty string.
    Malformed markup and pages of any length are parsed in full, and ties go to the first candidate.
    Duplicate rows and nulls in other columns pass through; an existing ``text`` column is replaced.
    """

    def extract(batch: pa.Array) -> list[list[str]]:
        return [
            [
                extract_article_text(page, window, min_chars)
                for page in batch.to_pylist()
            ]
        ]

    return add_derived_columns(pages, sanitise_text(html_col), extract, "text string")


@dataclass(eq=False)
class TextRegion:
    """A run of consecutive lines over which the sliding window sum is non-zero."""

    lines: list[Line]
    peak: int

    @property
    def zone(self) -> Element:
        return self.lines[0].zone

    @property
    def has_headline(self) -> bool:
        return any(line.is_headline for line in self.lines)

    @property
    def mass(self) -> int:
        """The total text length, excluding headlines."""
        return sum(line.length for line in self.lines if not line.is_headline)


def extract_article_text(page: str, window: int = 3, min_chars: int = 80) -> str:
    """Return the text of the main region and any continuations after a figure or advert."""
    all_lines = extract_text_lines(page)
    regions = find_text_regions(all_lines, window)
    if not regions:
        return ""
    main = _select_main_region(regions, min_chars)
    selected = _expand_main_region(regions, main)
    lines = [
        line
        for region in selected
        for line in region.lines
        if line.length or not line.is_bare
    ]
    starts_with_menu = not all_lines[0].length and main.zone.holds(all_lines[0].zone)
    if not main.zone.article and (starts_with_menu or main.zone.name in _ROOT_TAGS):
        lines = _trim_boilerplate(lines, main.zone)
    return "\n".join(line.text for line in lines)


def find_text_regions(lines: list[Line], window: int) -> list[TextRegion]:
    """Split the page into regions wherever the sliding window sum drops to zero."""
    padded: list[Line | None] = []
    for _, zone_lines in groupby(lines, lambda line: line.zone):
        padded += [*zone_lines, *[None] * window]
    cumsum = list(
        accumulate((line.length if line else 0 for line in padded), initial=0)
    )
    sums = [cumsum[end] - cumsum[max(end - window, 0)] for end in range(1, len(cumsum))]
    regions = []
    for has_text, group in groupby(range(len(sums)), lambda i: sums[i] > 0):
        if has_text:
            indices = list(group)
            start, stop = indices[0], indices[-1] + 1
            regions.append(
                TextRegion(padded[start : stop - window + 1], max(sums[start:stop]))
            )
    return regions


def _select_main_region(regions: list[TextRegion], min_chars: int) -> TextRegion:
    """Return the top-scoring dense or headlined region, preferring one marked as the article."""

    def score(region: TextRegion) -> tuple[bool, int]:
        under_title = region.mass >= min_chars and any(
            line.repeats_title for line in region.lines
        )
        in_content_tag = bool(region.zone.article or region.zone.in_main)
        boost = _EMPHASIS_WEIGHT ** (in_content_tag + region.has_headline)
        is_article = under_title or bool(region.zone.article and region.has_headline)
        return is_article, region.mass * boost

    threshold = min(min_chars, max(region.peak for region in regions))
    return max((r for r in regions if r.peak >= threshold or r.has_headline), key=score)


def _expand_main_region(
    regions: list[TextRegion], main: TextRegion
) -> list[TextRegion]:
    """Return the regions in the main container, their continuations and any preceding headline."""
    container = main.zone
    parent = main.zone.parent or main.zone
    preceding = regions[: regions.index(main)]
    heading = None if main.has_headline else _find_heading(preceding, parent)

    def is_continuation(region: TextRegion) -> bool:
        zone = region.zone
        if container.article or (zone.parent, zone.name) != (
            container.parent,
            container.name,
        ):
            return False
        if zone.look == container.look and (
            container.name == "section" or container.look
        ):
            return True
        under_heading = (
            heading
            and parent.name not in _ROOT_TAGS
            and zone.number > heading.zone.number
        )
        return (
            bool(under_heading) and region.mass >= _MIN_CONTINUATION_RATIO * main.mass
        )

    selected = [r for r in regions if container.holds(r.zone) or is_continuation(r)]
    return (
        [heading, *selected]
        if heading and not any(r.has_headline for r in selected)
        else selected
    )


def _find_heading(preceding: list[TextRegion], parent: Element) -> TextRegion | None:
    """Return the lines starting at the nearest preceding headline, ignoring site-level ones."""
    for region in reversed(preceding):
        zone = region.zone
        is_nearby = zone is parent or (
            parent.holds(zone) and parent.name not in _ROOT_TAGS
        )
        for i, line in enumerate(region.lines):
            if line.repeats_title or (line.is_headline and is_nearby):
                return TextRegion(region.lines[i:], region.peak)
    return None


def _trim_boilerplate(lines: list[Line], page: Element) -> list[Line]:
    """Drop boilerplate around the paragraphs of an article that has no container of its own."""
    paragraph_idx = [
        i for i, line in enumerate(lines) if line.zone is page and not line.is_bare
    ]
    bare_length = sum(
        line.length for line in lines if line.zone is page and line.is_bare
    )
    if sum(lines[i].length for i in paragraph_idx) <= bare_length:
        return lines
    return lines[paragraph_idx[0] : paragraph_idx[-1] + 1]
