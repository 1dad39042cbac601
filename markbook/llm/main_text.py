"""Extract the main text of web pages using a suffix array over the pages of each host.

The token streams (words and tags) of a host's pages are concatenated. In the resulting suffix array, a long
substring shared by several pages forms a group of adjacent suffixes. This gives each token a *page
frequency*: the number of distinct pages that contain it in the same context. Blocks covered by such repeats
are boilerplate, while unique text is kept.

Repetition alone would drop a republished article and keep every user comment, so layout is also considered:

- A page's *main container* is the one with the most page-specific text, scoring each block by its length
  divided by its page frequency. The *body* is the enclosing article element or, if there is none, the main
  container's own paragraphs. Repeats in the body are dropped only as template text found on nearly all pages.
- Without an article element, unique text in and next to the main container is also kept, back to the
  preceding heading.
- Blocks that the markup identifies as boilerplate are dropped, as are link lists outside the body.

Large hosts are partitioned into slices of bounded size, whose suffix arrays are merged by `host_suffixes`.
Page frequencies therefore cover the whole host, and results do not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.batches import split_batches
from markbook.llm.host_suffixes import (
    SliceIndex,
    count_host_repeats,
    pack_stream,
    unpack_stream,
)
from markbook.llm.html_blocks import TEXT_TAGS, Block, extract_text_blocks
from markbook.llm.rows import readable, materialize_lookup

# Per-page cost added to the HTML size, so that hosts with many empty pages are also sliced.
PAGE_OVERHEAD_BYTES = 512

# Score multipliers for choosing the main container: text in an article element, and text right after the main heading.
ARTICLE_WEIGHT = 8
OPENING_WEIGHT = 4

# Block metadata shuffled alongside the text and tag.
_LAYOUT_DTYPE = np.dtype(
    {"names": Block._fields[2:], "formats": ["?"] * 2 + ["<i4"] * 5}
)


@dataclass(frozen=True)
class ExtractionOptions:
    """Options for main text extraction.

    Attributes:
        repeat_tokens: Minimum length of a repeat, in tokens.
        template_share: Minimum fraction of a host's pages that must repeat a block for it to be template text.
        template_pages: Minimum number of pages that must repeat a block for it to be template text.
        slice_bytes: Amount of HTML a task processes at once. Does not affect the results.
    """

    repeat_tokens: int = 6
    template_share: float = 0.9
    template_pages: int = 8
    slice_bytes: int = 1 << 20


def extract_main_text(
    pages: DataFrame, options: ExtractionOptions = ExtractionOptions()
) -> DataFrame:
    """Return `page_id`, `url` and `text` for each page, where `text` has the retained `html` blocks, one per line.

    Null, empty or boilerplate-only HTML yields empty text. Pages with a null or hostless URL are treated as
    one host. Duplicate rows are preserved, but pages with identical blocks count once, so duplicates do not
    mark each other as boilerplate. Ties between candidate bodies go to the first. Other columns are not
    read, and empty input yields empty output.
    """
    pages_df = pages.select(
        "page_id",
        "url",
        _hash_host(F.col("url")).alias("host"),
        readable("html").alias("html"),
    )
    host_bytes = F.sum(F.octet_length("html") + PAGE_OVERHEAD_BYTES)
    hosts_df = pages_df.groupBy("host").agg(
        F.ceil(host_bytes / options.slice_bytes).alias("slices")
    )
    num_slices = F.coalesce("slices", F.lit(1))
    salt = F.pmod(F.xxhash64("page_id", "url", "html"), num_slices)
    salted_df = pages_df.join(
        materialize_lookup(hosts_df.filter("slices > 1"), "large-hosts"), "host", "left"
    ).select(
        F.xxhash64("host", salt).alias("slice"),
        "host",
        num_slices.alias("slices"),
        "page_id",
        "url",
        "html",
    )

    def extract_slice(parsed: pa.Table, totals: pa.Table) -> pa.Table:
        return parsed.select(["page_id", "url"]).append_column(
            "text", _extract_main_texts(parsed, totals, options)
        )

    parsed_df = salted_df.mapInArrow(
        _parse_pages,
        f"{salted_df.drop('html').schema.toDDL()}, stream binary, layout binary",
    )
    # Every pass reads all columns from this shuffle, so Spark reuses the exchange and parses each page once.
    pages_by_slice = parsed_df.repartition("slice").groupBy("slice")
    totals_by_slice = count_host_repeats(pages_by_slice, options.repeat_tokens).groupBy(
        "slice"
    )
    id_schema = salted_df.select("page_id", "url").schema.toDDL()
    return pages_by_slice.cogroup(totals_by_slice).applyInArrow(
        extract_slice, f"{id_schema}, text string"
    )


def _hash_host(url: Column) -> Column:
    hostname = F.regexp_extract(
        F.lower(readable(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.xxhash64(hostname)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `html` with the packed `stream` and `layout` of its blocks before the shuffle."""
    for batch in split_batches(batches):
        parsed = [extract_text_blocks(page) for page in batch["html"].to_pylist()]
        yield (
            batch.drop_columns("html")
            .append_column(
                "stream",
                pa.array(
                    [pack_stream((b.tag, b.text) for b in page) for page in parsed]
                ),
            )
            .append_column(
                "layout",
                pa.array(
                    [
                        np.array([b[2:] for b in page], _LAYOUT_DTYPE).tobytes()
                        for page in parsed
                    ]
                ),
            )
        )


def _extract_main_texts(
    parsed: pa.Table, totals: pa.Table, options: ExtractionOptions
) -> pa.Array:
    streams = parsed["stream"].to_pylist()
    layouts = parsed["layout"].to_pylist()
    frequencies, page_count = SliceIndex(streams, options.repeat_tokens).block_spreads(
        totals["tallies"].to_pylist()
    )
    template_threshold = max(
        options.template_pages, options.template_share * page_count
    )

    def extract_page_text(stream: bytes, layout: bytes) -> str:
        if not stream:
            return ""
        tags, blocks = unpack_stream(stream)
        classifier = _BlockClassifier(
            blocks, tags, np.frombuffer(layout, _LAYOUT_DTYPE), frequencies[stream]
        )
        return "\n".join(
            compress(classifier.blocks, classifier.kept(template_threshold))
        )

    return pa.array(map(extract_page_text, streams, layouts), pa.string())


class _BlockClassifier:
    """Selects which blocks of a page to keep, using boolean masks over the blocks."""

    def __init__(
        self,
        blocks: list[str],
        tags: list[str],
        layout: np.ndarray,
        frequencies: np.ndarray,
    ) -> None:
        self.blocks = blocks
        self._tags = tags
        self._layout = layout
        self._spread = frequencies
        self._sizes = np.array([len(block) for block in blocks])
        self._content = ~layout["is_furniture"]
        self._prose = self._content & ~layout["is_link"]

    def kept(self, template_threshold: float) -> np.ndarray:
        """Return a mask selecting the body, excluding the host's template, and the unique text around it."""
        if not self._prose.any():
            return self._content & (self._layout["article"] > 0)
        main_index = self._centre()
        main_block = self._layout[main_index]
        if main_block["article"]:
            in_body = self._layout["article"] == main_block["article"]
            is_unique = False
        else:
            is_paragraph = (
                np.array([tag in TEXT_TAGS for tag in self._tags]) & self._prose
            )
            in_body = is_paragraph & (
                self._layout["container"] == main_block["container"]
            )
            is_unique = self._unique(main_index)
        # If the main block also reaches the threshold, the host is repeating an article rather than a template.
        is_template = (self._spread >= template_threshold) & (
            self._spread[main_index] < template_threshold
        )
        return in_body & self._content & ~is_template | is_unique

    def _centre(self) -> int:
        """Return the index of the main block: the one with the most page-specific text in the main container."""
        containers = self._layout["container"]
        block_scores = (
            self._prose
            * self._sizes
            / self._spread
            * np.where(self._layout["article"], ARTICLE_WEIGHT, 1)
        )
        container_scores = np.bincount(containers, block_scores)
        prose_indices = np.flatnonzero(self._prose)
        opening_indices = [
            next_index
            for index, next_index in pairwise(prose_indices)
            if self._tags[index] == "h1"
        ]
        container_scores[containers[opening_indices[:1]]] *= OPENING_WEIGHT
        return int(np.argmax(block_scores * (containers == container_scores.argmax())))

    def _unique(self, main_index: int) -> np.ndarray:
        """Return a mask of the unique prose in the main container's scope, extended back to its heading.

        A block counts as unique if its page frequency does not exceed that of the main block.
        """
        elements = self._layout["element"]
        main_block = self._layout[main_index]
        is_unique = self._prose & (self._spread <= self._spread[main_index])
        keep_mask = (
            is_unique
            & (main_block["scope_start"] <= elements)
            & (elements <= main_block["scope_end"])
        )
        first_index = int(keep_mask.argmax())
        headings = [
            index
            for index in np.flatnonzero(is_unique[: first_index + 1])
            if self._tags[index] in ("h1", "h2")
        ]
        if headings:
            heading_index = min(headings, key=lambda index: (self._tags[index], -index))
            keep_mask[heading_index:first_index] = is_unique[heading_index:first_index]
        return keep_mask
