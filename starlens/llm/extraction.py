"""Main text extraction from web pages, using a linear-chain CRF over their leaf blocks.

Block features include ancestor tags and regions, length, link density and share of the page's text.
The chain lets neighbouring blocks inform the labels of short blocks. Extraction runs in a single
pass with no shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.linear_chain import Item, LinearChainCRF
from starlens.llm.page_blocks import Block, Region, parse_leaf_blocks
from starlens.llm.page_layouts import SyntheticPage
from starlens.llm.texts import make_text_udf
from starlens.llm.training import bounded_sample

# Limits on the number and size of input pages used for training. Synthetic pages are added on top.
MAX_PAGES = 200
MAX_PAGE_BYTES = 200_000
NUM_SYNTHETIC_PAGES = 800

# These tags are optional in HTML, so they carry no signal.
_IMPLIED_TAGS = {"html", "body", "tbody"}
_MAIN_CONTENT_PATHS = {("content",), ("content", "header")}
_EXAMPLE_SCHEMA = (
    "number long, position long, features array<string>, tied boolean, label long"
)


def fit_extractor(pages_df: DataFrame, max_pages: int = MAX_PAGES) -> LinearChainCRF:
    """Train on a sample of (`page_id`, `html`) rows plus synthetic pages with varied layouts.

    Labels come from the `data-main-text` attribute, which is "1" on elements containing main text,
    falling back to an `article` or `main` element. Pages with neither are skipped. If the input is
    empty, the model is trained on the synthetic pages alone.
    """
    filtered_df = pages_df.filter(F.octet_length("html") <= MAX_PAGE_BYTES)
    keyed_df = filtered_df.selectExpr(
        "xxhash64(page_id) AS number", "make_valid_utf8(html) AS html"
    )
    synthetic_pages = [
        {"number": number, "html": SyntheticPage(number).page()}
        for number in range(NUM_SYNTHETIC_PAGES)
    ]
    synthetic_pages = pages_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(synthetic_pages)
    )
    training_df = bounded_sample(keyed_df, "number", max_pages).union(synthetic_pages)
    blocks = (
        training_df.mapInArrow(_build_training_examples, _EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("number")
    )
    items = list(map(Item, blocks["features"].to_pylist(), blocks["tied"].to_pylist()))
    return LinearChainCRF.fit(
        items, blocks["position"].to_numpy(), blocks["label"].to_numpy()
    )


def extract_main_text(html: Column | str, model: LinearChainCRF) -> Column:
    """Extract the main text blocks of a full page in document order, one per line.

    Character references are decoded. Whitespace and line break tags within a block collapse to a
    single space. Null pages and pages without main text produce an empty string. Malformed markup
    is parsed on a best-effort basis.
    """

    def extract_page(page: str) -> str:
        blocks = parse_leaf_blocks(page)
        labels = model.decode(block_features(blocks))
        return "\n".join(block.text for block, label in zip(blocks, labels) if label)

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract_page, pages.to_pylist()), pa.string())

    return make_text_udf(extract_batch, "string")(html)


def block_features(blocks: list[Block]) -> list[Item]:
    """Build the features of each block in a page.

    A block is `tied` to the previous one if they share a container and region path.
    """
    prose_lengths = _prose_by_container(blocks)
    total_length = prose_lengths.total() or 1
    max_length = max(prose_lengths.values(), default=0)
    h1_containers = {
        block.element.container for block in blocks if block.element.block_tag == "h1"
    }
    paths = _region_paths(blocks)
    has_content_region = ("content",) in (
        path for b, path in zip(blocks, paths) if b.element.block_tag != "h1"
    )
    next_lengths = [prose_lengths[block.element.container] for block in blocks[1:]]
    items, previous_key = [], None
    for (text, element, link_density), path, next_length in zip(
        blocks, paths, [*next_lengths, None]
    ):
        nearest_region = (
            path[-1] if path else "outside" if has_content_region else "unmarked"
        )
        features = [
            f"nearest:{nearest_region}",
            f"path:{'>'.join(path[-2:])}, marked:{has_content_region}",
            f"furniture:{any(region != 'content' for region in path)}",
            f"tag:{element.block_tag}",
            f"headline:{element.block_tag == 'h1' and next_length == max_length and not has_content_region}",
            *(
                f"within:{name}"
                for name in sorted({*path, *element.block_tags} - _IMPLIED_TAGS)
            ),
        ]
        # Fall back to text features for blocks outside any region.
        if not path:
            features += [
                f"links:{round(3 * link_density)}",
                f"words:{min(text.count(' ').bit_length(), 7)}",
                f"sentence:{text[-1] in '.!?。'}",
                f"copyright:{'©' in text}",
                f"share:{round(5 * prose_lengths[element.container] / total_length)}",
                f"densest:{prose_lengths[element.container] == max_length}",
                f"titled:{element.container in h1_containers}",
                f"alone:{len(prose_lengths) == 1 and link_density < 0.5}",
            ]
        items.append(Item(features, tied=(element.container, path) == previous_key))
        previous_key = element.container, path
    return items


def _prose_by_container(blocks: list[Block]) -> Counter:
    prose_lengths = Counter()
    for text, element, link_density in blocks:
        prose_lengths[element.container] += len(text) * (1 - link_density)
    return prose_lengths


def _region_paths(blocks: list[Block]) -> list[tuple[str, ...]]:
    """Return each block's path of region kinds, excluding regions that only wrap the article.

    If an `article` element has both a headline and body text, the content regions around it are
    also treated as wrappers.
    """
    elements = [block.element for block in blocks]
    wrappers = _find_wrapper_regions(blocks)
    paths = {
        regions: tuple(region.kind for region in regions if region not in wrappers)
        for regions in {element.regions for element in elements}
    }
    article_elements = (
        e
        for e in elements
        if "article" in e.block_tags and paths[e.regions] in _MAIN_CONTENT_PATHS
    )
    has_full_article = (
        len({element.block_tag == "h1" for element in article_elements}) == 2
    )
    return [
        (
            tuple(kind for kind in paths[element.regions] if kind != "content")
            if has_full_article and "article" not in element.block_tags
            else paths[element.regions]
        )
        for element in elements
    ]


def _find_wrapper_regions(blocks: list[Block]) -> set[Region]:
    """Find regions that look like boilerplate but contain the article, e.g. a form or "sidebar-left".

    These enclose the whole page or, if every article is inside boilerplate, the headline with the
    most body text.
    """
    elements = [block.element for block in blocks]
    region_stacks = {element.regions for element in elements}
    paths = {tuple(region.kind for region in regions) for regions in region_stacks}
    articles = [
        (headline, body)
        for headline, body in pairwise(elements)
        if headline.block_tag == "h1"
    ]
    if not articles and not any("content" in path for path in paths):
        return set()
    wrappers = set.intersection(*map(set, region_stacks))
    wrappers = {region for region in wrappers if region.kind != "comments"}
    if (
        articles
        and ("content",) not in paths
        and all(body.regions for _, body in articles)
    ):
        prose_lengths = _prose_by_container(blocks)
        headline, body = max(
            articles, key=lambda article: prose_lengths[article[1].container]
        )
        if not any(
            prose_lengths[e.container] > prose_lengths[body.container]
            for e in elements
            if not e.regions
        ):
            wrappers |= set(headline.regions) & set(body.regions)
    return {region for region in wrappers if region.kind != "content"}


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed_pages = (
            (row["number"], parse_leaf_blocks(row["html"])) for row in batch.to_pylist()
        )
        rows = [
            {
                "number": number,
                "position": position,
                **item._asdict(),
                "label": int(label),
            }
            for number, blocks in parsed_pages
            for position, (item, label) in enumerate(
                zip(block_features(blocks), _get_block_labels(blocks))
            )
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _get_block_labels(blocks: list[Block]) -> list[bool]:
    """Return whether each block is main text, or an empty list for an unlabelled page."""
    if any(block.element.label is not None for block in blocks):
        return [bool(block.element.label) for block in blocks]
    if any(block.element.block_tags & {"article", "main"} for block in blocks):
        return [path in _MAIN_CONTENT_PATHS for path in _region_paths(blocks)]
    return []
