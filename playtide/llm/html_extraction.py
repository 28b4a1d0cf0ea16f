"""Main text extraction from web pages using shallow text features (Kohlschuetter, Fankhauser and Nejdl, 2010).

Each page is parsed into a flat list of blocks. A decision tree classifies each block as content or boilerplate from
its word count and link density, those of its two neighbours, and a few structural features.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playtide.llm.decision_tree import Tree, predict_column, fit_tree
from playtide.llm.frames import clean_text, temp_column_name
from playtide.llm.html_blocks import Block, extract_text_blocks
from playtide.llm.html_examples import generate_labelled_pages
from playtide.llm.tasks import apply_in_slices

_BLOCK_FEATURES = Block._fields[1:]
_BLOCK_LIST_TYPE = pa.list_(
    pa.struct(
        [("text", pa.string()), *((name, pa.float64()) for name in _BLOCK_FEATURES)]
    )
)
_BYTES_PER_SLICE = 4_000_000


def fit_block_classifier(
    labelled_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 7,
    min_leaf: int = 8,
) -> Tree:
    """Train a block classifier on pages with `html` and `main_text` columns.

    A block is labelled positive if its text is a line of `main_text`. At most `max_blocks` blocks are sampled by
    hash and collected to the driver for training. With no training blocks, the classifier rejects every block.
    """
    pages = labelled_df.select(
        _extract_blocks("html").alias("blocks"),
        F.split(clean_text("main_text"), "\n").alias("lines"),
    )

    def build_example(block: Column, index: Column) -> Column:
        features = (
            value.alias(name)
            for name, value in _build_features("blocks", block, index).items()
        )
        return F.struct(
            *features, F.array_contains("lines", block["text"]).alias("wanted")
        )

    examples = pages.select(F.inline(F.transform("blocks", build_example)))
    sample = examples.orderBy(F.xxhash64(*examples.columns)).limit(max_blocks).toArrow()
    features = {name: sample[name].to_numpy() for name in sample.column_names}
    labels = features.pop("wanted")
    return fit_tree(features, labels, max_depth, min_leaf)


def extract_main_text(
    pages: DataFrame, classifier: Tree | None = None, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with the blocks classified as content, one per line in page order. Does not shuffle.

    The default classifier is trained on `generate_labelled_pages`. Scripts, styles, comments and hidden elements are
    always excluded. HTML entities are decoded, whitespace is collapsed, and `<br>` ends a block. Pages of any length
    and depth are parsed in full, even with unclosed or unmatched tags. Null, empty and boilerplate-only pages yield
    an empty string. All rows are preserved, including duplicates, and an existing `text` column is overwritten.
    """
    tree = (
        fit_block_classifier(generate_labelled_pages(pages.sparkSession))
        if classifier is None
        else classifier
    )
    blocks = temp_column_name("blocks")
    content = F.filter(
        blocks,
        lambda block, index: predict_column(
            tree, _build_features(blocks, block, index)
        ),
    )
    return (
        pages.withColumn(blocks, _extract_blocks(html_col))
        .withColumn("text", F.array_join(content["text"], "\n"))
        .drop(blocks)
    )


def _extract_blocks(html_col: str) -> Column:
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_blocks(page) for page in pages.to_pylist()], _BLOCK_LIST_TYPE
        )

    @F.arrow_udf(from_arrow_type(_BLOCK_LIST_TYPE))
    def page_blocks(pages: pa.Array) -> pa.Array:
        return apply_in_slices(
            parse_pages, pages, pc.binary_length(pages), _BYTES_PER_SLICE
        )

    return page_blocks(clean_text(html_col))


def _build_features(blocks_col: str, block: Column, index: Column) -> dict[str, Column]:
    """Build feature columns for a block and its neighbours. Missing neighbours get zero word count and link density."""
    features = {name: block[name] for name in _BLOCK_FEATURES}
    for prefix, offset in (("previous", -1), ("next", 1)):
        for name in ("words", "link_density"):
            features[f"{prefix}_{name}"] = F.coalesce(
                F.get(blocks_col, index + offset)[name], F.lit(0.0)
            )
    return features
