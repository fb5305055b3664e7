"""Extract the main text of web pages using a conditional random field over their leaf blocks."""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.crf import ChainModel
from tillhouse.llm.html_blocks import Page, parse_page
from tillhouse.llm.html_features import FEATURES, extract_block_features
from tillhouse.llm.tasks import Columns, add_columns, map_tables

_FEATURE_BYTES = len(FEATURES) // 8 + 1
_CHAIN_BLOCKS = 50


def train_extractor(labelled_df: DataFrame, max_chains: int = 3000) -> ChainModel:
    """Train the extractor on pages (`html`) labelled with their main `text`, one line per block.

    Pages are split into chains of up to 50 blocks. At most `max_chains` are sampled by hash and collected.
    A model trained on no data extracts no text.
    """

    def build_chains(table: pa.Table) -> Columns:
        features, labels = [], []
        for html, text in zip(table["html"].to_pylist(), table["text"].to_pylist()):
            page = parse_page(html)
            bits = extract_block_features(page)
            is_main = _align_block_labels(page, text or "")
            for start in range(0, len(bits), _CHAIN_BLOCKS):
                features.append(
                    b"".join(map(_packed, bits[start : start + _CHAIN_BLOCKS]))
                )
                labels.append(bytes(is_main[start : start + _CHAIN_BLOCKS]))
        return features, labels

    chains_df = map_tables(
        labelled_df.select("html", "text"),
        build_chains,
        "features binary, labels binary",
    )
    sample = (
        chains_df.orderBy(F.xxhash64("features", "labels")).limit(max_chains).toArrow()
    )
    labels, offsets = arrays.array_bytes(sample["labels"])
    return ChainModel.fit(
        _unpack_features(arrays.array_bytes(sample["features"])[0]),
        labels,
        np.diff(offsets),
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Extract each page's main content from its full `html` into `text`, one block per line in document order.

    The text is empty for null pages and pages with no main content blocks. The `html` column is dropped.
    """

    def extract_batch(table: pa.Table) -> Columns:
        @cache
        def score_block(bits: int) -> float:
            return float(_unpack_features(_packed(bits))[0] @ model.weights)

        def extract_page_text(page: Page) -> str:
            labels = model.decode(map(score_block, extract_block_features(page)))
            return "\n".join(
                text for (text, _, _), is_main in zip(page.blocks, labels) if is_main
            )

        return [
            [extract_page_text(parse_page(html)) for html in table["text"].to_pylist()]
        ]

    return add_columns(
        pages.withColumn("text", F.col("html")).drop("html"),
        extract_batch,
        "text string",
        "text",
    )


def _align_block_labels(page: Page, text: str) -> list[bool]:
    """Label the blocks that match the main text's lines. Among duplicates, use the one closest to the next line."""
    lines = text.split("\n")
    blocks = [block for block, _, _ in page.blocks]
    matched_indices = []
    for index, block in enumerate(blocks):
        if len(matched_indices) < len(lines) and block == lines[len(matched_indices)]:
            matched_indices.append(index)
        elif (
            0 < len(matched_indices) < len(lines)
            and block == lines[len(matched_indices) - 1]
        ):
            matched_indices[-1] = index
    return np.isin(np.arange(len(blocks)), matched_indices).tolist()


def _packed(bits: int) -> bytes:
    return bits.to_bytes(_FEATURE_BYTES, "little")


def _unpack_features(packed: bytes | np.ndarray) -> np.ndarray:
    rows = np.frombuffer(packed, np.uint8).reshape(-1, _FEATURE_BYTES)
    return np.unpackbits(rows, axis=1, count=len(FEATURES), bitorder="little")
