"""Main-text extraction from web pages, using a bidirectional LSTM to classify each block.

A block's features are embeddings of its tag path and its hashed words. The network reads a page's blocks in both
directions, so each prediction has the whole page as context: a plain paragraph is classified as article text between
other paragraphs, and as a reader's comment after a comment section heading.
"""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import (
    hash_strings,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    split_words,
)
from shoplake.llm.html_blocks import Block, extract_leaf_blocks
from shoplake.llm.lstm import init_weights, lstm, sigmoid
from shoplake.llm.tasks import (
    SLICE_SIZE,
    hash_sample,
    text_or_empty,
    with_computed_column,
)

MAX_EXAMPLE_BYTES = 1 << 16

_PATH_SLOTS, _WORD_SLOTS = 1 << 13, 96
_WIDTH, _HIDDEN = 24, 16
_PAGES_PER_STEP = 32
_LEARNING_RATE = 0.01
_DECAY = 0.05

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class _Inputs:
    """Features for a batch of pages: hashed names per distinct path, and a path index and text vector per block."""

    offsets: np.ndarray
    names: np.ndarray
    name_offsets: np.ndarray
    paths: np.ndarray
    texts: np.ndarray

    @staticmethod
    def of(pages: Sequence[Sequence[Block]]) -> "_Inputs":
        blocks = [block for page in pages for block in page]
        path_ids = {}
        paths = np.array(
            [path_ids.setdefault(block.path, len(path_ids)) for block in blocks], int
        )
        names = np.array(
            [
                zlib.crc32(name.encode()) % _PATH_SLOTS
                for path in path_ids
                for name in sorted(path)
            ],
            int,
        )
        words = split_words(
            pa.array([block.text for block in blocks], pa.large_string())
        )
        slots = (hash_strings(words.distinct) % _WORD_SLOTS).astype(int)[words.codes]
        texts = np.zeros((len(blocks), _WORD_SLOTS + 3), np.float32)
        n_words = np.diff(words.offsets)
        np.add.at(
            texts.ravel(),
            parent_indices(words.offsets) * texts.shape[1] + slots,
            np.float32(1),
        )
        texts /= np.maximum(n_words, 1)[:, None]
        texts[:, -3], texts[:, -2], texts[:, -1] = (
            np.log1p(n_words) / 2 - 1,
            [block.linked for block in blocks],
            1,
        )
        page_offsets = lengths_to_offsets(list(map(len, pages)))
        name_offsets = lengths_to_offsets(list(map(len, path_ids)))
        return _Inputs(page_offsets, names, name_offsets, paths, texts)


@dataclass(frozen=True)
class BlockLabeller:
    """A trained classifier that labels blocks as main text or boilerplate."""

    weights: Weights

    def main_texts(self, pages: pa.Array) -> list[str]:
        """Return the main text of each page, one block per line."""
        blocks = [extract_leaf_blocks(page) for page in pages.to_pylist()]
        inputs = _Inputs.of(blocks)
        is_main = (_forward(inputs, self.weights)[0] > 0).tolist()
        main_blocks = (
            compress(page, is_main[start:stop])
            for page, (start, stop) in zip(blocks, pairwise(inputs.offsets))
        )
        return ["\n".join(block.text for block in page) for page in main_blocks]


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order, one per line.

    The text is empty if the page is null or has no article blocks. Character references are decoded, whitespace
    within a block is collapsed, and malformed markup is parsed on a best-effort basis. Pages are never truncated.
    Duplicate rows are preserved, empty input gives empty output, and an existing ``text`` column is overwritten.
    """
    return with_computed_column(
        pages,
        "text",
        text_or_empty(html),
        labeller.main_texts,
        "string",
        SLICE_SIZE // 2,
    )


def sample_pages(pages: DataFrame, count: int, html: str = "html") -> DataFrame:
    """Return a hash-based training sample of up to ``count`` pages, each at most ``MAX_EXAMPLE_BYTES`` long."""
    return hash_sample(pages.filter(F.octet_length(html) <= MAX_EXAMPLE_BYTES), count)


def fit_block_labeller(
    examples: DataFrame, max_pages: int = 1500, epochs: int = 8, seed: int = 0
) -> BlockLabeller:
    """Train on a sample of up to ``max_pages`` rows, each with ``html`` and its main ``text`` (one block per line).

    A null text marks a page without an article. With no training examples, the labeller keeps every block.
    """
    sample = sample_pages(
        examples.select(
            *(text_or_empty(name).alias(name) for name in ("html", "text"))
        ),
        max_pages,
    )
    rng = np.random.default_rng(seed)
    labelled = [
        (extract_leaf_blocks(page), set(text.split("\n")))
        for page, text in sorted(sample.collect())
    ]
    rng.shuffle(labelled)
    batches = []
    for batch in batched(labelled, _PAGES_PER_STEP):
        is_main = np.array(
            [block.text in lines for blocks, lines in batch for block in blocks]
        )
        batches.append((_Inputs.of([blocks for blocks, _ in batch]), is_main))
    weights = {
        # Zero-initialized so that names unseen in training do not affect predictions.
        "paths": np.zeros((_PATH_SLOTS, _WIDTH)),
        "texts": rng.normal(0, 0.1, (_WORD_SLOTS + 3, _WIDTH)),
        "onwards": init_weights(_WIDTH, _HIDDEN, rng),
        "backwards": init_weights(_WIDTH, _HIDDEN, rng),
        "verdict": np.append(np.zeros(2 * _HIDDEN), 0.1),
    }
    weights = {name: values.astype(np.float32) for name, values in weights.items()}
    _train(
        weights,
        [batches[i] for _ in range(epochs) for i in rng.permutation(len(batches))],
    )
    return BlockLabeller(weights)


def _forward(
    inputs: _Inputs, weights: Weights
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return the logit of each block and a backward function that maps logit gradients to weight gradients."""
    path_embeddings = list_sums(weights["paths"][inputs.names], inputs.name_offsets)
    embeddings = path_embeddings[inputs.paths] + inputs.texts @ weights["texts"]
    fwd_states, backprop_fwd = lstm(
        embeddings, inputs.offsets, weights["onwards"], reverse=False
    )
    rev_states, backprop_rev = lstm(
        embeddings, inputs.offsets, weights["backwards"], reverse=True
    )
    states = np.hstack([fwd_states, rev_states, np.ones_like(fwd_states[:, :1])])

    def backward(d_logits: np.ndarray) -> Weights:
        d_states = np.outer(d_logits, weights["verdict"][:-1])
        d_embeddings, d_fwd_weights = backprop_fwd(d_states[:, :_HIDDEN])
        d_rev_embeddings, d_rev_weights = backprop_rev(d_states[:, _HIDDEN:])
        d_embeddings += d_rev_embeddings
        d_paths = np.zeros_like(path_embeddings)
        d_names = np.zeros_like(weights["paths"])
        np.add.at(d_paths, inputs.paths, d_embeddings)
        np.add.at(d_names, inputs.names, d_paths[parent_indices(inputs.name_offsets)])
        return dict(
            zip(
                weights,
                (
                    d_names,
                    inputs.texts.T @ d_embeddings,
                    d_fwd_weights,
                    d_rev_weights,
                    d_logits @ states,
                ),
            )
        )

    return states @ weights["verdict"], backward


def _train(weights: Weights, batches: Sequence[tuple[_Inputs, np.ndarray]]) -> None:
    """Run one Adam step with weight decay per batch, decaying the learning rate linearly to zero."""
    moment1, moment2 = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step, (inputs, is_main) in enumerate(batches):
        logits, backward = _forward(inputs, weights)
        lr = _LEARNING_RATE * (1 - step / len(batches))
        for name, gradient in backward(
            (sigmoid(logits) - is_main) / max(len(logits), 1)
        ).items():
            moment1[name] += 0.1 * (gradient - moment1[name])
            moment2[name] += 0.01 * (gradient**2 - moment2[name])
            weights[name] -= lr * (
                moment1[name] / (np.sqrt(moment2[name]) + 1e-8) + _DECAY * weights[name]
            )
