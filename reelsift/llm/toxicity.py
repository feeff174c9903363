"""Bag-of-subwords toxicity classifier in the style of fastText (Joulin et al., 2017; Bojanowski et al., 2017).

A word vector is the sum of the embeddings of the word and its character n-grams. Word vectors are mean-pooled over the
text and passed to a linear softmax classifier. The embeddings and classifier are trained jointly, and an
out-of-vocabulary misspelling still shares n-gram embeddings with the intended word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.corpus import (
    Columns,
    binary_labels,
    bounded_sample,
    map_text_features,
    map_texts,
    text_key,
    select_texts,
)
from reelsift.llm.ragged import RaggedArray
from reelsift.llm.words import Words, hash_char_ngrams, hash_whole_words
from reelsift.session import materialize
from reelsift.sources.artifacts import Artifact

NGRAM_SIZES = (3, 4, 5, 6)
# Number of zero vectors included in the mean, so that one word does not dominate a very short text.
PADDING_WORDS = 50

# The 99th percentile of the chi-square distribution with one degree of freedom. With few labels, a stricter test would
# exclude rare toxic terms.
_G_TEST_CRITICAL_VALUE = 6.63
# Minimum effect size. In a large sample, common subwords reach significance on differences too small to be predictive.
_MIN_RATIO = 2.0
_TEXTS_PER_BATCH = 2048
# Added to the non-toxic and toxic class counts, so that a model trained without labels rejects nothing.
_CLASS_PSEUDOCOUNTS = (2.0, 1.0)
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = {"embeddings": 1e-3, "output": 1.0, "bias": 0.0}


@dataclass(frozen=True)
class ToxicityModel(Artifact):
    """Toxicity classifier with one ``embeddings`` row per hash in ``subwords``. Other subwords get the zero vector."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_class: int = 10_000,
        max_subwords: int = 4096,
        embedding_dim: int = 8,
        steps: int = 200,
    ) -> ToxicityModel:
        """Train on the full text of at most ``max_rows_per_class`` documents from each class.

        Spark selects up to ``max_subwords`` subwords that are at least twice as common in toxic texts, and only their
        counts in the sample are collected. Null and conflicting labels are dropped, and ids and texts are deduplicated.
        With fewer than two classes in the labels, every text is scored with the smoothed fraction of toxic labels.
        """
        texts_df = select_texts(docs)
        labels_df = materialize(
            binary_labels(labels, "toxic").join(
                texts_df.select("doc_id"), "doc_id", "semi"
            )
        )
        non_toxic, toxic = (
            bounded_sample(labels_df.where(F.col("label") == label), max_rows_per_class)
            for label in (0, 1)
        )
        sample = texts_df.join(F.broadcast(non_toxic.union(toxic)), "doc_id").fillna(
            "", "text"
        )
        sample = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        sample = materialize(sample.select("text", "label").distinct())

        total_counts = _smoothed_class_counts(labels_df)
        sample_counts = _smoothed_class_counts(sample)
        vocab, log_ratios = _select_subwords(
            sample, sample_counts[1] / sample_counts.sum(), max_subwords
        )

        def featurize(texts: pa.Array) -> Columns:
            indices, weights = _embedding_bags(texts, vocab)
            return {
                "rows": indices.to_arrow(),
                "weights": indices.with_values(weights.astype(np.float32)).to_arrow(),
            }

        bags = map_text_features(
            sample.select("*", text_key()),
            featurize,
            "rows array<int>, weights array<float>",
        ).toArrow()
        order = pc.sort_indices(
            bags, [("text_key", "ascending"), ("label", "ascending")]
        )
        batches = bags.take(order).to_batches(_TEXTS_PER_BATCH)
        # Scale by log ratio so discriminative subwords learn faster and are regularized less (Wang and Manning, 2012).
        params = _train(batches, 30 * log_ratios, sample_counts, embedding_dim, steps)
        return cls(
            vocab,
            params["embeddings"],
            params["output"],
            params["bias"] + np.log(total_counts / sample_counts),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for every row, without a shuffle.

        The score is the toxicity probability, based only on the full text. A null or empty text maps to the zero
        vector, so its score depends only on the bias. Duplicate rows and null ids are scored like any other row, extra
        columns are ignored, and empty input returns an empty result.
        """
        return map_text_features(
            select_texts(docs),
            lambda texts: {"score": self.chances(texts)},
            "score double",
        )

    def drop(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out toxic documents, keeping the rows that score below ``threshold``."""
        df = docs.select(
            F.struct("*").withField("text", F.lit("")).alias("doc"),
            F.col("text").cast("string"),
        )
        filtered_df = map_texts(
            df,
            lambda batch: batch.filter(self.chances(batch["text"]) < threshold),
            df.schema,
        )
        return filtered_df.select(
            F.col("doc").withField("text", F.col("text")).alias("doc")
        ).select("doc.*")

    def chances(self, texts: pa.Array) -> np.ndarray:
        return _softmax(
            *_embedding_bags(texts, self.subwords),
            self.embeddings @ self.output,
            self.bias,
        )[:, 1]


def _hash_subwords(words: pa.Array) -> RaggedArray:
    """Return the whole-word hash and the character n-gram hashes of each word."""
    parts = [
        hash_whole_words(words),
        *(hash_char_ngrams(words, size) for size in NGRAM_SIZES),
    ]
    by_word = RaggedArray.stack(parts).take(
        np.arange(len(parts) * len(words)).reshape(len(parts), -1).T.ravel()
    )
    return RaggedArray(by_word.values, by_word.offsets[:: len(parts)])


def _embedding_bags(
    texts: pa.Array, vocab: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's embedding indices and their mean-pooling weights."""
    words, codes = Words.normalized(texts).distinct()
    subwords = _hash_subwords(words)
    indices = pc.index_in(subwords.values, pa.array(vocab)).fill_null(-1).to_numpy()
    indices_by_text = codes.expand(subwords.with_values(indices).where(indices >= 0))
    pairs, counts = np.unique(
        indices_by_text.row_numbers() << 32 | indices_by_text.values, return_counts=True
    )
    bags = RaggedArray.from_lengths(
        pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(texts))
    )
    return bags, counts / (codes.lengths[pairs >> 32] + PADDING_WORDS)


def _softmax(
    indices: RaggedArray,
    weights: np.ndarray,
    subword_logits: np.ndarray,
    bias: np.ndarray,
) -> np.ndarray:
    """Return class probabilities. Both layers are linear, so the output layer can be applied before mean pooling."""
    means = [
        indices.with_values(weights * column.take(indices.values)).sums()
        for column in subword_logits.T
    ]
    logits = np.column_stack(means) + bias
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def _train(
    batches: Sequence[pa.RecordBatch],
    scales: np.ndarray,
    class_counts: np.ndarray,
    embedding_dim: int,
    steps: int,
) -> dict[str, np.ndarray]:
    """Minimize cross-entropy jointly over all layers, using full-batch Adam with learning rate decay."""
    params = {
        "embeddings": np.zeros((len(scales), embedding_dim)),
        "output": np.random.default_rng(0).normal(
            scale=embedding_dim**-0.5, size=(embedding_dim, 2)
        ),
        "bias": np.log(class_counts),
    }
    moments = {
        name: (np.zeros_like(param), np.zeros_like(param))
        for name, param in params.items()
    }
    for step in range(1, steps + 1) if len(scales) else ():
        logits = scales[:, None] * params["embeddings"] @ params["output"]
        logit_gradients, bias_gradient = map(
            sum, zip(*(_gradients(batch, logits, params["bias"]) for batch in batches))
        )
        gradients = {
            "embeddings": scales[:, None] * logit_gradients @ params["output"].T,
            "output": params["embeddings"].T * scales @ logit_gradients,
            "bias": bias_gradient,
        }
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.95**step)
            / (1 - 0.9**step)
        )
        for name, (first_moment, second_moment) in moments.items():
            gradient = gradients[name] + _WEIGHT_DECAY[name] * params[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            params[name] -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params | {"embeddings": params["embeddings"] * scales[:, None]}


def _gradients(
    bags: pa.RecordBatch, subword_logits: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the batch's cross-entropy with respect to the subword logits and the bias."""
    indices = RaggedArray.from_arrow(bags["rows"])
    weights = bags["weights"].flatten().to_numpy()
    errors = (
        _softmax(indices, weights, subword_logits, bias)[:, 1]
        - bags["label"].to_numpy()
    )
    logit_gradients = np.bincount(
        indices.values,
        weights * np.repeat(errors, indices.lengths),
        len(subword_logits),
    )
    return np.outer(logit_gradients, [-1, 1]), errors.sum() * np.array([-1, 1])


def _smoothed_class_counts(df: DataFrame) -> np.ndarray:
    """Return the non-toxic and toxic row counts, smoothed with ``_CLASS_PSEUDOCOUNTS``."""
    counts = dict(df.groupBy("label").count().collect())
    return np.add([counts.get(label, 0) for label in (0, 1)], _CLASS_PSEUDOCOUNTS)


def _select_subwords(
    sample: DataFrame, toxic_fraction: float, max_subwords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords most strongly associated with toxic texts by a G-test, and their log odds ratios."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        words, codes = Words.normalized(batch["text"]).distinct()
        subword_sets = codes.as_sets().expand(_hash_subwords(words)).as_sets()
        encoded = pa.array(subword_sets.values).dictionary_encode()
        indices = encoded.indices.to_numpy()
        is_toxic = np.repeat(batch["label"].to_numpy() == 1, subword_sets.lengths)
        n_toxic = np.bincount(indices[is_toxic], minlength=len(encoded.dictionary))
        return {
            "subword": encoded.dictionary,
            "n": np.bincount(indices),
            "n_toxic": n_toxic,
        }

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    counts_df = map_texts(
        sample, count_doc_frequencies, "subword bigint, n bigint, n_toxic bigint"
    )
    n, n_toxic = F.sum("n"), F.sum("n_toxic")
    g_statistic = g_test_term(n_toxic, n * toxic_fraction) + g_test_term(
        n - n_toxic, n * (1 - toxic_fraction)
    )
    log_ratio = F.log(
        (n_toxic / toxic_fraction + 2) / ((n - n_toxic) / (1 - toxic_fraction) + 2)
    )
    stats_df = counts_df.groupBy("subword").agg(
        g_statistic.alias("g"), log_ratio.alias("log_ratio")
    )
    significant_df = stats_df.where(
        (F.col("g") > _G_TEST_CRITICAL_VALUE)
        & (F.col("log_ratio") > np.log(_MIN_RATIO))
    )
    top_subwords = (
        significant_df.orderBy(F.desc("g"), "subword").limit(max_subwords).toArrow()
    )
    return top_subwords["subword"].to_numpy(), top_subwords["log_ratio"].to_numpy()
