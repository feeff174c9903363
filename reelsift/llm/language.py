"""Word-based language identification with backoff to progressively shorter character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known n-grams. The predicted language is the one with the highest sum of word scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsift.llm.corpus import Columns, map_text_features, map_texts, select_texts
from reelsift.llm.ragged import RaggedArray, list_lengths
from reelsift.llm.words import Words, hash_char_ngrams, hash_whole_words
from reelsift.operators.joins import broadcast_if_small
from reelsift.session import materialize
from reelsift.sources.artifacts import Artifact

UNDETERMINED = "und"
LONGEST_NGRAM = 4

_WHOLE_WORD = 0
# Log probability assigned to a feature not seen in a language.
_UNSEEN_LOG_PROB = np.log(1e-8)


@dataclass(frozen=True)
class LanguageModel(Artifact):
    """A sparse feature-by-language matrix in CSR layout: ``features[i]`` has entries ``offsets[i]:offsets[i + 1]``.

    Features are sorted. Each entry holds a language index and a gain: the feature's log frequency in that language
    minus that of an unseen feature.
    """

    languages: list[str]
    features: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_entries: int = 1_000_000) -> LanguageModel:
        """Fit on word and n-gram counts from all texts with a non-null ``lang``. Duplicate rows are each counted.

        The model keeps the most frequent features per language and n-gram size, up to ``max_entries`` in total, which
        bounds the data collected and broadcast. Pruned words fall back to n-gram scoring, like unseen words.
        """
        labelled = (
            select_texts(docs, F.col("lang").cast("string"))
            .where("lang IS NOT NULL")
            .drop("doc_id")
        )
        word_counts = map_texts(
            labelled, _count_words, "lang string, text string, count bigint"
        )
        word_counts = word_counts.groupBy("lang", "text").agg(
            F.sum("count").alias("count")
        )
        features = map_texts(
            word_counts,
            _count_features,
            "lang string, size int, feature bigint, count bigint",
        )
        features = materialize(
            features.groupBy("lang", "size", "feature").agg(
                F.sum("count").alias("count")
            )
        )

        # Derive each (lang, size) cutoff from a histogram of counts to avoid ranking individual features.
        histogram = materialize(
            features.groupBy("lang", "size", "count").agg(F.count("*").alias("n"))
        )
        languages = sorted(
            row.lang for row in histogram.select("lang").distinct().collect()
        )
        window = Window.partitionBy("lang", "size")
        quota = max_entries // ((LONGEST_NGRAM + 1) * max(len(languages), 1))
        n_cumulative = F.sum("n").over(window.orderBy(F.desc("count")))
        total = F.sum(F.col("n") * F.col("count"))
        cutoffs = (
            histogram.withColumn("fits", n_cumulative <= quota)
            .groupBy("lang", "size")
            .agg(
                F.min(F.when(F.col("fits"), F.col("count"))).alias("least"),
                total.alias("total"),
            )
        )
        gain = (
            F.greatest(
                F.log(F.col("count") / F.col("total")) - _UNSEEN_LOG_PROB, F.lit(0.0)
            )
            .cast("float")
            .alias("gain")
        )
        top_features = features.join(
            broadcast_if_small(materialize(cutoffs)), ["lang", "size"]
        ).where("count >= least")
        entries = top_features.select("feature", "lang", gain).toArrow()
        entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])

        unique_features, starts = np.unique(
            entries["feature"].to_numpy(), return_index=True
        )
        lang_indices = pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        return cls(
            languages,
            unique_features,
            np.append(starts, len(entries)),
            lang_indices,
            entries["gain"].to_numpy(),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score)`` for every row, based only on its full text and without a shuffle.

        The score is the posterior probability of the predicted language. Null texts and texts without letters get
        ``und`` with score 0, as do all texts if the model has no languages. Ties are broken alphabetically. Duplicate
        rows and null ids get no special handling, extra columns are ignored, and empty input gives empty output.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        prediction_schema = "lang_pred string, score double"
        return map_text_features(
            select_texts(docs),
            lambda texts: model.value.identify(texts),
            prediction_schema,
        )

    def identify(self, texts: pa.Array) -> Columns:
        words, word_ids = _extract_words(texts)
        totals = np.zeros((len(texts), max(len(self.languages), 1)))
        for lang_idx, scores in enumerate(self._word_scores(words).T):
            totals[:, lang_idx] = word_ids.with_values(scores[word_ids.values]).sums()
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        is_scorable = (word_ids.lengths > 0) & bool(self.languages)
        pred_idx = np.where(is_scorable, totals.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(pred_idx),
            "score": posterior * is_scorable,
        }

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        unscored = np.arange(len(words))
        entries = RaggedArray(np.arange(len(self.entry_gains)), self.offsets)
        for size in (
            (_WHOLE_WORD, *range(LONGEST_NGRAM, 0, -1)) if len(self.features) else ()
        ):
            hashes = _features(words.take(unscored), size)
            positions = np.searchsorted(self.features, hashes.values) % len(
                self.features
            )
            known_features = hashes.with_values(positions).where(
                self.features[positions] == hashes.values
            )
            hits = entries.take(known_features.values)
            word_idx = np.repeat(known_features.row_numbers(), hits.lengths)
            gains = (
                self.entry_gains[hits.values] / known_features.lengths[word_idx]
            ).astype(np.float32)
            np.add.at(
                scores.ravel(),
                unscored[word_idx] * len(self.languages)
                + self.entry_languages[hits.values],
                gains,
            )
            unscored = unscored[known_features.lengths == 0]
        return scores


def _extract_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return a vocabulary and each text as indices into it.

    Words are lowercased runs of letters and combining marks. The vocabulary may contain a few duplicates.
    """
    tokens, token_ids = Words.normalized(texts).distinct()
    segments = pc.split_pattern_regex(tokens, r"[^\pL\pM]+")
    has_letter = pc.match_substring_regex(segments.flatten(), r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_ids_by_token = RaggedArray.from_lengths(
        np.cumsum(has_letter) - 1, list_lengths(segments)
    ).where(has_letter)
    return segments.flatten().filter(has_letter), token_ids.expand(word_ids_by_token)


def _features(words: pa.Array, size: int) -> RaggedArray:
    return (
        hash_whole_words(words)
        if size == _WHOLE_WORD
        else hash_char_ngrams(words, size)
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words, word_ids = _extract_words(batch["text"])
    languages = batch["lang"].dictionary_encode()
    lang_indices = np.repeat(
        languages.indices.to_numpy().astype(np.int64), word_ids.lengths
    )
    pairs, counts = np.unique(lang_indices << 32 | word_ids.values, return_counts=True)
    return {
        "lang": languages.dictionary.take(pairs >> 32),
        "text": words.take(pairs & 0xFFFFFFFF),
        "count": counts,
    }


def _count_features(words: pa.RecordBatch) -> Columns:
    tables = []
    for size in range(LONGEST_NGRAM + 1):
        features = _features(words["text"], size)
        word_idx = features.row_numbers()
        columns = {name: words[name].take(word_idx) for name in ("lang", "count")} | {
            "feature": features.values
        }
        sums = (
            pa.table(columns)
            .group_by(["lang", "feature"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        tables.append(sums.append_column("size", pa.array(np.full(len(sums), size))))
    counts = pa.concat_tables(tables).rename_columns({"count_sum": "count"})
    return {name: counts[name].combine_chunks() for name in counts.column_names}
