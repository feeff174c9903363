"""Check that passage search avoids redundant work, using synthetic shingles."""

import gc

import numpy as np

from reelsift.llm.alignment import SourceIndex
from reelsift.llm.corpus import map_partitions
from reelsift.llm.words import mix64


def test_verification_sorts_shingles_only_once(monkeypatch):
    hashes = mix64(np.arange(1, 3001, dtype=np.uint64))
    sort_sizes = []
    original_sort = np.sort
    source_index = SourceIndex(hashes, hashes)
    excerpt = np.where(np.arange(3000) % 300 < 60, hashes, ~hashes)

    def sort_spy(values):
        sort_sizes.append(len(values))
        return original_sort(values)

    monkeypatch.setattr(np, "sort", sort_spy)
    matches = sorted(source_index.similar_stretches(excerpt, 46, 0.8))
    assert matches == [([(start, start + 60)], 1.0) for start in range(0, 3000, 300)]
    assert sort_sizes == [len(excerpt)]


def test_workers_freeze_imported_objects_to_avoid_repeated_gc_scans(spark):
    def count_frozen_objects(batches):
        return ({"n_exempt": [gc.get_freeze_count()]} for _ in batches)

    counts = map_partitions(
        spark.range(4), count_frozen_objects, "n_exempt bigint"
    ).collect()
    assert min(row.n_exempt for row in counts) > 10_000
