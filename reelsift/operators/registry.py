"""Build a registry of saved models from a file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.sources.samples import VARIANTS


def build_model_registry(
    listing: DataFrame, root: str = "models", suffix: str = "_model.pkl"
) -> DataFrame:
    """Parse model metadata from ``(file_path, size_bytes)`` rows matching ``<root>/<version>/<variant>/<name><suffix>``."""
    segments = F.split("file_path", "/")
    top_dir, version, variant, file_name = (
        F.get(segments, index) for index in range(4)
    )
    is_model = (
        (F.size(segments) == 4)
        & (top_dir == root)
        & variant.isin(*VARIANTS)
        & file_name.endswith(suffix)
    )
    return listing.where(is_model).select(
        "file_path",
        version.alias("model_version"),
        variant.alias("variant"),
        F.concat_ws("_", variant, F.substring_index(file_name, suffix, 1)).alias(
            "model"
        ),
        file_name.endswith(f"tuned{suffix}").alias("tuned"),
        "size_bytes",
    )
