"""A small built-in sentiment lexicon for general English, used when a job does not supply one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsift.sources.schemas import SENTIMENT_LEXICON
from reelsift.sources.tables import create_local_dataframe

# Positive and negative sentiment words, and the boosters that intensify or dampen them, keyed by weight.
VALENCES = {
    3.0: """amazing awesome breathtaking brilliant excellent exceptional fantastic flawless magnificent marvelous
        masterful masterpiece outstanding perfect stunning superb terrific wonderful""",
    2.5: "adore beautiful best delightful gorgeous great love loved lovely remarkable splendid",
    2.0: """charming clever compelling enjoy enjoyable enjoyed entertaining exciting fascinating favorite fun funny good
        gripping happy impressive memorable moving powerful recommend satisfying smart strong touching witty""",
    1.0: "decent fine fresh interesting liked nice okay pleasant solid worth",
    -1.0: "flat forgettable mediocre overlong predictable shallow silly slow uneven",
    -2.0: """annoying bad bland bored boring cheap clumsy confusing disappointed disappointing disappointment dull fails
        lame lazy mess overrated pointless poor ridiculous tedious tiresome ugly weak""",
    -2.5: "failure hate hated painful pathetic stupid waste wasted worse",
    -3.0: "abysmal appalling atrocious awful disaster dreadful garbage horrible terrible unbearable unwatchable worst",
}
BOOSTERS = {
    0.3: "absolutely completely deeply extremely highly incredibly really so thoroughly totally truly utterly very",
    -0.3: "almost barely fairly marginally mildly partly slightly somewhat",
}
# Contractions are split into three tokens, so they are matched on the first (e.g. "don" for "don't").
NEGATORS = "aren cannot couldn didn doesn don hardly isn neither never no nor not nothing wasn weren without wouldn"


def default_lexicon(spark: SparkSession) -> DataFrame:
    """Return the built-in lexicon as a DataFrame."""
    words_by_kind = {
        "valence": VALENCES,
        "booster": BOOSTERS,
        "negator": {None: NEGATORS},
    }
    entries = [
        (word, kind, weight)
        for kind, words_by_weight in words_by_kind.items()
        for weight, words in words_by_weight.items()
        for word in words.split()
    ]
    return create_local_dataframe(
        spark,
        [(entry_id, *entry) for entry_id, entry in enumerate(entries, 1)],
        SENTIMENT_LEXICON.toDDL(),
    )


def read_lexicon(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the Parquet lexicon at ``path``, falling back to the built-in lexicon if no path is given."""
    return (
        spark.read.schema(SENTIMENT_LEXICON).parquet(path)
        if path
        else default_lexicon(spark)
    )
