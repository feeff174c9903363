"""Small test corpora. All text is synthetic, including the insults and the corrupted strings."""

import random
import re

from pyspark.sql import functions as F

from reelsift.llm.queries import TABLE_SCHEMAS
from reelsift.sources.tables import create_local_dataframe

SYLLABLES = {
    "aa": "ka ke ki ko ta te ti to na ne ni no ra re ri ro sa se".split(),
    "bb": "sch ung ber keit lich ein zu ver ach pf ü ö ge ie".split(),
    "cc": "да не ло ми ро ст ва ко ли па ше ту".split(),
}
INSULTS = ["blockheaded", "numbskull", "wretchling"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "12 34 !!! 56",
    "a b c   d\u0085 e　\nf  \n\n  g ",
    "café CAFÉ İstanbul ΟΔΟΣ ́x ǅ",
    "日本語のテキスト 😀👍🏽 中文。",
    "it's they'LL we've 'd.'s, x<|endoftext|>y <|endoftext|> <|startoftext|>.",
    "null \x00 byte ~ ~~ a~ ~b",
    "aaaaaaaaaaaaaaaaa ............. ababababababab",
    "x" * 5000,
    "again and " * 400,
]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = """text_key doc score kept count root start stop passages overlaps words lines keys group vector
    features label host path n_words n_shingles component_id source_id seed set sketch a.b""".split()


def generate_words(seed, n_words, lang="aa"):
    """Generate a seeded random list of words in which repeated 4-grams are very unlikely."""
    rng = random.Random(f"{seed}{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def text(*parts):
    return " ".join(word for part in parts for word in part)


def replace_words(words, positions, prefix="zz"):
    return [
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def split_words(content):
    """Tokenize like the deduplication operators: lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), content or ""),
    )


def build_shingle_set(words, width):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def make_edge_case_rows(first_id=1000):
    """Build ``(doc_id, text)`` rows: edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, text(generate_words("long", 60_000))], first_id)
    )
    duplicate_text = text(generate_words("twice", 70))
    null_id_text = text(generate_words("nameless", 70))
    rows += (
        [(first_id + 100, duplicate_text)] * 2
        + [(None, null_id_text)] * 2
        + [(None, None)]
    )
    return rows + [
        (-first_id, text(generate_words(version, 60)))
        for version in ("first", "second")
    ]


def documents(spark, rows, clashing=True):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])``, by default adding columns with conflicting names."""
    padded_rows = [(*row, None, None)[:4] + (len(row[1] or ""),) for row in rows]
    df = create_local_dataframe(spark, padded_rows, TABLE_SCHEMAS["documents"])
    return (
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
        if clashing
        else df
    )


def table(spark, name, rows):
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS[name])


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
