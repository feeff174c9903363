"""End-to-end CLI tests for the corpus jobs. All URLs are synthetic."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from reelsift.llm import queries
from reelsift.llm.__main__ import JOBS, main
from reelsift.llm.token_files import TokenFiles
from reelsift.llm.tokenizing import tokenizer_path
from tests.llm.corpora import INSULTS, generate_words, text

TOXIC = set(range(20, 30))
COPY = 30
LEAK = 31
QUOTE = 32
TEXTS = [
    text(generate_words(doc_id, 80), INSULTS * (doc_id in TOXIC))
    for doc_id in range(30)
]
TEXTS += [
    TEXTS[0],
    text(generate_words(LEAK, 60), generate_words("item", 20)),
    text(generate_words(QUOTE, 70), generate_words(1, 55)),
]


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("given")
    doc_ids = range(len(TEXTS))
    urls = [f"https://www.site{doc_id % 2}.example/blog/{doc_id}" for doc_id in doc_ids]
    tables = {
        "docs": {
            "doc_id": doc_ids,
            "text": TEXTS,
            "lang": "aa",
            "source": "site",
            "url": urls,
        },
        "labels": {
            "doc_id": doc_ids,
            "quality": 1,
            "toxic": [int(doc_id in TOXIC) for doc_id in doc_ids],
        },
        "benchmark": {"item_id": [0], "text": [text(generate_words("item", 20))]},
    }
    for name, columns in tables.items():
        pd.DataFrame(columns).to_parquet(input_dir / name)
    return input_dir


@pytest.fixture
def run(given, tmp_path):
    """Return a function that runs a job on the test documents and returns its output directory."""

    def run_job(job, *args):
        main(list(map(str, [job, given / "docs", *args, tmp_path / job])))
        return tmp_path / job

    return run_job


def get_dropped_doc_ids(output_dir):
    return set(range(len(TEXTS))) - set(pd.read_parquet(output_dir).doc_id)


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0 and f"reelsift.llm {job}" in capsys.readouterr().out


def test_downstream_jobs_apply_saved_models(given, run):
    assert (
        get_dropped_doc_ids(run("drop-toxic", run("train-toxicity", given / "labels")))
        == TOXIC
    )
    assert pd.read_parquet(
        run("identify-language", run("train-language"))
    ).lang_pred.tolist() == ["aa"] * len(TEXTS)


def test_removes_duplicates_contaminated_docs_and_repeated_passages(given, run):
    assert get_dropped_doc_ids(run("drop-near-duplicates")) == {COPY}
    assert get_dropped_doc_ids(run("decontaminate", given / "benchmark")) == {LEAK}
    assert pd.read_parquet(run("cut-passages")).set_index("doc_id").text[
        QUOTE
    ].split() == generate_words(QUOTE, 70)


def test_scores_quality_by_url_and_heuristics(given, run):
    scores = pd.read_parquet(run("score-quality", given / "labels"))
    assert set(zip(scores.host, scores.path)) == {
        ("site0.example", "/blog"),
        ("site1.example", "/blog"),
    }
    assert (
        scores.kept.sum()
        == pd.read_parquet(run("find-outliers")).kept.sum()
        == len(TEXTS)
    )


def test_counts_writes_and_packs_tokens_without_overwriting_output(spark, run):
    tokenizer = tokenizer_path(queries.COUNTING_TOKENIZER)
    n_tokens = pd.read_parquet(run("count-tokens", tokenizer)).n_tokens.sum() + len(
        TEXTS
    )
    assert (
        TokenFiles.open(spark, str(run("write-tokens", tokenizer, 1))).n_tokens
        == n_tokens
    )
    lengths = pd.read_parquet(run("pack", "--capacity", 512, tokenizer, 1)).n_tokens
    assert (lengths.sum(), lengths.max()) == (n_tokens, 512)
    with pytest.raises(AnalysisException, match="already exists"):
        run("count-tokens", tokenizer)
