"""Test the pipeline end to end on a small corpus with edge cases and on an empty corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from carryrisk.sources.outputs import Outputs
from tests.llm.support import random_text, with_conflicting_columns, words
from tests.support import make_df, to_dicts

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = (
    "score",
    "rejected",
    "kept",
    "secrets",
    "size",
    "copies",
    "quota",
    "bin_id",
)


def run_and_collect_stages(spark, rows, data_dir):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), *CONFLICTING_COLUMNS
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    outputs = Outputs(spark, f"{data_dir}/out")
    corpus_pipeline.run(spark, str(data_dir), outputs.folder)
    stages = {name: outputs.read(name) for name, _ in corpus_pipeline.STAGES}
    assert all(stage.dtypes == docs.dtypes for stage in list(stages.values())[:-1])
    return {name: to_dicts(stage) for name, stage in stages.items()}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    def make_text(length, seed):
        return random_text(length, seed, "aeiklmnp")

    clean_rows = [(n, make_text(100, n), "xx", "abc"[n % 3], None) for n in range(60)]
    # The password is a fake test value.
    edge_case_rows = [
        (60, None, "xx", "a", None),
        (61, "", None, None, 0),
        (62, random_text(50, 1, "αβγδεζηθ"), None, "a", None),
        (63, make_text(100, 0) + " nam", "xx", "b", None),
        (64, make_text(50, 64) + " password=hunter22", None, None, None),
        (65, make_text(5_000, 65), "xx", "a", None),
        (None, make_text(50, 66), "xx", "a", None),
        clean_rows[1],
    ]
    stages = run_and_collect_stages(spark, [*clean_rows, *edge_case_rows], tmp_path)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in stages.items()
    }
    assert id_counts["language_id"] == Counter([*range(60), 1, 63, 64, 65, None])
    assert (
        id_counts["near_dedup"]
        == id_counts["secret_scan"]
        == Counter([*range(60), 64, 65, None])
    )
    redacted = {row["doc_id"]: row for row in stages["secret_scan"]}
    assert redacted[64]["text"] == make_text(50, 64) + " password=[REDACTED]"
    assert redacted[64]["n_chars"] == len(redacted[64]["text"])
    assert all(tuple(redacted[row[0]].values())[:5] == row for row in clean_rows)

    words_before_mix = sum(len(words(row["text"])) for row in stages["secret_scan"])
    words_after_mix = sum(len(words(row["text"])) for row in stages["source_mix"])
    assert max(id_counts["source_mix"].values()) == 2
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=2_700)
    assert sum(piece["length"] for piece in stages["packing"]) == words_after_mix
    assert (
        max(
            Counter(
                (row["bin_id"], row["doc_id"]) for row in stages["packing"]
            ).values()
        )
        == 1
    )


def test_empty_corpus(spark, tmp_path):
    assert not any(run_and_collect_stages(spark, [], tmp_path).values())
