import random

import pyarrow.parquet as pq
import pytest

from playtide.llm import licenses
from playtide.llm.licenses import choose_lsh_params, scan_licenses
from playtide.llm.queries import document_licenses
from tests.comparing import rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    make_vocabulary,
    with_clashing_columns,
)

TEMPLATES_SCHEMA = "license string, text string"


def shingles(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:], strict=False))


@pytest.mark.parametrize("similarity", [0.02, 0.15, 0.4, 0.8, 1.0])
def test_lsh_params_meet_target_recall(similarity):
    bands, rows_per_band = choose_lsh_params(similarity, 0.999)
    assert 1 - (1 - similarity**rows_per_band) ** bands >= 0.999


def test_scan_matches_brute_force_for_edited_notices_at_any_offset(frame, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(11)
    vocabulary = make_vocabulary(2000)
    templates = {
        f"L{size}": rng.sample(vocabulary, size) for size in (3, 7, 14, 27, 53, 160)
    }
    docs, expected = [], []
    for doc_id in range(300):
        name, template = rng.choice(list(templates.items()))
        notice = apply_random_edits(
            template, rng.randint(0, 1 + len(template) // 10), rng, vocabulary
        )
        text = (
            rng.choices(vocabulary, k=doc_id)
            + notice
            + rng.choices(vocabulary, k=doc_id % 3)
        )
        docs.append((doc_id, " ".join(text)))
        containment = len(shingles(text) & shingles(template)) / len(shingles(template))
        expected.append(
            (
                doc_id,
                [name] * (containment >= 0.8),
                [containment] * (containment >= 0.8),
            )
        )
    templates_df = frame(
        TEMPLATES_SCHEMA,
        [(name, " ".join(text)) for name, text in templates.items()]
        + [("X", None), ("Y", "a")],
    )
    assert (
        rows(
            scan_licenses(frame(DOCS_SCHEMA, docs), templates_df),
            "doc_id",
            "licenses",
            "matches.containment",
        )
        == expected
    )
    assert 50 < sum(not matches for _, matches, _ in expected) < 250


def test_handles_edge_cases(frame):
    filler = "word " * 60_000
    fragmented_notice = (
        "GNU General Public License" + " word" * 40 + " Public License, version 3"
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "All rights"),
        (4, f"{filler}ALL\nRIGHTS  reserved"),
        (5, fragmented_notice),
    ]
    docs += [(6, "CC BY 4.0 or CC BY 3.0")] * 2 + [
        (None, "All rights reserved. Apache License, Version 2.0")
    ]
    result = scan_licenses(with_clashing_columns(frame(DOCS_SCHEMA, docs)))
    assert rows(result, "doc_id", "license", "licenses", "matches.first_word") == [
        (1, None, [], []),
        (2, None, [], []),
        (3, None, [], []),
        (4, "All-Rights-Reserved", ["All-Rights-Reserved"], [60_000]),
        (5, None, [], []),
        (6, "CC-BY-3.0", ["CC-BY-3.0", "CC-BY-4.0"], [5, 0]),
        (None, "Apache-2.0", ["All-Rights-Reserved", "Apache-2.0"], [3, 0]),
    ]


def test_query_detects_sample_licenses_without_python_udfs(
    spark, data_root, monkeypatch
):
    captured_dfs = []
    original_stored = licenses.stored
    monkeypatch.setattr(
        licenses, "stored", lambda df: captured_dfs.append(df) or original_stored(df)
    )
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "MIT": "under the mit license",
    }
    docs = rows(
        pq.read_table(
            data_root / "sf0.01/documents.parquet", columns=["doc_id", "text"]
        )
    )
    captured_dfs.append(result := document_licenses(spark, str(data_root / "sf0.01")))
    assert rows(result, "doc_id", "licenses") == [
        (
            doc_id,
            [
                name
                for name, phrase in phrases.items()
                if phrase in " ".join(text.lower().split())
            ],
        )
        for doc_id, text in docs
    ]
    for df in captured_dfs:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not any(
            keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Cross")
        )
