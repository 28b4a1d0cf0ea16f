import inspect
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from playtide.llm import queries
from playtide.session import stored
from tests.comparing import rows
from tests.llm.corpora import make_vocabulary, with_clashing_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_drops_expected_documents(spark, frame, tmp_path):
    # Two synthetic languages.
    rng = random.Random(14)
    vocabularies = {
        "aa": make_vocabulary(900, 1, "aeklmn"),
        "bb": make_vocabulary(900, 2, "ioprst"),
    }

    def make_line(lang: str = "aa", n_words: int = 30) -> str:
        return " ".join(rng.choices(vocabularies[lang], k=n_words))

    question, unique_line = make_line(), make_line()
    texts = {
        doc_id: (f"{make_line(lang)}\n{make_line(lang)}", lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 10)
    }
    texts |= {
        20: (make_line(n_words=20_000), None),
        None: (make_line(), "aa"),
        21: (f"{texts[0][0]}\n{unique_line}", "aa"),
    }
    expected_drops = {
        "language_id": {30: (None, "aa"), 31: ("", None), 32: ("12 34 !!", "bb")},
        "line_dedup": {33: texts[2], 34: (f"{texts[4][0]} extra", "aa")},
        "simhash_near_dedup": {35: (texts[6][0].replace("\n", " ").upper(), "aa")},
        "benchmark_decontamination": {
            36: (f"{make_line()} {question} {make_line()}", "aa")
        },
    }
    for cases in expected_drops.values():
        texts |= cases
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    input_rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, (text, lang) in texts.items()
    ]
    docs = input_df = with_clashing_columns(
        frame(DOCUMENTS_SCHEMA, [*input_rows, input_rows[8]])
    )

    remaining_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)))
        remaining_ids -= expected_drops[name].keys()
        assert (
            docs.dtypes == input_df.dtypes
            and {doc_id for (doc_id,) in rows(docs, "doc_id")} == remaining_ids
        ), name
    assert docs.count() == len(remaining_ids)
    assert rows(docs.filter("doc_id = 21"), "text", "n_chars", "row") == [
        (unique_line, len(unique_line), "own row")
    ]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {
        doc_id for (doc_id,) in rows(packed.filter("batch_id IS NOT NULL"), "doc_id")
    } == remaining_ids


def test_empty_tables_give_empty_results(spark, data_root, tmp_path):
    for table in ("documents", "pages", "embeddings", "benchmark"):
        name = f"{table}.parquet"
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / name).empty_table(), tmp_path / name
        )
    public_functions = [
        query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_")
    ]
    jobs = [
        corpus_pipeline.run,
        *(query for query in public_functions if query.__module__ == queries.__name__),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: rows(job(spark, str(tmp_path))), jobs))
            == [[]] * 11
        )
