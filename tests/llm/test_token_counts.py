import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models

from playtide.llm.queries import document_token_counts
from playtide.llm.token_counts import CompiledTokenizer, count_tokens, read_tokenizer
from playtide.llm.transducers import TokenCounter
from playtide.llm.vocabularies import resolve_vocabulary_path
from tests.comparing import rows
from tests.llm.corpora import DOCS_SCHEMA, make_vocabulary, with_clashing_columns

WORD_ENDS = "word_bpe_49k.json"
PLAIN = "byte_bpe_50k.json"


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def length(text: str | None, name: str = WORD_ENDS) -> int:
    return len(tokenizer(name).encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [WORD_ENDS, PLAIN])
def test_counts_match_reference_tokenizer_on_edge_case_text(name):
    # Synthetic fragments: clitics, unusual whitespace and casing, combining marks, non-Latin scripts, special tokens.
    fragments = [
        *"'''strevmld  \t\n.!-_19aA",
        "'ll",
        "'RE",
        "'ve",
        "the",
        "ing",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments += [
        *"\x00\x1c\x85\xa0\u200b\u2028\u3000İẞΣςǅé\u0301\u0338½²٣漢한\u1100\u1161😀’ªµ"
    ]
    fragments += ["<|startoftext|>", "</w>"]
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(fragments[: rng.choice([16, 28, 99])], k=n % 25))
        for n in range(6000)
    ]
    texts += [
        f"a{chr(codepoint)}{chr(codepoint)}b"
        for codepoint in [*range(0x500), *range(0xE000, 0x110000, 997)]
    ]
    counts = CompiledTokenizer(read_tokenizer(name)).count(pa.array(texts)).to_pylist()
    assert [
        text
        for text, count in zip(texts, counts, strict=True)
        if count != length(text, name)
    ] == []


def test_counts_are_correct_across_transition_cache_resets():
    counter = TokenCounter(
        read_tokenizer(WORD_ENDS).merges, word_ends=True, max_transitions=100
    )
    words = make_vocabulary(400)
    for batch in (words[:200], words[200:], words[:3]):
        assert counter.count(pa.array(batch).cast(pa.binary())).tolist() == list(
            map(length, batch)
        )


def test_handles_null_empty_duplicate_and_long_documents(frame):
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "it's"),
        (4, "two words"),
        (4, "two words"),
    ]
    docs += [(5, "a" * 50_000), (6, "".join(make_vocabulary(3000))), (7, "-" * 3001)]
    counts_df = count_tokens(
        with_clashing_columns(frame(DOCS_SCHEMA, docs)).withColumnRenamed(
            "count", "n_tokens"
        )
    )
    expected_df = frame(
        "doc_id bigint, n bigint", [(doc_id, length(text)) for doc_id, text in docs]
    )
    assert rows(counts_df, "doc_id", "n_tokens") == rows(expected_df)


def test_rejects_unsupported_tokenizer(frame, tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(path := f"{tmp_path}/words.json")
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(frame(DOCS_SCHEMA, []), path)


def test_query_counts_tokens_for_every_document(spark, data_root):
    docs = rows(
        pq.read_table(
            data_root / "sf0.001/documents.parquet", columns=["doc_id", "text"]
        )
    )
    expected = [
        (doc_id, len(text.encode()), length(text), length(text) > 2048)
        for doc_id, text in docs
    ]
    assert rows(document_token_counts(spark, str(data_root / "sf0.001"))) == expected
