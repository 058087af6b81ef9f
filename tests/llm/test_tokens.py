import os
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aneroid.llm import files, token_ledger, tokenizing
from aneroid.llm.perfect_hash import PerfectHash
from aneroid.llm.token_store import TokenStore, read_back_checksums, write_token_store
from aneroid.llm.tokenizing import DEFAULT_VOCABULARY, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, table
from tests.support import collect_rows, sorted_rows


def load_vocabulary_and_encoder(spark, name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    reference_tokenizer = Tokenizer.from_file(path)

    def encode(text):
        return reference_tokenizer.encode(text or "", add_special_tokens=False).ids

    return Vocabulary.load(spark, path), encode


@pytest.fixture(scope="module")
def word_bpe(spark):
    return load_vocabulary_and_encoder(spark, DEFAULT_VOCABULARY)


def test_plain_word_fast_path_matches_reference_tokenizer(word_bpe):
    vocabulary, encode = word_bpe
    templates = (
        "{}",
        "A{}.",
        "{}é,",
        "x{}.,",
        "É'S{}1",
        "J{}\u030c.",
        "<|ENDOFTEXT|>{}.",
    )
    texts = [
        template.format(chr(code)) for code in range(0x400) for template in templates
    ]
    encoded = vocabulary.encode(pa.array(texts))
    assert [encoded[row].tolist() for row in range(len(texts))] == list(
        map(encode, texts)
    )


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text(string.printable) | st.text("aΣ'sé́ \n\x0b\x1c .1")
    )
)
def test_per_word_encoding_matches_reference_tokenizer(word_bpe, texts):
    vocabulary, encode = word_bpe
    texts = texts + EDGE_CASE_TEXTS[:6]
    encoded = vocabulary.encode(pa.array(texts))
    assert [encoded[row].tolist() for row in range(len(texts))] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_do_not_depend_on_cache_state(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 10)
    vocabulary, encode = load_vocabulary_and_encoder(spark, name)
    for text in 2 * EDGE_CASE_TEXTS:
        assert vocabulary.encode(
            pa.array([text], pa.string())
        ).values.tolist() == encode(text)


@pytest.mark.parametrize("count", [0, 1, 64, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.column_stack([np.arange(count) // 2 - 5, np.arange(count) % 2])
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.bits) <= 4 * count + 256


def test_token_store_round_trips_edge_cases(spark, tmp_path, word_bpe):
    vocabulary, encode = word_bpe
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(generate_words(rng, length)) for length in (40_000, *range(60))],
    ]
    rows = [(7 * i - 20, 0, text) for i, text in enumerate(texts)]
    rows += [
        (2**62, 0, "twice"),
        (2**62, 1, "twice"),
        (None, 0, "no id"),
        (None, 1, "no id"),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, _, text in reversed(rows)])
    write_token_store(docs, str(tmp_path), vocabulary, end_id=1, bucket_keys=8)
    store = TokenStore(tmp_path)
    expected = []
    stream = []
    for doc_id, copy, text in rows:
        ids = [*encode(text), 1]
        assert store.get(doc_id, copy).tolist() == ids
        expected.append(
            (doc_id, len(stream), len(ids), zlib.crc32(np.array(ids, "<u4")), copy)
        )
        stream += ids
    assert Counter(collect_rows(read_back_checksums(store, docs))) == Counter(expected)
    raw = b"".join(
        (tmp_path / shard["file"]).read_bytes() for shard in store.manifest["shards"]
    )
    assert np.frombuffer(raw, "<u2").tolist() == stream
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1300))
    assert store.read(
        table(spark, "doc_id long, copy long", [(2, 0), (1, 1), (1, None)])
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), vocabulary, end_id=1)


def test_write_fails_fast_when_tasks_cannot_reach_store(spark, word_bpe):
    assert files.to_arrow_uri("s3a://bucket/tokens") == "s3://bucket/tokens"
    with pytest.raises(ValueError, match="cannot reach"):
        write_token_store(
            documents(spark, [(1, "a")]), "unknown://tokens", word_bpe[0], end_id=1
        )


def test_count_tokens_does_not_truncate_text(spark, word_bpe):
    vocabulary, encode = word_bpe
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(random.Random(7), 200_000))]
    counts = token_ledger.count_tokens(
        documents(spark, list(enumerate(texts))), vocabulary
    )
    expected = [
        (i, vocabulary.version, len(encode(text))) for i, text in enumerate(texts)
    ]
    assert token_ledger.count_tokens(documents(spark, []), vocabulary).isEmpty()
    assert sorted_rows(counts, "doc_id", "tokenizer", "n_tokens") == expected


@pytest.mark.parametrize("direction", [1, -1])
def test_ledger_commits_are_order_independent_and_idempotent(
    spark, tmp_path, direction
):
    def count_words(*rows):
        return token_ledger.count_words(documents(spark, list(rows)))

    unchanged = (1, "a b c", "en", "web")
    null_row = (None, None, None, None)
    deleted = (2, "a", "de", "web")
    before = (3, "a b", "en", "web")
    after = (3, "a b c d", "fr", "web")
    batches = [
        (
            "load",
            token_ledger.insert_deltas(
                count_words(unchanged, unchanged, null_row, deleted, before)
            ),
        ),
        ("takedown", token_ledger.delete_deltas(count_words(deleted))),
        (
            "recrawl",
            token_ledger.update_deltas(count_words(before), count_words(after)),
        ),
        ("nothing", token_ledger.insert_deltas(count_words())),
    ][::direction]
    assert token_ledger.TokenLedger(spark, tmp_path).totals().isEmpty()
    applied = [
        token_ledger.TokenLedger(spark, tmp_path).commit(*batch)
        for batch in 2 * batches
    ]
    assert applied == [True] * 4 + [False] * 4
    ledger = token_ledger.TokenLedger(spark, tmp_path)
    assert sorted_rows(ledger.totals().drop("tokenizer")) == [
        (None, None, 1, 0),
        ("web", "en", 2, 6),
        ("web", "fr", 1, 4),
    ]
    grand_total = ledger.rollups().filter("all_sources AND all_langs")
    assert collect_rows(grand_total, "n_docs", "n_tokens") == [(4, 10)]


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    ledger = token_ledger.TokenLedger(spark, tmp_path)
    deltas = token_ledger.insert_deltas(
        token_ledger.count_words(documents(spark, [(1, "a b")]))
    )
    with pytest.raises(Exception, match="lost"):
        ledger.commit(
            "load", deltas.withColumn("n_tokens", F.raise_error("lost").cast("long"))
        )
    assert ledger.commit("load", deltas)
    assert collect_rows(ledger.totals(), "n_tokens") == [(2,)]
