"""Tests for benchmark leak detection: recall, false positives and parity with reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast, SparkContext
from pyspark.sql.functions import array_contains, col, lit

from marketvane.llm import decontamination, jobs
from marketvane.llm.decontamination import (
    LeakDetectionConfig,
    common_subsequence_lengths,
    drop_leaks,
    find_leaks,
)
from marketvane.llm.latent_space import (
    NUM_HASH_BUCKETS,
    Passages,
    fit_latent_space,
    compute_passage_idf,
)
from tests.llm.support import (
    create_documents_df,
    replace_words,
    to_multiset,
    generate_text,
    read_sample_rows,
)
from tests.support import get_sample_dir

ITEM_SCHEMA = "item_id long, text string, answer string"


def embed_passage(seed, passage):
    return f"{generate_text(seed, seed % 50)} {passage} {generate_text(seed + 1, 60)}"


def test_job_finds_benchmark_items_quoted_in_sample(spark):
    sample_dir = get_sample_dir("sf0.1")

    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        (n, normalize(text))
        for n, text in read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    ]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = {
        (doc_id, n) for doc_id, text in docs for n, item in items if item in text
    }
    rows = jobs.benchmark_leaks(spark, sample_dir).collect()
    actual = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert len(rows) == len(docs) and expected and expected <= actual
    # Any additional match must be an edited quote of the item.
    for doc_id, item_id in actual - expected:
        words = dict(items)[item_id].split()
        assert sum(f" {word} " in dict(docs)[doc_id] for word in words) > 0.7 * len(
            words
        )


def test_paraphrase_recall_when_items_outnumber_dimensions(spark):
    items = [(n, generate_text(10_000 + n, 15 + n % 45), None) for n in range(400)]
    rows = [
        (n, embed_passage(2 * n, replace_words(text, 4, first=n % 4)))
        for n, text, _ in items
    ]
    rows += [(1000 + n, generate_text(20_000 + n, 300)) for n in range(1000)]
    result_rows = find_leaks(
        create_documents_df(spark, rows), create_documents_df(spark, items, ITEM_SCHEMA)
    ).collect()
    pairs = {(row.doc_id, leak.item_id) for row in result_rows for leak in row.leaks}
    assert all(doc_id == item_id for doc_id, item_id in pairs)
    assert len(pairs) >= 0.95 * len(items)


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 1500])
def test_handles_edge_case_rows_answers_and_long_items(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    question = " ".join(f"q{n}" for n in range(27))
    short_text = generate_text(2, 12)
    long_text = generate_text(3, 200)
    items = [
        (1, question, "Forty-two"),
        *[(2, short_text, None)] * 2,
        (3, long_text, None),
    ]
    items += [
        (4, None, None),
        (5, "", "x"),
        (6, "w1 w2", None),
        (None, generate_text(4, 20), None),
    ]
    paraphrase = " ".join(
        word if n % 9 % 2 == 0 else "other" for n, word in enumerate(question.split())
    )
    cases = [
        (1, embed_passage(10, f"{paraphrase} forty two"), (1,)),
        (2, embed_passage(12, paraphrase), ()),
        (3, "“" + short_text.upper().replace(" ", ",\n") + "”", (2,)),
        *[(4, embed_passage(14, " ".join(long_text.split()[90:160])), (3,))] * 2,
        (
            None,
            f"{generate_text(16, 80_000)} {short_text} {generate_text(4, 20)}",
            (-1, 2),
        ),
        (5, None, ()),
        (6, "", ()),
        (7, "w1 w2", ()),
    ]
    docs_df = create_documents_df(spark, [c[:2] for c in cases])
    benchmark_df = create_documents_df(spark, items, ITEM_SCHEMA)
    result_rows = find_leaks(docs_df, benchmark_df).collect()
    actual = (
        (*row[:2], tuple(leak.item_id for leak in row.leaks)) for row in result_rows
    )
    assert to_multiset(actual) == to_multiset(cases)


def test_items_with_duplicate_ids_are_split_across_parts_and_reported_once(
    spark, monkeypatch
):
    part_sizes = []
    original_pieces_of = decontamination._Pieces.of

    def spy_pieces_of(items, min_words):
        part_sizes.append(len(items))
        return original_pieces_of(items, min_words)

    monkeypatch.setattr(decontamination._Pieces, "of", spy_pieces_of)
    monkeypatch.setattr(decontamination, "PART_BYTES", 4000)
    texts = [generate_text(n, 30) for n in range(30)]
    docs_df = create_documents_df(
        spark,
        [
            (1, " ".join([replace_words(texts[0], 9), *texts[1:]])),
            (2, generate_text(99, 80)),
        ],
    )
    benchmark_df = create_documents_df(
        spark, [(7, text, None) for text in texts], ITEM_SCHEMA
    )
    leaks_df = find_leaks(docs_df, benchmark_df).select(
        "doc_id", "leaks.item_id", "leaks.common_share"
    )
    assert sorted(map(tuple, leaks_df.collect())) == [(1, [7], [1.0]), (2, [], [])]
    assert sum(part_sizes) == len(texts) > max(part_sizes)


def test_empty_benchmark_keeps_all_rows(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, None)])
    assert to_multiset(
        drop_leaks(docs_df, create_documents_df(spark, [], ITEM_SCHEMA))
    ) == to_multiset(docs_df)


def test_latent_space_matches_exact_svd(spark):
    texts = [
        " ".join(f"t{n % 6}{word}" for word in generate_text(n % 12, 70).split())
        for n in range(60)
    ]
    docs_df = create_documents_df(spark, enumerate(texts)).select(
        "text", lit(1.0).alias("weight")
    )
    (num_passages, idf), slots = (
        compute_passage_idf(docs_df),
        Passages.of(pa.array(texts)).slots,
    )
    assert num_passages == len(slots)
    vocabulary = np.unique(slots[slots > 0])
    term_counts = (slots[:, :, None] == vocabulary).sum(axis=1)
    expected_idf = np.log((len(slots) + 2) / ((term_counts > 0).sum(axis=0) + 1))
    assert idf[vocabulary] == pytest.approx(expected_idf, rel=1e-5)
    tfidf = term_counts * expected_idf
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    basis = (
        fit_latent_space(docs_df, docs_df.limit(0), idf, vocabulary, 12).vectors[1:]
        / expected_idf[:, None]
    )
    projection_norms = np.linalg.norm(tfidf @ basis, axis=0)
    assert projection_norms == pytest.approx(
        np.linalg.svd(tfidf, compute_uv=False)[:12], rel=0.02
    )


def test_latent_space_includes_dominant_corpus_direction(spark):
    def create_weighted_df(texts):
        return create_documents_df(spark, enumerate(texts)).select(
            "text", lit(1.0).alias("weight")
        )

    targets = ["a b c d", "e f g h"]
    frequent_text = "a e"
    idf = (np.arange(NUM_HASH_BUCKETS) > 0).astype(np.float32)
    vocabulary = np.unique(Passages.of(pa.array(targets)).slots)[1:]
    space = fit_latent_space(
        create_weighted_df(targets),
        create_weighted_df([frequent_text] * 50),
        idf,
        vocabulary,
        1,
    )
    assert abs(space.embed(Passages.of(pa.array([frequent_text])))) == pytest.approx(
        1, abs=0.01
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(1, 4), min_size=1, max_size=size) for size in (90, 64)])
def test_bit_parallel_lcs_matches_dynamic_programming(text, item):
    dp_table = np.zeros((len(text) + 1, len(item) + 1), int)
    for i, j in np.ndindex(len(text), len(item)):
        diagonal = dp_table[i, j] + (text[i] == item[j])
        dp_table[i + 1, j + 1] = max(diagonal, dp_table[i, j + 1], dp_table[i + 1, j])
    match_masks = [
        sum(1 << position for position, b in enumerate(item) if a == b) for a in text
    ]
    assert common_subsequence_lengths(np.array([match_masks], np.uint64)) == [
        dp_table[-1, -1]
    ]


def test_finds_every_short_excerpt_of_sample_benchmark(spark):
    sample_dir = get_sample_dir("sf0.1")

    def tokenize(text):
        return re.findall(r"[^\W_]+", text)

    contexts = [
        tokenize(text)[:90]
        for (text,) in read_sample_rows(sample_dir, "documents", "text")
    ]
    rows = []
    for item_id, text in read_sample_rows(sample_dir, "benchmark", "item_id", "text"):
        words = tokenize(text)
        for length in range(13, 21):
            for start in range(len(words) - length + 1):
                context = contexts[len(rows) % len(contexts)]
                insert_at = len(rows) % 91
                doc_words = [
                    *context[:insert_at],
                    *words[start : start + length],
                    *context[insert_at:],
                ]
                rows.append((item_id, length, " ".join(doc_words)))
    docs_df = create_documents_df(spark, rows, "quoted long, length int, text string")
    leaks_df = find_leaks(docs_df, jobs.read(spark, sample_dir, "benchmark"))
    recalled_df = leaks_df.filter(array_contains("leaks.item_id", col("quoted")))
    assert dict(recalled_df.groupBy("length").count().collect()) == Counter(
        row[1] for row in rows
    )


@pytest.mark.parametrize("min_run", [13, 20])
def test_finds_quotes_across_item_chunk_boundaries(spark, min_run):
    items = {
        size: generate_text(size, size).split() for size in (64, 65, 100, 116, 117, 300)
    }
    rows = [
        (size, embed_passage(1000 + start, " ".join(words[start : start + min_run])))
        for size, words in items.items()
        for start in range(size - min_run + 1)
    ]
    benchmark_df = create_documents_df(
        spark, [(n, " ".join(words), None) for n, words in items.items()], ITEM_SCHEMA
    )
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        benchmark_df,
        LeakDetectionConfig(min_run=min_run),
    )
    assert leaks_df.filter("leaks.item_id = array(doc_id)").count() == len(rows)


def test_rejects_min_run_longer_than_item_chunk():
    with pytest.raises(ValueError, match="min_run"):
        LeakDetectionConfig(min_run=decontamination.ITEM_CHUNK_WORDS + 1)


def test_long_answer_is_matched_against_its_full_length(spark):
    question = [f"q{n}" for n in range(27)]
    answer = [f"a{n}" for n in range(200)]
    paraphrase = [
        word if n % 9 % 2 == 0 else "other" for n, word in enumerate(question)
    ]
    cases = [
        (paraphrase + answer, [True]),
        (paraphrase + answer[16:], [True]),
        (answer + paraphrase, [True]),
        (paraphrase + answer[:16], []),
        (question + answer[:16], [False]),
    ]
    rows = [
        (n, embed_passage(10 * n, " ".join(words)))
        for n, (words, _) in enumerate(cases)
    ]
    rows += [(100 + n, generate_text(100 + n, 200)) for n in range(50)]
    # Add documents so that the words the paraphrase omits are as frequent as those it keeps.
    omitted_text = " ".join(word for word in question if word not in paraphrase)
    rows += [(200 + n, embed_passage(200 + 10 * n, omitted_text)) for n in range(4)]
    benchmark_df = create_documents_df(
        spark, [(1, " ".join(question), " ".join(answer))], ITEM_SCHEMA
    )
    leaks_df = find_leaks(create_documents_df(spark, rows), benchmark_df).select(
        "doc_id", "leaks.has_answer"
    )
    has_answer_by_doc = dict(leaks_df.collect())
    assert [has_answer_by_doc[n] for n in range(len(cases))] == [
        expected for _, expected in cases
    ]


def test_short_question_is_matched_together_with_its_answer(spark):
    items = [
        (1, "q1 q2 q3", generate_text(1, 150)),
        (2, "q4 q5 q6 q7", "a1 a2 a3 a4"),
        (3, "q8 q9", "a5"),
    ]
    rows = [
        (n, embed_passage(10 * n, f"{question} {answer}"))
        for n, question, answer in items
    ]
    rows += [(4, embed_passage(40, "q1 q2 q3"))]
    leaks_df = find_leaks(
        create_documents_df(spark, rows), create_documents_df(spark, items, ITEM_SCHEMA)
    )
    assert dict(leaks_df.select("doc_id", "leaks.item_id").collect()) == {
        1: [1],
        2: [2],
        3: [],
        4: [],
    }


def test_broadcasts_one_benchmark_part_at_a_time(spark, monkeypatch):
    active_broadcasts, active_counts = set(), []
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy

    def spy_broadcast(sc, value):
        active_broadcasts.add(broadcast_var := original_broadcast(sc, value))
        active_counts.append(len(active_broadcasts))
        return broadcast_var

    def spy_destroy(broadcast_var):
        active_broadcasts.remove(broadcast_var)
        original_destroy(broadcast_var)

    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    monkeypatch.setattr(Broadcast, "destroy", spy_destroy)
    monkeypatch.setattr(decontamination, "PART_BYTES", 1000)
    texts = [generate_text(n, 30) for n in range(12)]
    cases = [
        (n, embed_passage(100 + 2 * n, text), (n,)) for n, text in enumerate(texts)
    ]
    cases += [
        *[(None, " ".join(texts), tuple(range(12)))] * 2,
        (20, None, ()),
        (0, "w1", ()),
    ]
    benchmark_df = create_documents_df(
        spark, [(n, text, None) for n, text in enumerate(texts)], ITEM_SCHEMA
    )
    result_rows = find_leaks(
        create_documents_df(spark, [c[:2] for c in cases]), benchmark_df
    ).collect()
    actual = (
        (*row[:2], tuple(leak.item_id for leak in row.leaks)) for row in result_rows
    )
    assert to_multiset(actual) == to_multiset(cases)
    assert max(active_counts) == 1
