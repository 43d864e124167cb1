from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from random import Random

from cartrank.llm.repeated_spans import remove_repeated_spans
from tests.llm.builders import (
    documents,
    ascii_lower,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)


def reference_span_dedup(texts, span_words):
    seen = set()
    for text in texts:
        words = list(re.finditer(r"(\S+)\s*", text, re.ASCII))
        sentence_ends = [
            i
            for i, word in enumerate(words, 1)
            if re.search(r"\n|[.!?][\"')]?\s*$", word[0])
        ]
        sentences = pairwise(sorted({0, *sentence_ends, len(words)}))
        bounds = sorted(
            {
                0,
                *(
                    end
                    for start, stop in sentences
                    for end in range(stop, start, -span_words)
                ),
            }
        )
        spans = {
            (pos, min((end for end in bounds if end >= pos + span_words), default=-1))
            for pos in bounds
        }
        spans |= {
            (
                max(
                    (start for start in bounds if start <= pos - span_words), default=-1
                ),
                pos,
            )
            for pos in bounds
        }
        spans |= {
            (pos, pos + 2 * span_words + 1)
            for pos in range(len(words) - 2 * span_words)
        }
        removed_indices = set()
        for start, stop in sorted(span for span in spans if -1 not in span):
            phrase = ascii_lower(" ".join(word[1] for word in words[start:stop]))
            removed_indices.update(range(start, stop) if phrase in seen else ())
            seen.add(phrase)
        leading_whitespace = text[: words[0].start()] if words else text
        yield leading_whitespace + "".join(
            word[0] for i, word in enumerate(words) if i not in removed_indices
        )


def reference_passage_dedup(texts, passage_words=51):
    seen = set()
    for text in texts:
        words, removed_indices = text.split(), set()
        for start in range(len(words) - passage_words + 1):
            passage = tuple(words[start : start + passage_words])
            removed_indices.update(
                range(start, start + passage_words) if passage in seen else ()
            )
            seen.add(passage)
        yield "".join(
            word
            for i, word in enumerate(re.findall(r"\S+\s*", text))
            if i not in removed_indices
        )


def test_span_removal_matches_brute_force(spark, uncoalesced):
    rng = Random(8)
    sentences = [
        generate_text(rng, rng.randint(1, 9), "cc")
        + rng.choice([".", "!", '?"', "\n", ","])
        for _ in range(40)
    ]
    sentences += [sentence.title() for sentence in sentences[:5]]
    texts = [
        separator.join(["", *rng.choices(sentences, k=rng.randint(0, 14))])
        for separator in [" ", "  ", "\t"] * 100
    ]
    result = (
        remove_repeated_spans(documents(spark, enumerate(texts)), span_words=7)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == list(reference_span_dedup(texts, 7))
    for row, text in zip(result, texts):
        offsets = [0, *(offset for span in row.removed for offset in span), None]
        assert (
            b"".join(
                text.encode()[start:stop]
                for start, stop in zip(offsets[::2], offsets[1::2])
            )
            == row.text.encode()
        )
        assert row.removed_bytes == len(text.encode()) - len(row.text.encode())


def test_removes_embedded_duplicate_passage_and_keeps_short_boilerplate(spark):
    rng = Random(9)
    passage = generate_text(rng, 51) + "."
    footer = "\nAll rights reserved. Contact us. Home."
    texts_with_passage = [
        f"{generate_text(rng, 13)} {passage} {generate_text(rng, 30)}.{footer}"
        for _ in range(200)
    ]
    unique_texts = [f"{generate_text(rng, 60)}.{footer}" for _ in range(50)] + [
        generate_text(rng, 50_000)
    ]
    result = (
        remove_repeated_spans(
            documents(spark, enumerate(texts_with_passage + unique_texts))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in [result[0], *result[200:]]] == [
        texts_with_passage[0],
        *unique_texts,
    ]
    assert [row.text for row in result[:200]] == list(
        reference_passage_dedup(texts_with_passage)
    )
    assert all(
        row.removed_bytes > len(passage) and row.text.endswith(footer)
        for row in result[1:200]
    )


def test_fully_removes_passage_not_aligned_to_sentence_boundaries(spark, uncoalesced):
    rng = Random(10)
    passages = [generate_text(rng, length) for length in (51, 60, 200, 1000)]
    passages.append(
        f"{generate_text(rng, 20)}. {generate_text(rng, 11)}. {generate_text(rng, 20)}"
    )
    texts = [generate_text(rng, length) for length in (0, 1, 50, 51, 52, 500)]
    expected = list(texts)
    for passage in passages:
        for suffix_words in range(27):
            prefix = f"{generate_text(rng, 1 + suffix_words % 7)} in{len(texts)} "
            suffix = f"out{len(texts)} {generate_text(rng, suffix_words)}."
            texts.append(f"{prefix}{passage} {suffix}")
            expected.append(prefix + suffix if suffix_words else texts[-1])
    result = (
        remove_repeated_spans(documents(spark, enumerate(texts)).repartition(16))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        [row.text for row in result] == expected == list(reference_passage_dedup(texts))
    )


def test_self_overlapping_passages_and_duplicate_documents_match_brute_force(spark):
    rng = Random(11)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(150)]
    texts += ["x " * 16, "y z " * 9, "u v w " * 40, *rng.sample(texts, 40)]
    rng.shuffle(texts)
    docs_df = documents(spark, enumerate(texts))
    for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(16)):
        result = (
            remove_repeated_spans(partitioned_df, span_words=7)
            .orderBy("doc_id")
            .collect()
        )
        assert [row.text for row in result] == list(reference_span_dedup(texts, 7))


def test_texts_are_shuffled_once(spark):
    passage = generate_text(Random(12), 60)
    result_df = remove_repeated_spans(
        documents(spark, [(1, f"one {passage} two"), (2, f"three {passage} four")])
    )
    assert sorted(row.text for row in result_df.collect()) == [
        f"one {passage} two",
        "three four",
    ]
    assert re.search(r"ReusedExchange \[row#", get_executed_plan(result_df))


def test_handles_edge_case_rows(spark):
    text = "one two three. four five six."
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text.upper()),
        (4, "same id, other text"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = remove_repeated_spans(docs_df, span_words=4)
    assert result_df.columns == [*docs_df.columns, "removed", "removed_bytes"]
    for deduped_df in (
        result_df,
        remove_repeated_spans(docs_df.coalesce(1), span_words=4),
    ):
        assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
            [(None, ""), *rows[1:5], (4, ""), rows[6]]
        )
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
