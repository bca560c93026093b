import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from lakeproducts.llm.line_dedup import dedup_lines
from tests.llm.texts import apply_random_edit, random_text


def within_one_edit(first, second):
    prefix_len = len(os.path.commonprefix([first, second]))
    return any(
        first[prefix_len + a :] == second[prefix_len + b :]
        for a, b in [(1, 1), (0, 1), (1, 0)]
    )


def brute_force_line_dedup(texts, min_chars):
    seen_lines = []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            candidates = (
                other for other in seen_lines if min(len(line), len(other)) >= min_chars
            )
            if line not in seen_lines and not any(
                within_one_edit(line, other) for other in candidates
            ):
                retained_lines.append(line)
            if line.strip():
                seen_lines.append(line)
        yield "\n".join(retained_lines)


def collect_deduplicated_texts(docs, **options):
    return [
        row.text for row in dedup_lines(docs, **options).orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("min_chars", [2, 10])
def test_matches_brute_force_deduplication(documents, min_chars):
    rng = random.Random(min_chars)
    lines = [random_text(rng, rng.randint(1, 25)) for _ in range(150)]
    lines += ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(150)]
    for _ in range(500):
        lines.append(apply_random_edit(rng, rng.choice(lines), "abé"))
    lines += (
        [apply_random_edit(rng, apply_random_edit(rng, line)) for line in lines[:100]]
        + lines[:30]
        + [""] * 20
    )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    result = collect_deduplicated_texts(documents(texts), min_near_chars=min_chars)
    assert result == list(brute_force_line_dedup(texts, min_chars))


def test_detects_single_edit_at_every_position(documents):
    rng, pairs = random.Random(1), []
    for position in range(31):
        for inserted, n_deleted in ("!", 0), ("", 1), ("!", 1):
            line = "".join(rng.choices("abcdefghö", k=30))
            pairs.append(
                (line, line[:position] + inserted + line[position + n_deleted :])
            )
    assert collect_deduplicated_texts(
        documents(["\n".join(pair) for pair in pairs])
    ) == [line for line, _ in pairs]


def test_keeps_lines_two_edits_apart_despite_shared_deletion_variant(documents):
    texts = ["the quick brown fox", "the quikc brown fox"]
    assert collect_deduplicated_texts(documents(texts)) == texts


def test_deduplicates_very_long_lines(documents):
    line = random_text(random.Random(3), 40_000)
    texts = [line, line[:70_000] + line[70_001:], "=" * 50_000, "=" * 50_001]
    assert [len(text) for text in collect_deduplicated_texts(documents(texts))] == [
        len(line),
        0,
        50_000,
        0,
    ]


def test_handles_thousands_of_lines_with_common_prefix(documents):
    texts = [f"the same first half for all of them: {n:04} {n:04}" for n in range(3000)]
    assert collect_deduplicated_texts(documents([*texts, texts[7] + "."])) == [
        *texts,
        "",
    ]


def test_handles_edge_case_rows_and_extra_columns(documents):
    texts = [None, "", " \n\nfooter\n", "footer", "one\nfooter", "one\nfooter"]
    docs = documents(texts, [1, 2, 3, None, 4, 4])
    docs = docs.withColumns({name: lit("mine") for name in ("line", "doc", "n_lines")})
    deduplicated_df = dedup_lines(docs).select(
        "doc_id", "text", "n_lines", "n_lines_removed", "line"
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == {
        (1, None, 0, 0, "mine"): 1,
        (2, "", 0, 0, "mine"): 1,
        (3, " \n\n", 1, 1, "mine"): 1,
        (None, "footer", 1, 0, "mine"): 1,
        (4, "one", 2, 1, "mine"): 2,
    }


def test_empty_input_returns_no_documents(documents):
    assert collect_deduplicated_texts(documents([])) == []
