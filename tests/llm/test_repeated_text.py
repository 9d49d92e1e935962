"""Repeated passages and line chunks against direct searches of small corpora."""

from __future__ import annotations

import random

from cardwatch.llm.line_chunks import line_pairs, remove_spans, repeated_chunks
from cardwatch.llm.repeated_passages import repeated_passages


def prose(rng: random.Random, words: int) -> str:
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


def sentences(rng: random.Random, n: int) -> str:
    return " ".join(prose(rng, 9).capitalize() + "." for _ in range(n))


def test_shared_passage_is_found_in_place(spark):
    rng = random.Random(1)
    passage = sentences(rng, 6)
    texts = {}
    for i in range(12):
        before, after = prose(rng, 30), prose(rng, 40)
        texts[i] = f"{before} {passage} {after}" if i % 3 == 2 else f"{before}. Yes.\n{after}"
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, words string")
    rows = repeated_passages(docs).collect()
    assert {r.id for r in rows} == {5, 8, 11}
    for r in rows:
        assert texts[r.id][r.start : r.finish] == passage
        assert (r.words, r.first_id) == (54, 2)


def test_odd_documents_have_defined_passages(spark):
    rng = random.Random(2)
    line, other = prose(rng, 30), prose(rng, 30)
    rows = [(1, f"{line}\n{line}"), (2, None), (3, ""), (None, line), (4, line.replace(" ", "  ")), (4, line.replace(" ", "  ")), (5, other), (6, "\n \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.id, r.start, r.first_id) for r in repeated_passages(docs).collect())
    assert found == [(1, len(line) + 1, 1), (4, 0, 1)]
    assert repeated_passages(docs.limit(0)).collect() == []


def test_short_passages_and_lines_are_found(spark):
    rng = random.Random(5)
    passage, notice = prose(rng, 11).capitalize() + ".", "All rights reserved."
    texts = [
        f"{prose(rng, 20)}. {passage} {prose(rng, 9).capitalize()}\n{notice}\n{prose(rng, 12)}. Yes.",
        f"{prose(rng, 15)}. {passage} {prose(rng, 9).capitalize()}",
        f"{prose(rng, 14)}\n{notice}\n{prose(rng, 12)}. Yes.",
        "Short note. Two sentences.",
        "Short note. Two sentences.",
        "Two sentences. Short note.",
        f"{prose(rng, 14)}. {notice} {prose(rng, 9).capitalize()}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.id, texts[r.id][r.start : r.finish], r.words, r.first_id) for r in repeated_passages(docs).collect()}
    assert found == {(1, passage, 11, 0), (2, notice, 3, 0), (4, texts[3], 4, 3)}


def test_line_pairs_cover_texts_and_survive_shifts():
    rng = random.Random(3)
    lines = [prose(rng, 5) for _ in range(400)]
    text = "\n".join(lines)
    spans = line_pairs(text)
    assert "".join(text[a:b] for a, b, _ in spans[::2]) == text and len(spans) == 399
    shifted = "\n".join(["new", *lines[3:200], "inserted", *lines[200:]])
    own = {pair for *_, pair in spans}
    assert sum(pair in own for *_, pair in line_pairs(shifted)) == 196 + 199
    assert line_pairs("") == line_pairs("\n \n") == []
    assert line_pairs("\na\n\nb\n") == [(0, 6, "a\n\nb")] and line_pairs("a\n") == [(0, 2, "a")]
    assert line_pairs("one line") == [(0, 8, "one line")]


def test_short_blocks_are_removed_whole(spark):
    rng = random.Random(6)
    rows, expected = [], {}
    for n in range(2, 11):
        for k in range(6):
            block = [prose(rng, 6) for _ in range(n)]
            for copy in range(2):
                before, after = ([prose(rng, 6) for _ in range(rng.randrange(1, 5))] for _ in range(2))
                rows.append((len(rows), "\n".join([*before, *block, *after])))
                expected[len(rows) - 1] = "\n".join([*before, *([] if copy else block), *after])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = remove_spans(docs, repeated_chunks(docs))
    assert {r.doc_id: r.text for r in cleaned.collect()} == expected


def test_repeated_blocks_are_removed_once(spark):
    rng = random.Random(4)
    block = "\n".join(prose(rng, 6) for _ in range(60))
    rows = [(i, f"own {i}\n{prose(rng, 4)}\n{block}\n{prose(rng, 5)}", i, "x") for i in range(5)]
    rows += [(7, block, 7, None), (8, None, 0, None), (9, "", 0, None), (None, block, 1, None), (10, "\n\n\n", 3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long, id string")
    spans = repeated_chunks(docs).cache()
    texts = {r[0]: r[1] for r in rows}
    expected = {(i, texts[i].index(block), texts[i].index(block) + len(block) + (i < 5), 60, 0) for i in (1, 2, 3, 4, 7)}
    assert {(r.id, r.start, r.finish, r.lines, r.first_id) for r in spans.collect()} == expected
    cleaned = remove_spans(docs, spans)
    assert cleaned.columns == docs.columns
    left = {(r.doc_id, r.spans): r.text for r in cleaned.collect()}
    assert len(left) == len(rows)
    for i, text, n, _ in rows:
        for a, b in [(a, b) for d, a, b, *_ in expected if d == i]:
            text = text[:a] + text[b:]
        assert left[i, n] == text
    assert repeated_chunks(docs.limit(0)).collect() == []


def test_rows_that_share_an_id_keep_their_own_text(spark):
    rng = random.Random(8)
    block = "\n".join(prose(rng, 6) for _ in range(5))
    others = [prose(rng, 90), "\n".join(prose(rng, 9) for _ in range(8))]
    rows = [(1, f"top\n{block}"), (2, f"head\n{block}"), (2, others[0]), (2, others[1]), (1, others[1][:40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = sorted(r.text for r in remove_spans(docs, repeated_chunks(docs)).collect())
    assert cleaned == sorted([f"top\n{block}", "head\n", *others, others[1][:40]])


def removed_lines(rows: list[tuple[int, str]]) -> dict[tuple[int, str], set[int]]:
    """The numbers of the lines that a direct search of all earlier texts would remove."""
    seen, removed = set(), {}
    # Texts that share an id are taken in the order of their digests, which the caller avoids.
    for doc, text in sorted(set(rows)):
        lines = text.split("\n")
        units = [(0, (lines[0],))] if len(lines) == 1 else [(i, (a, b)) for i, (a, b) in enumerate(zip(lines, lines[1:]))]
        removed[doc, text] = set()
        for i, unit in units:
            if unit in seen:
                removed[doc, text].update(range(i, i + len(unit)))
            seen.add(unit)
    return removed


def test_blocks_equal_a_direct_search_and_no_line_is_lost(spark):
    rng = random.Random(9)
    rows = [(i, "\n".join(rng.choice("abcdefghijkl") for _ in range(rng.randrange(1, 7)))) for i in range(150)]
    rows += [(200, "P\nQ"), (201, "P\nQ\nR"), (202, "x\nQ\nR\ny"), (203, "only line"), (204, "only line"), (204, "only line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = repeated_chunks(docs).cache()
    removed = removed_lines(rows)
    assert sum(r.lines for r in spans.collect()) == sum(map(len, removed.values()))
    left = {r.doc_id: r.text.split("\n") for r in remove_spans(docs, spans).collect()}
    for (doc, text), gone in removed.items():
        kept = [line for i, line in enumerate(text.split("\n")) if i not in gone]
        assert [line for line in left[doc] if line] == kept
    assert {line for lines in left.values() for line in lines if line} == {line for _, text in rows for line in text.split("\n")}
