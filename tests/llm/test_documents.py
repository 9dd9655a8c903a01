"""Operators on documents against brute-force versions."""

from __future__ import annotations

import random
import re

from ridelake.llm.components import connected_components
from ridelake.llm.lines import remove_repeated_runs
from ridelake.llm.minhash import Similarity, near_duplicates
from ridelake.llm.quality import keep_good_documents, measure_quality
from ridelake.llm.scratch import Scratch
from ridelake.llm.substrings import remove_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(words: list[str]) -> int:
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_quality_measures(spark, docs, texts):
    trusted = spark.createDataFrame([(i,) for i in range(0, 200, 3)], "doc_id long")
    found = {r.doc_id: r for r in measure_quality(docs, trusted).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>")), len(lines) - len(set(lines)), repeated_words(words))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, i
        assert row.base_failed == (len(words) < 10 or 100 * want[4] > 20 * len(words))
        assert row.kept == (not row.base_failed and row.score >= -0.5)


def test_quality_rejects_text_unlike_the_trusted(spark):
    good = ["the quiet river runs past the old stone mill and the lamp in window %d" % i for i in range(60)]
    bad = ["§§>> %d <<##|| }}{{ %%%% ^^^^ ~~~~ @@@@ ££££ ¥¥¥¥ ±±±± ¿¿¿¿ ¡¡¡¡ ©©©©" % i for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    trusted = docs.where("doc_id < 30").select("doc_id")
    kept = keep_good_documents(docs, trusted)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
    without_labels = keep_good_documents(docs, trusted.limit(0))
    assert without_labels.count() == 80


def test_repeated_strings(docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert found == want
    assert sum(w[1] for w in want.values()) > 1000


def test_rows_that_share_an_id_keep_their_text(docs, texts):
    twice = docs.where("doc_id = 0").unionByName(docs.where("doc_id = 0"))
    assert {bytes(r.kept).decode() for r in remove_repeated_strings(twice).collect()} == {texts[0]}


def groups(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates(docs, texts):
    for size in (2, 5):
        found = near_duplicates(docs, Similarity(words=size)).collect()
        want = groups(texts, size)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
        assert len({g for _, g in want.values()}) < len(want) - 5


def test_connected_components(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    lowest = {i: i for link in links for i in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    rows = spark.createDataFrame([*links, *links[:5], (5, None)], "a long, b long")
    found = connected_components(rows, "a", "b", Scratch(spark, "test")).collect()
    assert sorted(map(tuple, found)) == sorted((i, c) for i, c in lowest.items() if i != c)


def test_groups_larger_than_a_block(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base[:i], f"own{i}", *base[i + 1 :]])) for i in range(60)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(block=8)).collect()
    assert {r.component_id for r in found} == {0}


def test_repeated_lines(docs, texts):
    seen, gone = set(), {i: set() for i in texts}
    for i, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        for k in range(len(lines)):
            for n in (1, 3):
                run = tuple(lines[k : k + n])
                if len(run) == n and (len(run[0]) >= 50 if n == 1 else any(run)):
                    gone[i] |= set(range(k, k + n)) if (n, run) in seen else set()
                    seen.add((n, run))
    found = remove_repeated_runs(docs).collect()
    for row in found:
        text = texts[row.document.doc_id]
        want = text if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[row.document.doc_id])
        assert row.document.text == want
        assert row.n_removed == len(gone[row.document.doc_id])
        assert (row.document.id, row.document.kept, row.document.bucket) == ("x", None, 7)
    assert len(found) == len(texts)


def test_time_of_repeated_lines_follows_the_length(spark):
    """A text of very many lines that another one repeats, but for its last line."""
    passage = "\n".join(f"line {i}" for i in range(60_000))
    docs = spark.createDataFrame([(0, passage), (1, passage + "\nend")], "doc_id long, text string")
    found = {r.document.doc_id: (len(r.document.text), r.n_removed) for r in remove_repeated_runs(docs).collect()}
    assert found == {0: (len(passage), 0), 1: (3, 60_000)}


def test_short_lines_between_blank_ones_stay(spark):
    """Headings and closing braces recur in many documents; a longer passage of
    short lines goes, whatever its length."""
    poem = "\n".join(f"verse {i}" for i in range(9))
    parts = ["\n\nReferences\n\n", "\n        }\n    }\n}\n\n", f"\n{poem}\n", "\nThe first half of it,\n\nand then the other half of it.\n"]
    texts = [f"start {i}{part}end {i}" for i, part in enumerate(p for p in parts for _ in range(2))]
    found = {r.document.doc_id: (r.document.text, r.n_removed) for r in remove_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    want = {i: (text, 0) for i, text in enumerate(texts)}
    assert found == want | {5: ("start 5\nend 5", 9), 7: ("start 7\nend 7", 3)}


def test_empty_tables(no_docs):
    trusted = no_docs.select("doc_id")
    for found in (measure_quality(no_docs, trusted), keep_good_documents(no_docs, trusted), remove_repeated_strings(no_docs), near_duplicates(no_docs), remove_repeated_runs(no_docs)):
        assert found.count() == 0
