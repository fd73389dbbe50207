import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from gridlens.llm import exact_dedup, line_dedup, near_dedup, repeated_strings
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.mark.parametrize("counters", [2, 1000])  # with two counters only the large group is frequent
def test_exact_copies_by_brute_force(spark, counters):
    texts = ["hot"] * 40 + ODD_TEXTS + [prose(i % 9) for i in range(30)]
    docs = documents(spark, texts).repartition(5)
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    got = {r.doc_id: r for r in exact_dedup.copy_groups(docs, counters=counters).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert bytes(r.digest) == hashlib.sha256(text.encode()).digest()
    kept = exact_dedup.drop_copies(docs, counters=counters)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_exact_copies_with_null_and_repeated_ids(spark):
    docs = documents(spark, ["a", "a", "a", "b", "c", "c"], [None, 5, 5, None, None, None])
    got = exact_dedup.copy_groups(docs)
    assert sorted((r.keep_id or -1, r.group_size) for r in got.filter("kept").collect()) == [(-1, 1), (-1, 2), (5, 3)]
    assert sorted(r.text for r in exact_dedup.drop_copies(docs).collect()) == ["a", "b", "c"]
    assert exact_dedup.copy_groups(docs.limit(0)).count() == exact_dedup.drop_copies(docs.limit(0)).count() == 0


def _brute_links(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    links, root = [0] * len(texts), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i], links[j] = links[i] + 1, links[j] + 1
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    return links, root


def test_near_duplicates_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)  # the large group takes many blocks
    random.seed(2)
    texts = list(ODD_TEXTS)
    for i in range(60):  # one large group of near copies, some of them alike and some not
        words = prose(3, 150).split()
        for _ in range(i % 6):
            words[random.randrange(150)] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [prose(i, 80) for i in range(20, 40)] + [prose(20, 80).upper() + "!", prose(21, 80) + " end"]
    links, root = _brute_links(texts)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(documents(spark, texts).repartition(3)).collect()}
    assert [got[i].n_links for i in range(len(texts))] == links and max(links) > 10
    assert [got[i].class_id for i in range(len(texts))] == root
    kept = near_dedup.keep_one_of_each(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and "digest" in kept.columns


def test_near_duplicates_with_null_and_repeated_ids(spark):
    docs = documents(spark, [prose(1), prose(1), prose(1), prose(2), prose(3), None], [4, 4, None, None, 4, None])
    got = sorted((r.class_id or -1, r.n_links) for r in near_dedup.near_duplicates(docs).collect())
    assert got == [(-1, 0), (-1, 0), (4, 0), (4, 2), (4, 2), (4, 2)]  # equal texts share a class, with or without an id
    assert near_dedup.near_duplicates(docs.limit(0)).count() == near_dedup.keep_one_of_each(docs.limit(0)).count() == 0


def test_one_near_copy_stays_where_ids_are_null_or_shared(spark):
    a, b = prose(31, 80), prose(32, 80)
    docs = documents(spark, [a, a + " end", prose(33), b, b + " end", b + " close"], [1, 7, 7, None, None, None])
    kept = [r.text for r in near_dedup.keep_one_of_each(docs).collect()]
    assert len(kept) == 3 and {a, prose(33)} < set(kept)


def test_posterior_rule_rarely_drops_a_similar_pair():
    needed, random_ = near_dedup.least_matches(0.8, 1e-4), np.random.default_rng(1)
    matches = random_.random((20_000, near_dedup.HASHES)) < 0.8
    assert all((matches[:, :n].sum(axis=1) >= m).mean() > 0.998 for n, m in needed)
    assert needed[0][1] > 4 and needed[-1][1] > 80  # and dissimilar pairs go early


def test_repeated_lines_keep_the_first_block(spark):
    shared = "\n".join(prose(50 + i, 12) for i in range(12))
    texts = [prose(1) + "\n" + shared, shared, "own line\n" + shared + "\n" + prose(2), "one line", None, "a\nb"]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[3].text == "one line" and got[4].text is None and got[5].text == "a\nb"
    assert (got[0].n_lines, got[4].n_lines, got[0].n_removed) == (13, 0, 0)
    for i in (1, 2):  # all but the lines around the edges of the shared passage
        left = got[i].text.split("\n") if got[i].text else []
        assert len(texts[i].split("\n")) - len(left) == got[i].n_removed >= 4
        assert [line for line in texts[i].split("\n") if line in left] == [line for line in left if line]


def test_repeated_lines_are_removed_whole(spark):
    shared = {n: [prose(100 * n + i, 8) for i in range(n)] for n in (2, 3, 4, 12)}
    texts = []
    for i in range(40):  # each passage in the middle of ten different documents
        texts.append("\n".join([prose(3000 + i), *shared[(2, 3, 4, 12)[i % 4]], prose(4000 + i)]))
    a, b, c = (prose(8000 + i, 8) for i in range(3))
    texts += ["\n".join([a, b] * 3 + [c] * 4), "\n".join(prose(9000 + i % 4999, 2) for i in range(30_000))]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    for i in range(40):
        assert got[i].text == (texts[i] if i < 4 else f"{prose(3000 + i)}\n{prose(4000 + i)}")
        assert got[i].n_removed == (0 if i < 4 else (2, 3, 4, 12)[i % 4])
    assert got[40].text == "\n".join([a, b, c, c]) and got[41].n_removed >= 25_000


def _brute_lines(texts):
    """Texts without stretches between two telling lines that occurred before."""
    first, out = {}, []
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        telling = [i for i, line in enumerate(lines) if sum(c.isalnum() for c in line) >= 8]
        gone = set()
        for i, j in itertools.pairwise(telling):
            owner, end = first.setdefault(tuple(lines[i : j + 1]), (doc, j))
            if owner != doc or i > end:
                gone |= set(range(i, j + 1))
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def test_repeated_lines_by_brute_force(spark):
    random.seed(6)
    lines = [prose(700 + i, 4) for i in range(12)] + ["", "", "}", "  }", "end", "ab-cd-ef-g", "ab-cd-ef-gh"]
    texts = ["\n".join(random.choices(lines, k=random.randrange(1, 30))) for _ in range(60)]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark, texts).repartition(4)).collect()}
    assert [got[i].text for i in range(60)] == _brute_lines(texts)
    assert sum(got[i].n_removed for i in range(60)) > 100


def test_programs_keep_blank_lines_and_brackets(spark):
    shared = "int largest(int a, int b) {\n\n    return a > b ? a : b; // the larger one\n}"
    programs = [
        "void open_door() {\n    door.unlock();\n\n\n    if (ready) {\n        push();\n    }\n}\n\n",
        "void count_sheep() {\n    sheep.next();\n\n\n    if (awake) {\n        more();\n    }\n}\n\n",
    ]
    texts = [*programs, programs[0] + shared, programs[1].replace("sheep", "goats") + shared + "\n"]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [got[0], got[1]] == programs
    assert "largest" in got[2] and "largest" not in got[3] and "goats.next" in got[3]


def test_repeated_lines_with_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS + ["x\ny\nz", "x\ny\nz"], [None] * len(ODD_TEXTS) + [1, 1])
    got = line_dedup.drop_repeated_lines(docs)
    assert sorted(str(r.text) for r in got.collect()) == sorted(map(str, ODD_TEXTS + ["x\ny\nz"] * 2))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def _brute_strings(rows, length):
    first, out = {}, {}
    for doc, text in sorted(rows):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i : i + length], doc)
    for doc, text in rows:
        gone = {i + k for i in range(len(text) - length + 1) if first[text[i : i + length]] < doc for k in range(length)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        runs = sum(i - 1 not in gone for i in gone)
        out[doc] = (len(text), len(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_strings_by_brute_force(spark):
    random.seed(4)
    base = prose(9, 120)
    texts = ["same text, long enough to hold a string of fifty bytes"] * 12 + ODD_TEXTS + ["a" * 300 + "b"]
    for _ in range(30):
        cuts = [random.randrange(len(base)) for _ in range(3)]
        texts.append("é".join(base[c : c + random.randrange(20, 130)] + prose(random.randrange(999), 2) for c in cuts))
    got = repeated_strings.drop_repeated_strings(documents(spark, texts).repartition(4)).collect()
    want = _brute_strings([(i, (t or "").encode()) for i, t in enumerate(texts)], 50)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_repeated_strings_without_ids(spark):
    docs = documents(spark, [prose(1), prose(1), prose(1), prose(1)], [None, None, 3, 3])
    assert [r.n_removed for r in repeated_strings.drop_repeated_strings(docs).collect()] == [0] * 4
    assert repeated_strings.drop_repeated_strings(docs.limit(0)).count() == 0


def test_repeated_strings_of_texts_with_one_id(spark):
    docs = documents(spark, [prose(1), "x" + prose(1), prose(2), prose(1), prose(2) + "y"], [1, 5, 5, 5, 3])
    got = repeated_strings.drop_repeated_strings(docs).collect()
    n, m = len(prose(1).encode()), len(prose(2).encode())
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in got) == sorted([(1, n, 0), (3, m + 1, 0), (5, n + 1, n), (5, m, m), (5, n, n)])
