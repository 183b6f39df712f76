"""Importance resampling, fingerprints and source divergence against plain versions. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from plaintive.llm import divergence, importance, simhash

SMALL = str.maketrans({c: c + 32 for c in range(65, 91)})
WORDS = ["Fluss", "river", "čaj", "tea9", "STONE", "l'eau", "bridge", "x" * 150, "ü" * 70, "İstanbul", "日本語"]


def text(seed: int, words: int = 40) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice([" ", "\n", "  ", ", ", " "]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, source): nulls, blank texts, equal texts, slightly changed ones and a source without letters."""
    made = [(i, text(i % 90), ["en", "de"][i % 2], f"s{i % 3}") for i in range(120)]
    changed = [(200 + i, " ".join(f"word{j}" if j != i else "other" for j in range(60)), "en", "s1") for i in range(30)]
    return [*made, *changed, (300, None, None, None), (301, "", "en", None), (302, " \n\t", "de", "digits"), (303, "12 34 !", "en", "digits"), (304, text(1, 9000), "en", "s0")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "y", 2, 3.0, "z", 4) for r in rows],
                                 "doc_id bigint, text string, lang string, source string, id int, code string, term_id int, score double, term string, block int")


@pytest.mark.parametrize("longest", [1, 3])
def test_table_hashes_equal_the_checksums_of_all_word_runs(rows, longest):
    texts = [r[1] for r in rows]
    words, sizes, hashes = importance.features_of([None if t is None else t.encode() for t in texts], longest)
    ends = np.cumsum(sizes)
    for t, n, start, end in zip(texts, words, ends - sizes, ends):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(SMALL))
        runs = [" ".join(own[i:i + k]) for k in range(1, longest + 1) for i in range(len(own) - k + 1)]
        assert n == len(own) and sorted(hashes[start:end].tolist()) == sorted(zlib.crc32(r.encode()) for r in runs)


def test_draw_takes_the_highest_scores_and_favours_the_target(spark, docs, rows):
    target = spark.createDataFrame([(" ".join(f"word{j}" for j in range(60)),), (None,)], "text string")
    model = importance.fit_target_model(docs, target, buckets=500)
    found = {r["doc_id"]: r for r in importance.draw_documents(docs, model, percent=20).collect()}
    assert len(found) == len(rows)
    words = {r[0]: importance.features_of([(r[1] or "").encode()])[0][0] for r in rows}
    for i, r in found.items():
        share = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        assert r["score"] == r["weight"] + math.floor(-1000 * math.log(-math.log(share)))
    able = sorted((i for i in found if words[i] >= 20), key=lambda i: (-found[i]["score"], i))
    drawn = able[:len(able) * 20 // 100]
    assert [found[i]["rank"] for i in drawn] == list(range(1, len(drawn) + 1))
    assert all(found[i]["rank"] is None for i in found.keys() - set(drawn))
    like = [i for i in drawn if 200 <= i < 230]
    assert len(like) > len(drawn) / 2  # a fifth of the documents


def test_fingerprints_count_the_bits_of_every_run():
    for t in ("", "Ä one TWO\n three\x0bfour  five one two three four", "short Text", text(5)):
        words = t.translate(SMALL).split(" ") if t == "short Text" else re.findall(r"[^\x20\x09-\x0D]+", t.translate(SMALL))
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(t.encode()) & (1 << 64) - 1 == want


def test_index_finds_all_near_codes():
    pick = np.random.default_rng(3)
    centres = pick.integers(0, 1 << 63, 20, np.uint64)
    codes = np.unique(np.concatenate([c ^ np.bitwise_or.reduce(np.uint64(1) << pick.integers(0, 64, (60, 3), np.uint64), axis=1) for c in centres]))
    index = simhash.GrayIndex(codes)
    found = [p for a, b in index.linked(4) for p in zip(a.tolist(), b.tolist())]
    near = np.bitwise_count(index.codes[:, None] ^ index.codes) <= 4
    assert sorted(found) == [(a, b) for a, b in np.argwhere(near).tolist() if a < b]


def test_components_hold_everything_within_four_bits_even_if_nodes_are_split(docs, rows, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 7)
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.similar_fingerprints(docs).collect()}
    assert len(found) == len(rows)
    group = {i: i for i in found}
    for _ in found:
        least = {i: min(group[j] for j in found if (found[i][0] ^ found[j][0]).bit_count() <= 4) for i in found}
        if least == group:
            break
        group = least
    assert {i: c for i, (_, c) in found.items()} == group
    assert found[300][1] == found[302][1] == 300  # null and blank texts


def test_divergence_equals_exact_sums(docs, rows):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in divergence.source_divergence(docs, least_docs=10, top_terms=3).collect()}
    uses, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, t, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(SMALL))
        uses[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    want = {}
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, counts in in_docs.items():
        kept = [t for t, n in counts.items() if n >= 10]
        shares = lambda c: {t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        own = {s: shares(c) for (g, s), c in uses.items() if g == lang}
        all_uses = shares(sum((c for (g, _), c in uses.items() if g == lang), Counter()))
        for s, p in own.items():
            pairs = [(sum(apart(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != s]
            marks = [(apart(p[t], all_uses[t]), t) for t in kept if uses[lang, s][t] and p[t] > all_uses[t]]
            for part, values, most in (("pair", pairs, None), ("term", marks, 3)):
                for rank, (value, item) in enumerate(sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most], 1):
                    want[lang, s, part, item] = value, rank
    assert found == want and {k[2] for k in want} == {"pair", "term"}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert importance.draw_documents(none, importance.fit_target_model(none, none)).count() == 0
    assert simhash.similar_fingerprints(none).count() == 0
    assert divergence.source_divergence(none).count() == 0
