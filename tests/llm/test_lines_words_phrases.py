"""Line dropping, spelling variants and phrases against brute-force versions, on small made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from councilvox.config import local_path, work_dir
from councilvox.llm import collocations, common_lines, spelling, toxicity
from councilvox.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, n int, word string, last string"
WORDS = ["council", "members", "vote", "on", "the", "budget", "été", "straße", "of", "Parks"]


def _frame(spark, rows):
    """Rows of (doc_id, text, lang) with more columns whose names the operators also use."""
    return spark.createDataFrame([(*row, 7, "clash", "x") for row in rows], SCHEMA).repartition(4)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    lines = [" ".join(rng.choices(WORDS, k=rng.randint(1, 12))) for _ in range(60)]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice(lines) + rng.choice(["", "\r"]) for _ in range(rng.randint(1, 12))) for _ in range(80)]
    texts += [None, "", "\n\n", texts[0], texts[0].upper(), "é" * 39, "é" * 40, "\n".join(["é" * 40] * 3), "x" * 300_000, " ".join(rng.choices(WORDS, k=20_000))]
    found = [(i, text, [None, "en", "de"][i % 3]) for i, text in enumerate(texts)]
    return found + [found[5], (None, texts[1], "en"), (None, texts[1], "en"), *((200 + i, "É" * 45 + "é" * i, "fr") for i in range(6))]


def test_common_lines_equal_brute_force(spark, rows):
    key = lambda line: _lower(line.strip(" \t\n\r\v\f"))
    holders = defaultdict(list)
    for doc_id, text, _ in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders[line].append(-1 if doc_id is None else doc_id)
    expected = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(k := key(line)) < 40 or len(holders[k]) < 5 or max(holders[k]) == (-1 if doc_id is None else doc_id)]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = [tuple(r) for r in common_lines.drop_common_lines(_frame(spark, rows)).collect()]
    assert Counter(found) == Counter(expected)
    assert any(row[2] for row in found)


def test_common_lines_of_no_documents(spark, rows):
    assert common_lines.drop_common_lines(_frame(spark, rows).limit(0)).collect() == []


def test_index_spans_several_shards(spark, rows, monkeypatch):
    whole = common_lines.drop_common_lines(_frame(spark, rows)).collect()
    monkeypatch.setattr(common_lines, "SHARD_LINES", 7)
    assert Counter(common_lines.drop_common_lines(_frame(spark, rows)).collect()) == Counter(whole)


@pytest.mark.parametrize("n", [0, 1, 2, 50_000])
def test_perfect_hash_gives_each_key_its_own_place(n):
    keys = np.random.default_rng(n).integers(0, 1 << 64, (2, n), np.uint64)
    index = common_lines.LineIndex.from_bytes(common_lines.LineIndex.build(keys[0], keys[1], np.arange(n), np.arange(n) - 5).to_bytes())
    assert sorted(index.places(*keys).tolist()) == list(range(n))
    counts, last = index.look_up(*keys)
    assert counts.tolist() == list(range(n)) and (last == np.arange(n) - 5).all()
    assert not index.look_up(keys[0], keys[1] + np.uint64(1))[0].any()


def _near(a, b):
    """One inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abéÿ", k=rng.randint(6, 9))) for _ in range(60)]
    texts = []
    for stem in stems:
        others = {stem, stem[1:], stem[:-1], stem[:3] + stem[4:], "a" + stem, stem + "b", stem[:4] + "a" + stem[4:], stem[:2] + "é" + stem[3:]}
        texts += [" ".join([word] * rng.choice([1, 4, 5, 6, 24, 25, 30, 130, 700])) for word in others]
    texts += [None, "", "12 345", "aaaaaa" * 3000, texts[0].upper(), texts[0]]
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", _lower(text)) if len(word) >= 6)
    counts = {word: n for word, n in counts.items() if n >= 5}
    near = {word: [other for other in counts if _near(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best is not None and counts[best] >= 5 * counts[word] else None

    def root(word):
        return word if forms[word] is None else root(forms[word])

    expected = {(word, forms[word], root(word), n, len(near[word]), counts.get(forms[word])) for word, n in counts.items()}
    found = [tuple(r) for r in spelling.spelling_variants(_frame(spark, [(i, text, "en") for i, text in enumerate(texts)])).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert sum(row[1] is not None for row in found) > 20 and any(row[1] != row[2] for row in found if row[1])


def test_spelling_variants_of_no_documents(spark, rows):
    assert spelling.spelling_variants(_frame(spark, rows).limit(0)).collect() == []


def _brute_phrases(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        chosen = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= min_count}
        covered = {longer[i:i + k] for longer, n in chosen.items() for k in range(2, len(longer)) for i in range(len(longer) - k + 1) if n >= chosen[longer[i:i + k]]}
        ranked = []
        for phrase, a in chosen.items():
            if phrase not in covered:
                score, k = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out |= {(lang, place, phrase.decode(), -a, l, r, totals[lang], -score) for place, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)}
    return out


def test_collocations_equal_brute_force(spark, rows):
    with_marks = [(i, text and text.replace(" on", ", on").replace("vote the", "vote\tthe"), lang) for i, text, lang in rows]
    found = [tuple(r) for r in collocations.mine_collocations(_frame(spark, with_marks), min_count=12, top=40).collect()]
    assert set(found) == _brute_phrases(with_marks, 12, 40) and len(found) == len(set(found)) > 80


def test_collocations_without_frequent_phrases(spark, rows):
    assert collocations.mine_collocations(_frame(spark, rows).limit(0)).collect() == []
    assert collocations.mine_collocations(_frame(spark, rows[:3]), min_count=10_000).collect() == []


@pytest.mark.parametrize("tile", [4, 64, 1024])
def test_pairs_are_counted_in_dense_and_sparse_tiles(monkeypatch, tile):
    monkeypatch.setattr(collocations, "TILE", tile)
    rng = np.random.default_rng(1)
    left, right = rng.zipf(1.3, (2, 200_000)).clip(max=5_000_000).astype(np.uint32)
    found = {(a, b): n for a, b, n in zip(*(column.tolist() for column in collocations.count_pairs(left, right)))}
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_scores_of_huge_counts_are_exact(spark):
    n, a, l, r = 9 * 10**12 + 7, 10**11 + 3, 3 * 10**11 + 1, 4 * 10**11 + 9
    phrases = spark.createDataFrame([("en", 1, 1, "a", l), ("en", 1, 2, "b", r), ("en", 2, 1, "a b", a)], "lang string, size int, id long, phrase string, n long")
    assert collocations.score_phrases(phrases, spark.createDataFrame([("en", n)], "lang string, total long")).first()["score"] == 1000 * a * n // (l * r)


def test_a_file_of_large_rows_is_read_in_small_parts(spark):
    data = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8_000)), lambda n: F.sha2(F.concat("id", F.lit(":"), n), 512)), "")
    large = spark.range(40, numPartitions=1).withColumn("data", data)
    table = stored(large, "large-rows", large_rows=True)
    (file,) = (pq.ParquetFile(local_path(path)) for path in table.inputFiles())
    assert max(file.metadata.row_group(at).num_rows for at in range(file.num_row_groups)) < 20
    assert table.exceptAll(large).isEmpty() and table.count() == 40


def _columns_of_new_tables(spark, job, make):
    """The columns of the tables that are still there after ``make`` of those it stored for ``job``."""
    base = Path(local_path(work_dir(spark, job))).parent
    before = set(base.glob("*"))
    make()
    return {name for folder in set(base.glob("*")) - before for file in list(folder.glob("*.parquet"))[:1] for name in pq.read_schema(file).names}


def test_blocks_of_texts_are_deleted_when_phrases_are_known(spark, rows):
    texts = _frame(spark, rows).where("text is not null").selectExpr("coalesce(lang, 'und') lang", "text")
    left = _columns_of_new_tables(spark, "phrases", lambda: collocations.frequent_phrases(texts, 3, 12))
    assert {"phrase", "n"} <= left and not left & {"ids", "numbers", "block"}


def test_only_evidence_is_left_of_judging_texts(spark, rows):
    texts = _frame(spark, rows).selectExpr("doc_id", "text", "cast(doc_id % 2 as int) toxic")
    assert _columns_of_new_tables(spark, "toxicity", lambda: toxicity.text_evidence(texts)) == {"doc_id", "mean", "strongest"}
