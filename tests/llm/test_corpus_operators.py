"""Each operator against a brute-force version, on small made-up texts with odd rows among them."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from councilvox.llm import decontamination, fertility, html_text, mixing, repeats, simhash, token_ids, toxicity, url_filters
from councilvox.llm.chat_format import ChatTemplate, conversation_digests, format_turns, read_turns
from councilvox.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, lang string, word string, n int"
SYLLABLES = ["the", "ver", "lo", "min", "ka", "été", "ünd", "so", "ri", "of"]


def _prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Prose, exact and near copies, shared passages, null, empty and very long texts, and a repeated row."""
    rng = random.Random(5)
    found = [_prose(rng, rng.randint(1, 120)) for _ in range(40)]
    shared = _prose(rng, 60)
    found += [found[3], found[3] + " more", found[4] + "\n" + shared, shared + " " + found[5], shared.upper(), None, "", " \n\t", "x",
              "a" * 5000, _prose(rng, 20_000), "Ünï\u00a0cödé \U0001f600 <|endoftext|> it's", "one two\none two\n\none two"]
    return [*enumerate(found), (len(found) - 1, found[-1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "xx", "clash", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _empty(docs):
    return docs.limit(0)


@pytest.mark.parametrize("ids", [[], [0], [1 << 60, 5, (1 << 64) - 1], list(range(3000)), [1 << b for b in range(64)], [0] * 500])
def test_packed_ids_round_trip(ids):
    words = token_ids.pack(np.array(ids, np.uint64))
    assert token_ids.unpack(words, len(ids)).tolist() == ids
    assert len(words) <= 2 * len(ids)


def test_words_encoded_together_equal_words_encoded_alone():
    encoder = token_ids.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["plain words, and it's 12,5", "nul\0 \0 \0inside", "\0", "", "\u00a0 é \u2028x <|endoftext|>y", "''s",
             "Plain PLAIN plain, Plain. it's. It'S! 5. É. é., <|ENDOFTEXT|> <|endoftext|>. x., .: ?!"]
    plain = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == plain


def test_token_files_equal_plain_encoding(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at, expected = Tokenizer.from_file(path), 0, []
    for i, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_ids.token_output(docs, path).collect())) == sorted(expected)
    assert token_ids.token_output(_empty(docs), path).count() == 0


def test_near_pairs_equal_brute_force():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    values = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64)) for _ in range(20)]))
    i, j = simhash.near_pairs(values[::2], values, 2)
    expected = {(a, b) for a, x in enumerate(values[::2]) for b, y in enumerate(values) if int(x ^ y).bit_count() <= 2}
    assert set(zip(i.tolist(), j.tolist())) == expected and len(i) == len(expected)


def test_parts_of_the_trie_miss_no_pair(monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 3)
    rng = random.Random(1)
    prefixes = {rng.getrandbits(16) for _ in range(60)} | {7, 6, 5, 3}
    meet = defaultdict(lambda: ([], []))
    for prefix, part, _, own in simhash.top_of_trie({p: 2 for p in prefixes}, 2):
        meet[part][own].append(prefix)
    together = {frozenset((a, b)) for visiting, own in meet.values() for a in own for b in own + visiting}
    assert together >= {frozenset((a, b)) for a in prefixes for b in prefixes if (a ^ b).bit_count() <= 2}


def test_simhash_groups_equal_brute_force(docs, texts):
    import xxhash

    def fingerprint(text):
        words = _words(_lower(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == sorted((i, prints[i], group[i]) for i, _ in texts)
    assert simhash.near_duplicates(_empty(docs)).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long"), "test").collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]}


def test_benchmark_passages_equal_brute_force(spark, docs, texts):
    items = [(1, " ".join(texts[43][1].split()[3:30])), (2, "One, two"), (3, None), (4, "!!"), (10, texts[7][1]), (10, texts[7][1])]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(item))
    expected = []
    for i, text in texts:
        words, hit, names = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names |= windows[tuple(words[k:k + n])]
        expected.append((i, len(words), len(hit), sorted(names)))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, table)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()) == sorted(expected)
    assert any(n for _, _, n, _ in expected)
    assert decontamination.find_benchmark_passages(docs, table.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_benchmark_passages(_empty(docs), table).count() == 0


def test_passages_with_a_capital_sigma_are_found(spark):
    """How a capital sigma is lower-cased depends on what stands around it."""
    docs = spark.createDataFrame([(1, "one Δ.Σ. της two")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Δ.Σ. της")], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.item_ids) for r in decontamination.find_benchmark_passages(docs, items).collect()] == [(5, 3, ["7"])]


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 90), None if i % 11 == 0 else "big" if i % 3 else f"s{i % 5}", "", "", 0) for i in range(1500)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(table, (3, 1, 2)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(table.repartition(7), (3, 1, 2)).collect()))
    sources = defaultdict(list)
    for r in found:
        assert r["size"] == len(rows[r.doc_id][1].split()) and 0 <= r.copies <= 2
        sources[r.source].append(r)
    assert sum(s[0].target for s in sources.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    for own in sources.values():
        assert own[0].target <= 2 * own[0].source_size + 1e-6
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert mixing.mix_sources(_empty(table), (3, 1, 2)).count() == 0


def test_mix_takes_documents_without_an_id(spark):
    rows = [(None if i % 2 else i, f"{i} " + "w " * (i % 9), "a" if i % 3 else "b") for i in range(300)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    size = lambda found: sum(len(text.split()) for _, text, _ in found)
    assert size(mixed) == pytest.approx(1.5 * size(rows), rel=0.02)
    assert any(r.doc_id is None for r in mixed) and any(r.doc_id is not None for r in mixed)


def test_mix_draws_longer_texts_more_often(spark):
    """Both kinds have as many words; only their lengths in characters differ."""
    rows = [(i, ("w" if i % 2 else "w" * 400) + " w w w", "a") for i in range(4000)]
    drawn = corpus_pipeline.mix(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").groupBy(F.col("doc_id") % 2).count().collect()
    short, long = (dict(map(tuple, drawn))[kind] for kind in (1, 0))
    # Each is taken once for certain; only the other 2000 copies are drawn.
    assert short + long == 6000 and long - 2000 > 1.2 * (short - 2000)


def test_repeats_equal_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in dict(texts).items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        expected[i] = (len(data), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), bytes(b for b, g in zip(data, gone) if not g))
    found = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted((i, *expected[i]) for i, _ in texts)
    assert repeats.remove_repeats(_empty(docs)).count() == 0


def test_repeats_around_changes_store_few_strings(spark, monkeypatch):
    """A changed copy is compared piece by piece; only pieces at a change are cut into strings. The texts are made up."""
    rng, rows, kept = random.Random(5), [], repeats.stored
    text = "".join(rng.choices("abcdefgh", k=40_000))
    changed = "".join("#" if i % 400 == 399 else c for i, c in enumerate(text))

    def counted(df, job):
        written = kept(df, job)
        rows.append(written.count())
        return written

    monkeypatch.setattr(repeats, "stored", counted)
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame([(1, text), (2, changed)], "doc_id long, text string")).collect()}
    assert found[1].n_removed == 0 and bytes(found[2].kept) == b"#" * 100
    assert sum(rows) < 15_000


def test_repeats_in_texts_that_share_an_id(spark):
    """Texts of one id or of none are documents of their own; only equal rows are one document."""
    rng = random.Random(8)
    shared, lowest = "".join(rng.choices("abcdefgh", k=150)), -(1 << 63)
    rows = [(i, shared + _prose(rng, n)) for i in (None, lowest, 3) for n in (1, 90)] + [(None, "x"), (None, None), (lowest, "x")]
    rows.append(rows[0])
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in found) == sorted((i or 0, len((text or "").encode())) for i, text in rows)
    whole = {(r.doc_id, r.n_bytes) for r in found if r.n_removed == 0 and r.n_bytes > 1}
    assert len(whole) == 1 and whole.pop()[0] is None
    assert all(r.n_removed >= 150 for r in found if r.n_bytes > 1 and r.n_removed)


def test_quality_counts_equal_brute_force(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    expected = []
    for i, text in texts:
        words, lines, places = _words(text), [x for x in (text or "").split("\n") if _words(x)], defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        repeated = {k + d for found in places.values() if len(found) > 1 for k in found for d in range(8)}
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                         len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    found = fertility.judge_fertility(docs, model)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(map(tuple, found.select(columns).collect())) == sorted(expected)
    assert found.where("kept and base_failed").count() == 0 and found.where("kept").count() > 20
    assert fertility.judge_fertility(_empty(docs), model).count() == 0


def test_conversations_round_trip(spark):
    """Turns are made up; some say control strings."""
    control = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|"
    rows = [(1, 0, "system", "s"), (1, 1, "user", control), (1, 2, "assistant", control), (1, 3, "assistant", "twice"),
            (2, 0, "assistant", None), (None, None, None, "x\n"), (3, 0, "a%\n<|b", ""), (3, 0, "a%\n<|b", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("position", F.lit("clash"))
    formatted = format_turns(turns, ChatTemplate())
    assert {(r.conv_id, r.position): r.valid for r in formatted.collect()} == {
        (1, 1): True, (1, 2): True, (1, 3): True, (1, 4): False, (2, 1): False, (None, 1): False, (3, 1): False, (3, 2): False}
    digests = {r.conv_id: r for r in conversation_digests(read_turns(formatted)).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert tuple(digests[conv])[1:5] == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), sha(learned))
    assert conversation_digests(read_turns(format_turns(turns.limit(0)))).count() == 0


def test_toxicity_blocks_stay_small():
    texts = pa.RecordBatch.from_pydict({"doc_id": range(12), "text": ["made up words " * 70_000] * 12, "toxic": [None] * 12})
    blocks = list(toxicity._number_words(iter([texts])))
    assert [len(block["doc_ids"][0]) for block in blocks] == [9, 3]
    # Numbers of blocks are short, since every place of a word carries one through the shuffles.
    assert {str(block.schema.field("block").type) for block in blocks} == {"int64"}


def test_toxicity_on_held_out_documents(spark):
    """Insults are invented stems with changing endings, so most held-out ones were never seen."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1200):
        words = _prose(rng, rng.randint(15, 80)).split()
        toxic = i % 4 == 0
        for _ in range(2 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["grubz", "zworx"]) + "".join(rng.choices(SYLLABLES, k=2)))
        rows.append((i, " ".join(words), "", "", "", 0))
        labels.append((i, int(toxic)))
    rows += [(5000, None, "", "", "", 0), (5001, "", "", "", "", 0), (5001, "", "", "", "", 0)]
    table, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = toxicity.score_toxicity(table, known, ~toxicity.held_out(F.col("doc_id"))).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if zlib.crc32(str(r.doc_id).encode()) % 3 == 1 and r.doc_id < 5000]
    assert sum((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in held) / len(held) > 0.97
    assert {r.score for r in toxicity.score_toxicity(table.limit(5), known.limit(0), F.lit(True)).collect()} == {0.5}
    assert toxicity.score_toxicity(_empty(table), known, F.lit(True)).count() == 0


def test_runs_are_counted_once_whatever_the_partitions(spark):
    """Every run has its own count, and a word of several partitions is one distinct word."""
    words = ["ab", "abc", "abcdefgh", "été"]
    table = spark.createDataFrame([(i, words[i % 4] + " ab", int(i % 3 == 0) if i % 2 else None) for i in range(40)], "doc_id long, text string, toxic int")
    found = [sorted((r.doc_id, round(r["mean"], 9), round(r.strongest, 9)) for r in toxicity.text_evidence(table.repartition(n)).collect()) for n in (1, 7)]
    assert found[0] == found[1] and len(found[0]) == 40


def test_evidence_of_runs_equals_a_plain_model(spark):
    """Kneser-Ney by the book: occurrences for the longest runs, distinct characters before shorter ones."""
    rng = random.Random(8)
    words = {f" {''.join(rng.choices('abcé', k=rng.randint(1, 9)))} ": (rng.randint(0, 3), rng.randint(0, 3)) for _ in range(60)}
    order, discount, counts = toxicity.ORDER, toxicity.DISCOUNT, [defaultdict(int) for _ in range(3)]
    judged = set()
    for word, given in words.items():
        for end in range(2, len(word) + 1):
            run = word[max(end - order, 0):end]
            judged.add(run)
            for start in range(len(run) - 1):
                for count, n in zip(counts, (*given, 1)):
                    count[run[start:]] += n

    def model(count):
        used = {run: n for run, n in count.items() if len(run) == order or run[0] == " "}
        for run, n in count.items():
            used[run[1:]] = used.get(run[1:], 0) + (n > 0)
        after = defaultdict(list)
        for run, n in used.items():
            after[run[:-1]].append(n)

        def chance(run, shorter):
            total, kinds = sum(after[run[:-1]]), sum(n > 0 for n in after[run[:-1]])
            return max(used[run] - discount, 0) / max(total, 1) + (min(discount * kinds / total, 1) if total else 1) * shorter

        return chance

    toxic, ordinary, shared = map(model, counts)

    def evidence(run):
        chances = []
        for chance in (toxic, ordinary):
            p = 1 / 256
            for k in range(1, toxicity.SHARED + 1):
                p = shared(run[-k:], p)
            for k in range(2, len(run) + 1):
                p = chance(run[-k:], p)
            chances.append(p)
        return math.log(chances[0] / chances[1])

    table = spark.createDataFrame([(word, *given) for word, given in words.items()], "word string, toxic long, ordinary long")
    found = {r.run: r.evidence for r in toxicity.run_evidence(toxicity.count_runs(table)).collect()}
    assert judged <= set(found)
    assert all(found[run] == pytest.approx(evidence(run)) for run in judged)


def test_long_rows_of_letters_are_judged_once_and_whole():
    row = "天地人山水火木金土日月星" * 5
    windows = toxicity.split_words(f"ab {row}!")
    ends = [window[:end][-toxicity.ORDER:] for window in windows[1:] for end in range(2 if window[0] == " " else toxicity.ORDER, len(window) + 1)]
    spelled = f" {row} "
    assert windows[0] == " ab " and ends == [spelled[:end][-toxicity.ORDER:] for end in range(2, len(spelled) + 1)]


def test_insults_late_in_a_row_of_letters_count(spark):
    """The clauses and the insult are made-up characters without spaces."""
    rng = random.Random(6)
    clause = lambda n: "".join(rng.choices("天地人山水火木金土日月星", k=n))
    rows = [(i, clause(40) + ("壞蛋壞蛋" if i % 2 else clause(4)) + clause(9), i % 2 if i < 60 else None) for i in range(80)]
    found = {r.doc_id: r.strongest for r in toxicity.text_evidence(spark.createDataFrame(rows, "doc_id long, text string, toxic int")).collect()}
    assert min(found[i] for i in range(61, 80, 2)) > max(found[i] for i in range(60, 80, 2))


ARTICLE = "<h1>Ti&amp;tle</h1><p>One <b>two</b><br>three &lt;b&gt;<p>Four&nbsp;five<ul><li>six<li>seven</ul>"
NOISE = ('<div class="cookie-notice">We use</div>', "<form>name<input></form>", '<section id="comments"><p>Nice!</section>', '<aside>more</aside>')


def test_main_text_of_marked_and_unmarked_pages(spark):
    """Pages are made up; the last host declares no article, so its tree must tell."""
    lines = "Ti&tle\nOne two three <b>\nFour five\nsix\nseven"
    pages = [(1, "http://a.b/1", f"<html><head><title>t</title><style>p>a</style></head><body><nav><ul><li>menu</nav><article>{ARTICLE}{''.join(NOISE)}</article>"
              "<script>var t='</p><article>x';</script><!-- > x --><footer>f</footer>"), (2, None, None), (3, "x", ""), (3, "x", "")]
    pages += [(10 + i, "http://plain.org/x", f"<div class=top>Welcome to us</div><div class=text><p>Story number {i}</p></div><div>Since 1990</div>") for i in range(12)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    found = html_text.extract_main_text(table)
    expected = [(1, lines), (2, ""), (3, ""), (3, "")] + [(10 + i, f"Story number {i}") for i in range(12)]
    assert sorted((r.page_id, r.text) for r in found.collect()) == expected
    assert html_text.extract_main_text(table.limit(0)).count() == 0


def test_names_around_an_article_and_repeats_inside_it(spark):
    """Made-up pages: wrappers named like noise, and a line that the site puts into every article."""
    wrap = ['<div class="has-sidebar"><article>{}</article></div>', "<form><div><article>{}</article></div></form>", "<main><div class=sidebar><article>{}</article></div></main>",
            "<form><div>{}</div></form>"]
    pages = [(i, f"http://w{i}.org/", form.format(f"<p>Story {i}</p>")) for i, form in enumerate(wrap)]
    pages += [(10 + i, "http://x.org/", f"<article><p>Story {10 + i}</p><div class=x>Read on in our shop</div></article>") for i in range(12)]
    pages += [(30 + i, "http://same.org/", "<article><p>Story</p></article>") for i in range(12)]
    found = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: "Story" if i >= 30 else f"Story {i}" for i, _, _ in pages}


def test_urls_by_rule_and_by_template(spark):
    urls = ["https://WWW.Example.net/en/5?x#y", "http://example.net/de/5", "http://a.example.com/de/1", "http://a.example.com/den/1", "http://x.org/fr/#a",
            "http://notnet/en/", "http://net", "no scheme", None, "a://b://c/d"]
    urls += [f"http://shop.test/bad/{i}" for i in range(40)] + [f"http://shop.test/good/{i}" for i in range(40)]
    rules = [*url_filters.RULES, *[("shop.test", f"/bad/{i}", "block") for i in range(10, 39)]]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("path", F.lit("clash"))
    found = {r.page_id: tuple(r)[1:4] + (r.verdict,) for r in url_filters.judge_urls(table, rules).collect()}
    assert [found[i] for i in range(10)] == [
        ("www.example.net", "/en/5", "example.net/en/", "allow"), ("example.net", "/de/5", "net/", "block"), ("a.example.com", "/de/1", "example.com/de/", "block"),
        ("a.example.com", "/den/1", None, "allow"), ("x.org", "/fr/", "org/fr/", "allow"), ("notnet", "/en/", None, "allow"), ("net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("b:", "//c/d", None, "allow")]
    assert found[10][2:] == (None, "block") and found[50][2:] == (None, "allow") and len(found) == len(urls)
    assert url_filters.judge_urls(table.limit(0), rules).count() == 0


def test_labelled_urls_decide_about_their_branch_alone(spark):
    """40 of 100 URLs of one template are labelled, all as blocked; the host's other branch has no labels."""
    urls = [f"http://shop.test/bad/{i}" for i in range(100)] + [f"http://shop.test/good/{i}" for i in range(100)]
    rules = [("shop.test", f"/bad/{i}", "block") for i in range(60, 100)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id for r in url_filters.judge_urls(table, rules).where("verdict = 'block'").collect()} == set(range(100))


def test_slices_of_a_source_are_even(spark, monkeypatch):
    """Ranks spread evenly, also for a source of which hardly anything or nearly all is drawn."""
    rows = [(i, "w " * (1 + i % 3), source) for source in "abc" for i in range(3000)]
    ranks = {}
    monkeypatch.setattr(mixing, "draw_words", lambda docs: ranks.setdefault("seen", docs))
    monkeypatch.setattr(mixing, "FILLS", 1)
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixing.mix_sources(table, weights=(1, 20, 3), share=1.4)
    counts = ranks["seen"].groupBy("source", F.floor(F.col("rank") * 10).alias("slice")).count().collect()
    assert len(counts) == 30 and max(r["count"] for r in counts) < 400
