"""Corpus operators on small invented texts, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_each_group
from marquee.llm.bpe_encoding import encode_documents
from marquee.llm.language_filters import fit_language_filters, identify_languages
from marquee.llm.ngram_join import choose_bands, ngram_jaccard_join
from marquee.llm.ngram_scores import score_texts
from marquee.llm.quality_lines import clean_documents, measure_documents
from marquee.llm.source_mixing import mix_documents, mixed_corpus, mixing_schedule
from marquee.llm.suffix_dedup import remove_repeats
from marquee.llm.toxicity import fit_toxicity, score_toxicity
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ten", "sor", "va", "ne", "ri", "pol", "du"]


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, blanks, one long text and odd letters."""
    base = {i: invented(i, 60) for i in range(10)}
    near = base[0].split(" ")
    near[30] = "changed"
    passage = invented(99, 12)
    return base | {
        10: base[0], 11: " ".join(near), 12: None, 13: "", 14: " \t\n ", 15: "one two", 16: "one two",
        17: f"{invented(50, 30)} {passage} {invented(51, 30)}", 18: f"{passage}\n{passage}\n{invented(52, 30)}",
        19: invented(60, 8000), 20: "É ÉCOLE naïve 日本語 <|endoftext|> don't I'LL 12 \x1c !!", 21: "kalo " * 60,
        22: f"{invented(70, 9)} {invented(60, 8000)[3000:20000]} {invented(71, 9)}"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "other") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_repeats_match_brute_force(docs, texts):
    got, seen = by_id(remove_repeats(docs, shard_bytes=20_000)), set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        own = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = np.zeros(len(data), dtype=bool)
        for p, string in enumerate(own):
            if string in seen:
                gone[p:p + 50] = True
        seen.update(own)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data), gone.sum(), spans), i
        assert bytes(got[i].kept) == bytes(np.frombuffer(data, np.uint8)[~gone])


def test_repeats_do_not_depend_on_row_order(spark, docs):
    """Every pass reads the texts anew, each time in another order, as after the loss of an executor."""
    def shuffle(batches):
        for batch in batches:
            yield batch.sample(frac=1, random_state=int.from_bytes(os.urandom(4)))

    expected = by_id(remove_repeats(docs, shard_bytes=20_000))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        for _ in range(3):
            assert by_id(remove_repeats(docs.coalesce(1).mapInPandas(shuffle, docs.schema), shard_bytes=20_000)) == expected
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sorted(sets), 2)
             if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    degree = Counter(i for pair in links for i in pair)
    for size in (1000, 2):  # in one block, and with every group divided
        got = by_id(ngram_jaccard_join(docs, block_docs=size))
        assert {i: r.n_links for i, r in got.items()} == {i: degree[i] for i in texts}
        assert got[10].class_id == got[11].class_id == 0 and got[16].class_id == 15 and got[5].class_id == 5


def test_links_count_once_when_a_block_is_empty(spark):
    """Made-up groups of three near copies, each divided into two blocks that some groups leave empty."""
    rows = [(3 * i + k, f"{invented(i, 60)} end{k}", "xx", "s", "w") for i in range(16) for k in range(3)]
    got = by_id(ngram_jaccard_join(spark.createDataFrame(rows, SCHEMA), block_grams=100))
    assert {i: (r.class_id, r.n_links) for i, r in got.items()} == {i: (i - i % 3, 2) for i in range(48)}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 160


def plain_model(learned: dict[int, list]):
    """A modified Kneser-Ney model of word pairs over texts that end in None, as a function of a text."""
    pairs = Counter((a, b) for ws in learned.values() for a, b in zip(["<start>", *ws], ws))
    follows, words = Counter(b for _, b in pairs), {w for ws in learned.values() for w in ws}

    def discounts(counts) -> list[float]:
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        if 0 in n[:3]:
            return [0, 0.5, 0.75, 0.9]
        y = n[0] / (n[0] + 2 * n[1])
        raw = [1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
        return [0, *[min(max(r, 0.05), top) for r, top in zip(raw, (0.95, 1.9, 2.85))]]

    low, high = discounts(follows.values()), discounts(pairs.values())
    spare = sum(low[min(n, 3)] for n in follows.values())
    after = {}
    for (a, _), n in pairs.items():
        total, rest = after.get(a, (0, 0))
        after[a] = total + n, rest + high[min(n, 3)]

    def score(text: list) -> float:
        out = 0.0
        for a, b in zip(["<start>", *text], text):
            prob = (follows[b] - low[min(follows[b], 3)] + spare / (len(words) + 1)) / len(pairs)
            if a in after:
                total, rest = after[a]
                prob = (pairs[a, b] - high[min(pairs[a, b], 3)] + rest * prob) / total
            out += log10(prob)
        return out

    return score


def test_model_scores(docs, texts):
    fold = {i: zlib.crc32(str(i).encode()) % 5 for i in texts}
    got = by_id(score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1, shard_bytes=20_000))
    tokens = {i: [*WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if fold[i] != 1 for w in ws)
    total = sum(counts.values())
    for i, words in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].base_score == pytest.approx(sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words))
        assert got[i].score < 0
    assert got[19].score > got[19].base_score
    expected = plain_model({i: words for i, words in tokens.items() if fold[i] != 1})
    for i, words in tokens.items():
        assert got[i].score == pytest.approx(expected(words)), i


def test_tokens_match_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, got = Tokenizer.from_file(path), by_id(encode_documents(docs, path))
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids and got[i].n_tokens == len(ids), i
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_quality_statistics(docs, texts):
    got = by_id(measure_documents(docs))
    for i, text in texts.items():
        words, text = WORD.findall(text or ""), text or ""
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), i
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert got[1].kept and not got[21].kept and not got[12].kept


def test_cleaning_removes_lines_and_then_documents(spark):
    prose = "\n".join(invented(i, 30) for i in range(3))
    rows = [(1, f"{prose}\nHome | About | Contact | Help", "xx", "s", "w"), (2, "Home | News | Shop | Help\n" * 9, "xx", "s", "w")]
    kept = clean_documents(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_words"]
    assert [(r.doc_id, r.text, r.n_words) for r in kept.collect()] == [(1, prose, "w")]


def test_line_rules_keep_prose_and_remove_notices(spark):
    """Made-up lines: sentences of several scripts, and prose with the words of notices inside."""
    rest = "which the people of the village had kept for years and never shown to anyone before that day"
    prose = [
        f"They found the blog in question and the catalog in a drawer, {rest}.", f"Put each cookie on the tray and wait, {rest}.",
        f"She put a log in the fire and read of copyright law, {rest}.",
        "यह एक छोटा सा गाँव है और यहाँ के लोग बहुत अच्छे हैं। " * 2 + "हम कल सुबह नदी के पास गए थे।",
        "یہ ایک چھوٹا سا گاؤں ہے اور یہاں کے لوگ بہت اچھے ہیں اور ہم کل صبح دریا کے پاس گئے تھے۔",
        "هل تعرف أين ذهب الرجل الذي كان يجلس هنا أمس مع أخيه الصغير ومع صديقه القديم من المدينة البعيدة في الشمال؟",
        "„Wir gehen morgen früh alle zusammen an den Fluss und kommen erst am Abend wieder nach Hause, wenn es dunkel wird und kalt.“"]
    notices = ["We use cookies to improve this site.", "Please log in to continue.", "Copyright 2020 Example Media.", "Log in", "Subscribe",
               "Read our Privacy Policy.", "SIGN UP NOW for free!", "this line just stops without end"]
    rows = [(i, text, "xx", "s", "w") for i, text in enumerate(prose)] + [(99, "\n".join([prose[0], prose[1], prose[2], *notices]), "xx", "s", "w")]
    got = by_id(clean_documents(spark.createDataFrame(rows, SCHEMA), max_repeat_percent=100))
    assert {i: r.text for i, r in got.items()} == dict(enumerate(prose)) | {99: "\n".join(prose[:3])}


def test_mix_meets_targets_and_reruns_agree(docs, texts):
    first = by_id(mix_documents(docs, block_words=16))
    assert first == by_id(mix_documents(docs.repartition(7), block_words=16))
    sources = {i: None if i % 5 == 0 else f"s{i % 3}" for i in texts}
    names = sorted({s for s in sources.values() if s}) + [None]
    sizes = {n: sum(first[i].size for i in texts if sources[i] == n) for n in names}
    # Sharing by weight, capping and sharing the rest again, until nothing is above its cap.
    left, open_, target = 1.5 * sum(sizes.values()), dict(zip(names, (3, 1, 2, 3))), {}
    while open_:
        level = left / sum(open_.values())
        over = [n for n, w in open_.items() if level * w > 2 * sizes[n]]
        for n in over or list(open_):
            target[n] = 2 * sizes[n] if over else level * open_[n]
            left -= target[n] if over else 0
            open_.pop(n)
    for n in names:
        mine = [first[i] for i in texts if sources[i] == n]
        assert mine[0].target == pytest.approx(target[n])
        assert abs(sum(r.taken for r in mine) - target[n]) <= 1
        assert all(r.taken <= 2 * r.size for r in mine)
    mixed = mixed_corpus(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in first.values())


def test_mix_takes_repeated_rows_each_on_its_own(spark):
    """Made-up documents, some delivered many times, and one id with three different texts."""
    rows = [(i, invented(i, 40), "xx", f"s{i % 3}", "w") for i in range(12)]
    rows += [rows[3]] * 20 + [rows[4]] * 4 + [(5, invented(77, 25), "xx", "s2", "w"), (5, "", "xx", "s2", "w")]
    data = spark.createDataFrame(rows, SCHEMA).repartition(3)
    taken, mixed = Counter(), Counter()
    for r in mix_documents(data, block_words=16).collect():
        assert r.taken <= 2 * r.size
        taken[r.doc_id] += r.taken
    for r in mixed_corpus(data, block_words=16).collect():
        mixed[r.doc_id] += len(WORD.findall(r.text))
    assert mixed == taken


def test_mix_follows_the_schedule(spark):
    """Made-up documents of one size: every stretch of the mix holds the sources in their shares of 3, 1 and 2."""
    data = spark.createDataFrame([(i, invented(i, 20), "xx", "abc"[i % 3], "w") for i in range(900)], SCHEMA)
    options = {"block_words": 20, "budget_share": 0.5, "max_repeats": 1}
    order = [r.source for r in mixed_corpus(data, **options).collect()]
    for start in range(0, len(order) - 60, 10):
        found = Counter(order[start:start + 60])
        assert abs(found["a"] - 30) <= 3 and abs(found["b"] - 10) <= 3 and abs(found["c"] - 20) <= 3, start
    slots = {r.doc_id: r.slots for r in mix_documents(data, **options).collect()}
    taken = sorted(s[0] for s in slots.values() if s)
    assert len(taken) == len(order) and len(set(taken)) == len(taken)


def test_other_columns_may_have_any_name(spark):
    """Made-up columns named like steps inside the operators come through unchanged."""
    names = ["__words", "__left", "__row", "size", "slots", "mark", "row", "share left", "kept columns"]
    data = spark.createDataFrame([(i, invented(i, 60), "s", *map(str, range(len(names)))) for i in range(3)], ["doc_id", "text", "source", *names])
    for result in (measure_documents(data), clean_documents(data), mixed_corpus(data)):
        assert set(data.columns) <= set(result.columns)
        assert {tuple(r) for r in result.select(*names).collect()} == {tuple(map(str, range(len(names))))}


def test_more_languages_than_a_mask_word_holds(spark):
    """Seventy invented languages, each with syllables of its own."""
    rng = random.Random(9)
    parts = {f"l{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(6)] for i in range(70)}
    rows = [(i * 4 + k, " ".join("".join(rng.choices(p, k=2)) for _ in range(40)), lang) for i, (lang, p) in enumerate(parts.items()) for k in range(4)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(identify_languages(data.where("doc_id % 4 = 0"), fit_language_filters(data.where("doc_id % 4 > 0"))))
    assert {i: r.lang_pred for i, r in found.items()} == {i: lang for i, _, lang in rows if i % 4 == 0}


def test_near_duplicate_stage_keeps_repeated_rows_once(spark):
    """Made-up documents: a row delivered five times, with a copy under another id."""
    rows = [(1, invented(1, 40), "xx", "s", "w")] * 5 + [(2, invented(1, 40), "xx", "s", "w"), (3, invented(3, 40), "xx", "s", "w")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_languages_and_toxicity_on_held_out_texts(spark):
    """Two invented languages; texts with the made-up insult ``zugblat`` count as toxic."""
    rows = []
    for i in range(240):
        text, toxic = invented(i, 60), i % 3 == 0
        if i % 2:
            text = text.translate(str.maketrans("aeio", "uyäö"))
        rows.append((i, text.replace(" ", " zugblat ", 4) if toxic else text, "xy"[i % 2], int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    learn, odd = data.where("doc_id < 180"), spark.createDataFrame([(900, None), (901, ""), (902, "12 34")], "doc_id long, text string")
    held = data.where("doc_id >= 180").select("doc_id", "text").unionByName(odd)
    found = by_id(identify_languages(held, fit_language_filters(learn)))
    assert all(found[i].lang_pred == "xy"[i % 2] and 0.5 < found[i].score <= 1 for i in range(180, 240))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    scores = by_id(score_toxicity(held, fit_toxicity(learn, learn)))
    assert all((scores[i].score >= 0.5) == (i % 3 == 0) for i in range(180, 240))
    assert all(scores[i].score < 0.5 for i in (900, 901, 902))


def test_toxicity_scale_keeps_the_share_of_each_class(spark):
    """Made-up labels that have nothing to do with the texts: every score is the share of toxic ones."""
    data = spark.createDataFrame([(i, invented(i, 20), int(i % 10 == 0)) for i in range(600)], "doc_id long, text string, toxic int")
    for most in (50, 1000):  # a sample with as many of each class, and one with all rows
        scores = [r.score for r in score_toxicity(data, fit_toxicity(data, data, max_documents=most)).collect()]
        assert np.mean(scores) == pytest.approx(0.1, abs=0.03), most


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (remove_repeats, ngram_jaccard_join, measure_documents, mix_documents, mixed_corpus):
        assert operator(empty).count() == 0, operator
    assert score_texts(empty, F.lit(True)).count() == 0


def test_digest_of_kept_bytes(docs, texts):
    digests = remove_repeats(docs).select("doc_id", F.sha2("kept", 256).alias("kept"))
    assert by_id(digests)[1].kept == hashlib.sha256(texts[1].encode()).hexdigest()


def test_long_mixes_are_not_broadcast(spark, capsys):
    """A schedule has a row for every few hundred words of the mix, too many to send to every worker."""
    targets = spark.createDataFrame([("0a", 10**9, 1.5e9), ("0b", 10**9, 5e8)], "key string, source_size long, target double")
    mixing_schedule(targets, 512).explain()
    plan = capsys.readouterr().out.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    for i, line in enumerate(plan):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(plan)) if depth[j] <= depth[i]), len(plan))
            assert not any("AS at#" in x or "Generate explode(sequence(0, (least" in x for x in plan[i:below]), plan[i:below]
