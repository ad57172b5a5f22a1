"""Document operators against brute force on small made-up texts, odd rows included."""

import hashlib
import itertools
import random
import re

import pyarrow as pa
import pytest

from clinlake.llm import decontamination, language_id, near_duplicates, quality, repeated_text

WORDS = [a + b for a in "ba de fi go ku la me no pi ru".split() for b in "sa te vi do mu ri".split()]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def edited(text, seed, n):
    r, words = random.Random(seed), text.split()
    for _ in range(n):
        words[r.randrange(len(words))] = f"x{r.randrange(1000)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(1, 300), prose(2, 60)
    texts = [None, "", " \n\t ", "one", "ONE", "two words", base, base, base.upper(), *[edited(base, i, i % 12) for i in range(40)],
             *[prose(100 + i, 40) + "\n" + passage + "\n" + prose(200 + i, 40) for i in range(20)], "é" * 300, "é" * 300, "ab" * 400, prose(3, 20_000)]
    return spark.createDataFrame([(i * 3, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, label string, n int").repartition(4).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, size):
    sets = {}
    for r in docs.collect():
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    label = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_near_duplicates(docs, words=size).collect()}
    assert found == {k: (len(sets[k]), label[k]) for k in sets}
    if size == 5:
        kept = near_duplicates.keep_one_of_each(docs)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == set(label.values())


def test_rows_that_repeat_a_key(spark):
    rows = [(1, prose(1, 50)), (2, prose(1, 50)), (3, prose(3, 50))]
    twice = spark.createDataFrame([*rows, *rows, (None, prose(4, 50)), (None, prose(5, 50))], "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(twice)
    assert kept.columns == twice.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], (None, prose(4, 50)), (None, prose(5, 50))], key=str)


def test_near_duplicates_in_a_crowd(spark):
    """Many edits of one text, most of them too far apart to be linked."""
    base = prose(7, 150)
    rows = [(i, edited(base, i, i % 9)) for i in range(250)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in rows for w in [t.split()]}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    assert 50 < len(set(label.values())) < 200
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == label


def test_repeated_text(docs):
    seen, want = set(), {}
    for r in docs.orderBy("doc_id").collect():
        data = (r.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want[r.doc_id] = (sum(gone), hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest())
    found = {r.doc_id: (sum(x.end - x.start for x in r.removed), hashlib.sha256(r.kept_bytes).hexdigest()) for r in repeated_text.cut_repeats(docs).collect()}
    assert found == want


def test_owners_with_many_passages(docs, monkeypatch):
    want = {r.doc_id: r.removed for r in repeated_text.cut_repeats(docs).collect()}
    real = repeated_text._judge_owners

    def split(table):  # every comparison takes the way of crowded owners
        out = real(table)
        import pyarrow.compute as pc
        return out.set_column(4, "state", pc.if_else(pc.equal(out["state"], 1), 2, out["state"]).cast("int32"))

    monkeypatch.setattr(repeated_text, "_judge_owners", split)
    assert {r.doc_id: r.removed for r in repeated_text.cut_repeats(docs).collect()} == want


def test_quality_measures(spark, docs):
    odd = spark.createDataFrame([(1, "a b c d e f a b c d e f\n\nx ###\nx ###\n \n"), (2, "w " * 5000), (3, "\x0bq\x0c \x1f   & <z>")], "doc_id long, text string")
    rows = {r.doc_id + 1000 * k: (r.text, r.measures) for k, d in enumerate((docs, odd)) for r in quality.judge_quality(d.select("doc_id", "text")).collect()}
    for text, m in rows.values():
        w = words_of(text)
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        often = {x for x in windows if windows.count(x) > 1} if len(w) < 2000 else set(windows) if len(set(w)) == 1 else set()
        covered = {i + k for i, x in enumerate(windows) if x in often for k in range(5)}
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        if len(w) < 2000 or len(set(w)) == 1:
            assert m.n_repeat_words == len(covered)
            assert m.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
        assert not (m.base_failed and m.kept)
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_few_stop_words_need_another_sign_of_junk(spark):
    # Made-up texts: stop words with capitals and punctuation, a language without a list, and menus.
    texts = {"De, " + prose(1, 9): (1, True), "«AT» " + prose(2, 9) + " (que)": (2, True), prose(3, 60): (0, True),
             " | ".join(prose(4, 60).split()): (0, False), prose(5, 60).replace(" ", " * ", 12): (0, False), "The " + prose(5, 60).replace(" ", " * ", 12) + " end of it.": (3, True)}
    # Lines of a script without spaces, and as many long strings of ASCII.
    lines = [[chr(start + (i * 7 + k * k) % width) for k in range(30)] for start, width in ((0x3042, 80), (0x61, 26)) for i in range(30)]
    texts["\n".join(map("".join, lines[:30]))] = (0, True)
    texts["\n".join(f"{i}{''.join(x)}" for i, x in enumerate(lines[30:]))] = (0, False)
    rows = {r.text: (r.measures.n_stop_words, r.measures.kept) for r in quality.judge_quality(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert rows == texts


def test_passages_found_after_edits(spark, docs):
    items = {i: prose(500 + i, 15 + i) for i in range(40)}
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "too short")], "item_id int, text string")
    rows = [(i, f"{prose(i, 30)}, {edited(t, i, int(len(t.split()) * 0.1)).upper()}!! {prose(-i, 30)}", "x") for i, t in items.items()]
    planted = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(planted, benchmark).collect()}
    assert len(found & {(i, i) for i in items}) >= 38
    assert all(a == b for a, b in found)
    assert decontamination.find_passages(docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert decontamination.drop_contaminated(planted, benchmark).count() == 40 - len(found)
    assert decontamination.find_passages(planted, benchmark.limit(0)).count() == 0


def test_passages_found_at_the_full_edit_share():
    """Every length of item, with a fifth of its words replaced, left out or added."""
    r = random.Random(5)
    for n in [*range(12, 41), 60, 100]:
        for trial in range(12):
            item, edits = prose(1000 * n + trial, n), n // 5
            words = item.split()
            # Evenly spread edits leave the shortest unedited runs.
            places = [(k + 1) * n // (edits + 1) for k in range(edits)] if trial < 3 else r.sample(range(n), edits)
            for place in sorted(places, reverse=True):
                words[place:place + 1] = ([f"x{place}"], [], [f"x{place}", words[place]])[trial % 3]
            text = f"{prose(-n, 30 + trial)} {' '.join(words)} {prose(n, 30)}"
            assert [x[:2] for x in decontamination.Passages([item]).find(pa.array(["", text]))] == [(1, 0)], (n, trial)


def test_short_items_are_found_word_for_word(spark):
    items = {n: prose(40 + n, n) for n in range(1, 12)}
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, " ?")], "item_id int, text string")
    texts = [(n, f"{prose(-n, 20)}, {t.upper()}! {prose(n, 20)}") for n, t in items.items()]
    texts += [(n + 100, f"{prose(-n, 20)} {edited(t, n, 1)} {prose(n, 20)}") for n, t in items.items()] + [(n + 200, t) for n, t in items.items()]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    with pytest.warns(UserWarning, match="3 benchmark items"):
        found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(n + k, n, 0) for n in range(4, 12) for k in (0, 200)}
    assert {r.item_id for r in decontamination.items_too_short(benchmark).collect()} == {1, 2, 3}
    with pytest.warns(UserWarning, match="3 benchmark items"):
        kept = {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    # Items of four to seven words may stand in any clean text: no document goes for them.
    assert {n for n, _ in texts} - kept == {n + k for n in range(8, 12) for k in (0, 200)}


def test_languages(spark):
    # Two made-up languages with different letters and word shapes.
    a = lambda i: prose(i, 60)
    b = lambda i: a(i).translate(str.maketrans("aeiou", "öyæuå"))
    rows = [(i, (a, b)[i % 2](i), "ab"[i % 2], "x") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "a", ""), (901, "12 !?", None, ""), (902, "", "a", ""), (903, "\U00030000\U00030001 \U00030002", None, "")], "doc_id long, text string, lang string, score string")
    learnt = language_id.learn_languages(docs.filter("doc_id < 100"))
    assert set(learnt) == {"a", "b"}
    found = {r.doc_id: r for r in language_id.identify_languages(docs, learnt).collect()}
    assert sum(found[i].lang_pred == "ab"[i % 2] for i in range(100, 200)) >= 98
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert found[903].lang_pred in ("a", "b")
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.learn_languages(docs.limit(0)) == {}
    assert {r.lang_pred for r in language_id.identify_languages(docs, {}).collect()} == {"und"}
