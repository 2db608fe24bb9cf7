"""Text operators against plain re-statements of their results, on tables and on made-up rows."""

import collections
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickframe.llm import licenses, links, mixing, near_texts, packing, passages, privacy, sketch, storage, text, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").cache()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: null and blank texts, repeats, a very long text, a null source, clashing column names."""
    base = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi"
    rows = [
        (1, None, "s1", 1, 1), (2, "", "s1", 1, 1), (3, " \n\t ", None, 1, 1), (4, base, "s2", 1, 1),
        (4, base, "s2", 1, 1), (5, base + " psi", None, 1, 1), (6, "one", "s2", 1, 1), (7, "ONE", "s1", 1, 1),
        (8, " ".join(f"w{i % 7001}" for i in range(120_000)), "s3", 1, 1), (9, "Grüße € x   end", "s3", 1, 1),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, cell long")


def tables(request):
    return [request.getfixturevalue(name) for name in ("docs", "odd_docs")]


def rows_of(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def brute_groups(rows, words, percent):
    sets = []
    for i, text in rows:
        w = WORD.findall(lower(text))
        sets.append((i, frozenset(tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))) if w else frozenset()))
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
            same = len(a & b)
            if 100 * same >= percent * (len(a) + len(b) - same):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return sorted((i, len(s), find(i)) for i, s in sets)


def test_near_texts_lose_no_link(request):
    for df in tables(request):
        rows = rows_of(df)[:700] if df.count() > 700 else rows_of(df)
        some = df.where(F.col("doc_id").isin([i for i, _ in rows]))
        got = sorted(map(tuple, near_texts.near_texts(some, words=4, percent=85).collect()))
        assert got == brute_groups(rows, 4, 85)


def test_near_texts_connect_chains_and_split_cells(spark, monkeypatch):
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):  # made up: each text changes a few more words than the one before
        rows.append((i + 10, " ".join(f"x{i}" if j < i else w for j, w in enumerate(words))))
    rows += [(200 + i, " ".join(words[60:] + [f"y{i}_{j}" for j in range(60)])) for i in range(30)]
    monkeypatch.setattr(near_texts, "CELL_ROWS", 16)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_texts.near_texts(df, words=5, percent=80).collect()))
    assert got == brute_groups(rows, 5, 80)


def test_sets_with_enough_shingles_of_their_own_need_no_cell():
    step = 2**64 // 100
    shingles = np.arange(100, dtype=np.uint64) * np.uint64(step)
    ranks = np.zeros(near_texts.BINS, np.uint8)
    none, all_set = (np.full((sketch.ROWS, 1 << 13), b, np.uint8) for b in (0, 255))
    assert not len(near_texts._cells(shingles, 80, ranks, none))
    assert near_texts._cells(shingles, 80, ranks, all_set).tolist() == shingles[:21].tolist()
    # The 26 that are looked up occur once; of the 31 that a link needs, 5 are left.
    assert near_texts._cells(shingles, 70, ranks, none).tolist() == shingles[26:31].tolist()


def test_pivots_meet_only_sets_that_may_overlap():
    same, other = (np.repeat(np.array(c, np.uint8), near_texts.GROUPS // 2).tobytes() for c in ((1, 0), (0, 1)))
    pivots = [{"set": 9, "n": 64, "component": 1, "counts": same}, {"set": 8, "n": 64, "component": 2, "counts": other}]
    rows = [(5, 64, 5, same), (6, 64, 1, same), (7, 30, 7, same), (10, 64, 10, other)]
    batch = pa.RecordBatch.from_pylist([dict(zip(("set", "n", "component", "counts"), r), pivots=pivots) for r in rows])
    found = pa.Table.from_batches(near_texts._pivot_pairs(80)(iter([batch]))).to_pylist()
    assert found == [{"a": 5, "b": 9}, {"a": 8, "b": 10}]


def test_count_tree_finds_every_large_overlap():
    rng = np.random.default_rng(3)
    counts = rng.poisson(1.5, (400, near_texts.GROUPS))
    counts[200:] = counts[:200]
    counts[200:, :5] += 1
    sizes = counts.sum(axis=1)
    tree = near_texts.CountTree(counts, sizes, 80)
    for row in range(0, 400, 37):
        overlap = np.minimum(counts, counts[row]).sum(axis=1)
        expected = np.flatnonzero(180 * overlap >= 80 * (sizes + sizes[row]))
        assert sorted(tree.search(counts[row], sizes[row])) == expected.tolist()


def brute_passages(rows, words):
    """Rows in order of id; each word covered by a window that started before goes."""
    seen, out = set(), {}
    for i, text in sorted(set(rows), key=lambda r: r[0]):
        w = WORD.findall(text or "")
        gone = [False] * len(w)
        for j in range(len(w) - words + 1):
            key = tuple(w[j : j + words])
            if key in seen:
                gone[j : j + words] = [True] * words
            seen.add(key)
        out[i] = len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)
    return out


def test_passages_are_removed_but_for_their_first_place(request):
    for df in tables(request):
        got = {r[0]: tuple(r[1:]) for r in passages.remove_repeated_passages(df, words=20).collect()}
        assert got == brute_passages(rows_of(df), 20)


def test_few_anchors_stand_for_all_windows():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 5000, 20_000)
    # Made-up texts: the second repeats a stretch of the first.
    texts = [" ".join(map(str, words)), " ".join(map(str, [*range(9000, 9050), *words[300:400]]))]
    found = text.find_words(pa.array(texts))
    start, anchors, places = passages._windows(found, found.keys(), 20)
    assert len(start) == 19_981 + 131
    assert len(places) < 0.3 * len(start)
    again, count = np.unique(places, return_counts=True)
    assert set(anchors[300:381]) == set(anchors[-81:]) <= set(again[count > 1])


def test_repeated_windows_travel_packed():
    # Made-up texts: one comes 30 times, each time with an end of its own.
    texts = [" ".join(f"t{j}" for j in range(2000)) + f" end{i}" for i in range(30)]
    batch = pa.RecordBatch.from_pydict({"id": range(30), "text": texts, "version": pa.array([0] * 30, pa.int32())})

    class All:
        value = np.full((sketch.ROWS, 1 << 13), 255, np.uint8)

    rows = list(passages._repeated_windows(20, All, 64)(iter([batch])))
    assert sum(r.num_rows for r in rows) <= 64
    by_bucket = pa.Table.from_batches(rows).sort_by("bucket").to_batches()
    by_texts = pa.Table.from_batches(passages._repeats(iter(by_bucket))).sort_by("texts").to_batches()
    gone = sorted(pa.Table.from_batches(passages._ranges(20)(iter(by_texts))).to_pylist(), key=lambda r: r["id"])
    assert gone == [{"id": i, "version": 0, "begins": [0], "ends": [2000]} for i in range(1, 30)]


def test_packed_numbers_leave_little_to_compress():
    values = np.arange(5_000_000, 5_004_096)
    rows = passages._packed("bucket", np.zeros(4096, np.int64), {"ids": values})
    assert next(passages._unpacked(pa.Table.from_batches([rows]), ["ids"])).tolist() == values.tolist()
    assert pa.compress(rows.column("ids")[0].as_buffer(), "lz4").size < 4096


def test_packed_windows_take_no_more_bytes_than_their_numbers_need():
    n = np.arange(1000, dtype=np.int64)
    columns = {"key_a": n - 500, "ids": n * 60, "gone": 0 * n}
    rows = passages._packed("bucket", n % 3, columns)
    assert sum(len(part) for name in columns for part in rows.column(name).to_pylist()) == 1000 * (8 + 2 + 1)
    order = np.argsort(n % 3, kind="stable")
    for values, got in zip(columns.values(), passages._unpacked(rows, list(columns))):
        assert got.tolist() == values[order].tolist()


@pytest.mark.parametrize("held, tables", [(links.HELD, 2), (20, None)])
def test_few_links_are_grouped_in_two_steps(spark, monkeypatch, held, tables):
    """Chains, a ring and a star, whose links come in any order."""
    monkeypatch.setattr(links, "HELD", held)
    written = []
    monkeypatch.setattr(links, "stored", lambda df, name: written.append(name) or storage.stored(df, name))
    chain = [(i, i + 1) for i in range(100, 160)]
    ring = [(200 + i, 200 + (i + 7) % 30) for i in range(30)]
    star = [(399, i) for i in range(300, 340)]
    df = spark.createDataFrame([*chain, *ring, *star, (7, 7)], "a long, b long").orderBy(F.xxhash64("a", "b")).repartition(5)
    want = {i: i // 100 * 100 for i in (*range(100, 161), *range(200, 230), *range(300, 340), 399)}
    assert sorted(map(tuple, links.components(df).collect())) == sorted(want.items())
    assert tables is None or len(written) == tables


def test_null_ids_lose_no_links_or_passages(spark):
    # Made-up texts: each comes a second time with one more word, and some have no id.
    texts = [" ".join(f"t{i}w{j}" for j in range(40)) for i in range(60)]
    rows = [(None if i % 10 == 3 else i, t) for i, t in enumerate(texts)] + [(100 + i, f"{t} end") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted((r["component_id"], r["n_shingles"]) for r in near_texts.near_texts(df).collect())
    assert got == sorted((100 + i if i % 10 == 3 else i, n) for i in range(60) for n in (36, 37))
    kept = passages.remove_repeated_passages(df).collect()
    assert sorted((r["doc_id"] is None, r["n_words"], r["n_removed"]) for r in kept) == sorted(
        [(False, 40, 0)] * 54 + [(False, 41, 40)] * 54 + [(True, 40, 40)] * 6 + [(False, 41, 0)] * 6
    )


def test_sketched_cells_survive_packing():
    for cells in ([], [0], [0, 255, 256, 1000], sorted(np.random.default_rng(1).integers(0, 10**6, 5000).tolist())):
        cells = np.unique(np.array(cells, np.int64))
        assert sketch.unpack_cells(sketch.pack_cells(cells)).tolist() == cells.tolist()


LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_license_phrases_and_rules(request, spark):
    made = spark.createDataFrame(
        [
            (1, "Released UNDER the (MIT) license. under the mit license!"),
            (2, "apache license version 2 cc by nc, and cc-by-nc: under the mit licenses"),
            (3, "This is licensed under the GNU General Public License, version 3."),
            (4, "SPDX-License-Identifier: BSD-3-Clause"), (5, None), (6, "Kapache license version 2é"),
        ],
        "doc_id long, text string",
    )
    for df in [*tables(request), made]:
        got = {r["doc_id"]: r for r in licenses.license_labels(df).collect()}
        for i, text in rows_of(df):
            w = LICENSE_WORD.findall(lower(text))
            places = [
                (j, label)
                for phrase, label in licenses.PHRASES.items()
                for j in range(len(w))
                if w[j : j + len(phrase.split())] == phrase.split()
            ]
            row, starts = got[i], [j for j, _ in places]
            assert (row["n_words"], row["n_base"]) == (len(w), len(places))
            assert (row["first_word"], row["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
            assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
            assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) or not places
            assert 0 <= row["score"] <= 1
    got = {r["doc_id"]: r["labels"] for r in licenses.license_labels(made).collect()}
    assert got[3] == "gpl-3" and got[4] == "bsd-3" and got[5] == ""


BASE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    total = sum(d if k % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for k, d in enumerate(reversed(digits)))
    return kind == "email" or 13 <= len(digits) <= 19 and total % 10 == 0


def test_personal_data_by_form(docs):
    # Made-up values, some of them malformed.
    made = [
        "a@b.c_d@e.f x.@-.- @no.com a@b a@b..c me@x.org.", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004 1.2.3",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111111111111", "+1 (555) 010-9999. +49 +12345678 +1.2.3.4.5.6.7.8.9.0",
        "é 4111111111111111 x@ä.de x@ex-ample.de", "",
    ]
    for text in made + [t or "" for _, t in rows_of(docs)]:
        expected = [(k, *m.span()) for k, p in BASE.items() for m in p.finditer(text) if valid(k, m[0])]
        assert privacy.personal_spans(text) == expected


def test_terms_that_reveal_an_entity_are_hidden(spark):
    # Made up: one name always stands near one address, in ever new sentences.
    filler = [f"{a}{b}" for a in ("lor", "dol", "sit", "ame", "con") for b in ("em", "or", "us", "et", "ad", "is")]
    rows = [
        (i, f"{filler[i]} {filler[i + 1]} quentin wrote from q.smith@example.com about the {filler[i + 2]} and the {filler[i + 3]}")
        for i in range(12)
    ]
    rows += [(100 + i, "the " * 50 + " ".join(filler)) for i in range(40)] + [(999, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("kept"))
    hidden = {r["doc_id"]: r for r in privacy.hide_private(df).collect()}
    assert len(hidden) == len(rows) and hidden[999]["text"] is None and hidden[3]["spans"] == "kept"
    assert all("quentin" not in hidden[i]["text"] and "[email]" in hidden[i]["text"] for i in range(12))
    assert all(" the " in hidden[i]["text"] for i in range(12)) and hidden[100]["text"] == rows[12][1]


def test_packing_keeps_every_token_in_place(request, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    special = spark.createDataFrame([(1, "It's A.B, <|endoftext|> I'M x\u0085y 12.5 Ünï…\x1cz Two,")], "doc_id long, text string")
    for df in [*tables(request), special]:
        pieces = packing.token_pieces(df, path)
        packed = packing.pack_pieces(pieces, tokens=2048)
        rows = packed.collect()
        texts = collections.defaultdict(list)
        for i, text in rows_of(df):
            texts[i].append(text or "")
        of = collections.defaultdict(list)
        for r in rows:
            ids = np.frombuffer(r["ids"], "<u4").tolist()
            assert len(ids) == r["length"] and r["start"] == 2048 * r["piece"]
            of[r["doc_id"]].append((r["piece"], ids))
        for i, found in of.items():
            expected = [plain.encode(t, add_special_tokens=False).ids + [0] for t in texts[i]]
            assert sorted(x for _, ids in found for x in ids) == sorted(x for ids in expected for x in ids)
            if len(expected) == 1:
                assert [x for _, ids in sorted(found) for x in ids] == expected[0]
        bins = collections.defaultdict(list)
        for r in rows:
            bins[r["sequence_id"]].append((r["offset"], r["length"]))
        for parts in bins.values():
            assert all(a + n == b for (a, n), (b, _) in itertools.pairwise(sorted(parts))) and min(parts)[0] == 0
            assert sum(n for _, n in parts) <= 2048
        assert len(bins) <= 1.03 * sum(r["length"] for r in rows) / 2048 + 1
        whole = packing.sequences(packed).select("length", F.octet_length("ids").alias("n")).collect()
        assert len(whole) == len(bins) and all(r["n"] == 4 * r["length"] for r in whole)


@pytest.mark.parametrize("by", ["residual", "dot"])
def test_best_fit_keeps_every_capacity(by):
    lengths = np.random.default_rng(5).integers(1, 100, 3000)
    sequence, offset = packing.best_fit(lengths, 100, 4, 9802, by=by)
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 9802
        assert sorted(offset[sequence == s]) == [0, *np.cumsum(own[np.argsort(offset[sequence == s])])[:-1]]


def test_texts_without_an_id_are_hidden_too(spark):
    # Made up: as above, but no text has an id.
    words = [f"word{i}" for i in range(60)]
    rows = [(None, f"{words[3 * i]} {words[3 * i + 1]} quentin wrote from q.smith@example.com about {words[3 * i + 2]}") for i in range(20)]
    texts = [r["text"] for r in privacy.hide_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(texts) == 20 and all("[email]" in t and "quentin" not in t and "smith" not in t for t in texts)


@pytest.mark.parametrize("slices", [1 << 20, 2000])
def test_frequent_terms_are_counted_far_enough(spark, monkeypatch, slices):
    """Made up: one term is as frequent beside the address as elsewhere, another only stands there."""
    monkeypatch.setattr(text, "SLICE_BYTES", slices)
    monkeypatch.setattr(privacy, "GATHERED", slices // 100)
    rows = [(i, f"word{i} quentin and common wrote from q.smith@example.com about item{i}") for i in range(5)]
    rows += [(100 + i, " ".join(f"x{i}y{j} common" for j in range(200))) for i in range(30)]
    hidden = privacy.hide_private(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)).collect()
    assert all("common" in r["text"] and "quentin" not in r["text"] for r in hidden)


def test_copies_do_not_clear_a_revealing_term(spark):
    # Made up: a name stands only beside one address, in three texts that are copied often.
    texts = [f"{a} {b} quentin wrote from q.smith@example.com about {c}" for a, b, c in itertools.batched((f"word{i}" for i in range(9)), 3)]
    rows = [(i, texts[i % 3]) for i in range(900)]
    hidden = privacy.hide_private(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(hidden) == 900 and not any("quentin" in r["text"] for r in hidden)


def brute_targets(sizes):
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: i % 3 + 1 for i, n in enumerate(names)}
    left, free, target = float(sum(sizes.values())), set(names), {}
    while free:
        unit = left / sum(weight[n] for n in free)
        full = {n for n in free if weight[n] * unit > 3 * sizes[n]}
        if not full:
            return target | {n: weight[n] * unit for n in free}
        for n in full:
            target[n] = 3 * sizes[n]
            left -= target[n]
        free -= full
    return target


def test_mixture_meets_each_target(request):
    for df in tables(request):
        mixed = mixing.mixture(df, keep=["source"])
        rows = mixed.collect()
        sizes = collections.Counter()
        for r in df.select("source", "text").collect():
            sizes[r["source"]] += len(WORD.findall(r["text"] or ""))
        target, taken = brute_targets(sizes), collections.Counter()
        for r in rows:
            assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - target[r["source"]]) < 1e-6 * (1 + r["target"])
            assert 0 <= r["taken"] <= 3 * r["size"]
            taken[r["source"]] += r["taken"]
        assert all(abs(taken[n] - target[n]) <= 0.5 for n in sizes)
        again = mixing.mixture(df.repartition(5), keep=["source"]).collect()
        assert sorted(map(str, rows)) == sorted(map(str, again))


def test_drawn_texts_have_the_words_taken(docs):
    mixed = mixing.mixture(docs).cache()
    drawn = mixing.draw(docs, mixed)
    words = F.sum(F.regexp_count("text", F.lit(mixing.WORD)))
    assert drawn.columns == docs.columns
    assert drawn.agg(words).first()[0] == mixed.agg(F.sum("taken")).first()[0]


def test_stages_keep_columns_with_any_name(spark):
    rows = [(i, f"word{i} and more words", "ab"[i % 2]) for i in range(8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in ("size", "copy", "taken", "id", "_row", "_toxicity", "doc", "component_id", "spans", "version"):
        df = df.withColumn(name, F.col("doc_id") * 10)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(df, labels)
    for kept in (
        corpus_pipeline.clean_texts(df, model), corpus_pipeline.drop_near_copies(spark, df, ""),
        corpus_pipeline.hide_personal_data(spark, df, ""), corpus_pipeline.mix_sources(spark, df, ""),
    ):
        found = kept.collect()
        assert kept.columns == df.columns and {r["doc_id"] for r in found} <= set(range(8)) and len(found) > 4
        assert all(set(r[3:]) == {10 * r["doc_id"]} for r in found)


def test_stages_tell_rows_apart_without_ids(spark):
    # Made-up rows: one comes three times, and two have no id.
    text = [" ".join(f"t{i}w{j}" for j in range(20)) for i in range(4)]
    rows = [(1, text[0], "a")] * 3 + [(2, text[1], "a"), (None, text[2], "a"), (None, text[3], "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = corpus_pipeline.mix_sources(spark, df, "")
    assert sorted(r["text"] for r in drawn.collect()) == sorted(r[1] for r in rows)
    kept = corpus_pipeline.drop_near_copies(spark, df, "")
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted(zip(text, (1, 2, None, None)))


def test_toxicity_separates_held_out_texts(spark, docs, sf001):
    labels = spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/labels.parquet")
    texts = spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(texts, labels.where(~held_out))
    scored = toxicity.toxicity_scores(texts, model).join(labels.where(held_out), "doc_id").select("toxicity", "toxic").toPandas()
    assert ((scored.toxicity >= 0.5) == (scored.toxic == 1)).mean() > 0.97
    assert scored.toxicity[scored.toxic == 1].median() > 0.9 and scored.toxicity[scored.toxic == 0].median() < 0.1
    # Insults disguised for the test score like plain ones; clean, empty and null texts stay low.
    made = [(1, "on the 1d10t and"), (2, "you are a st00pid m0r0n"), (3, "what an i d i o t he is"), (4, "and of the"), (5, ""), (6, None)]
    got = toxicity.toxicity_scores(spark.createDataFrame(made, "doc_id long, text string"), model)
    got = {r["doc_id"]: r["toxicity"] for r in got.collect()}
    assert min(got[1], got[2], got[3]) > 0.5 > max(got[4], got[5], got[6])
    insults = ["i.d.i.o.t", "i-d-i-o-t", "i_d_i_o_t", "(i.d.i.o.t)!", "i d 1 0 t", "i d ! o t", "idi" + "o" * 60 + "t", "x/" * 40 + "1d10t"]
    got = toxicity.toxicity_scores(spark.createDataFrame([(f"what an {x} and",) for x in insults], "text string"), model)
    assert {r["text"]: r["toxicity"] for r in got.where("toxicity < 0.5").collect()} == {}


def test_decoder_finds_the_likeliest_of_all_readings():
    # Made-up words and a made-up letter model.
    rng = np.random.default_rng(4)
    model = np.log(rng.dirichlet(np.full(toxicity.LETTERS, 0.3), toxicity.LETTERS**3) + 1e-9)

    def readings(word):
        """Every reading of a word with its cost."""
        parts = []
        for c, run in ((c, len(list(g))) for c, g in itertools.groupby(word)):
            if c.isalpha():
                parts.append([(c * run, 0.0)] * (run < 3) + [(c * n, toxicity.COLLAPSED) for n in (1, 2) if n < run])
            else:
                alike = [(x * n, run * toxicity.ALIKE) for x in toxicity.LOOKS_LIKE.get(c, "") for n in (1, 2) if n <= run]
                parts.append(alike + [("", toxicity.LEFT_OUT), (" ", 0.0)] * (not c.isdigit()))
        for chosen in itertools.product(*parts):
            yield "".join(x for x, _ in chosen), sum(cost for _, cost in chosen)

    def value(letters, cost):
        state = 0
        for x in [*letters, None]:
            code = 0 if x in (None, " ") else ord(x) - 96
            cost += model[state, code]
            state = state % toxicity.LETTERS**2 * toxicity.LETTERS + code
        return cost

    for word in ["1d10t", "i.d.i.o.t", "st00pid", "a$$", "b1|*ch", "yesss", "n000!!"] + ["".join(rng.choice(list("abl1|!0*.$"), 6)) for _ in range(60)]:
        assert toxicity.restore(word, model) == max(readings(word), key=lambda r: value(*r))[0], word


def test_disguises_are_passed_to_the_decoder():
    made = {
        "i.d.i.o.t": ["i.d.i.o.t"], "say i_d-i o t.": ["i_d-iot"], "i d 1 0 t": ["id10t"], "и д и о т": ["идиот"],
        "a 1 2": ["a12"], "1 2 3 4": [], "plain words, nothing else.": [], "": [], "so " + "n" * 50 + "o": ["nnno"],
    }
    own, words = toxicity.disguised(pa.array(list(made)))
    assert [[w for i, w in zip(own, words) if i == n] for n in range(len(made))] == list(made.values())


def test_score_curve_holds_on_texts_that_separate():
    rng = np.random.default_rng(2)
    toxic = rng.random(4000) < 0.1
    weight = np.where(toxic, rng.uniform(20, 900, 4000), rng.uniform(0, 6, 4000))
    slope, offset = toxicity._fit_curve(weight, toxic)
    scores = 1 / (1 + np.exp(-np.clip(slope * weight + offset, -50, 50)))
    assert ((scores >= 0.5) == toxic).all() and slope > 0


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = toxicity.fit_toxicity(empty, labels)
    for result in (
        near_texts.near_texts(empty), passages.remove_repeated_passages(empty), licenses.license_labels(empty),
        privacy.hide_private(empty), packing.pack_pieces(packing.token_pieces(empty, path)), mixing.mixture(empty),
        toxicity.toxicity_scores(empty, model),
    ):
        assert result.count() == 0
