"""Text operators against brute force, round trips and held-out accuracy, on small made-up documents."""

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txnlake.llm import common, language, mixture, near_duplicates, packing, pii, repeats, tokens, toxicity, training_order
from txnlake.llm.common import read_documents, sample_each, text_bytes
from txnlake.llm.suffixes import suffix_order
from txnlake.llm.tokens import tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, taken int, part string"
random.seed(5)
WORDS = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(400)]


def prose(words):
    return " ".join(random.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, a shared passage, nulls, empty, odd and long texts, clashing columns."""
    base, passage = prose(120), prose(60)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), None, "", "  \n", "one", "one two", " é ß", "a" * 700, "1234 567", passage + prose(50), prose(30) + " " + passage, prose(20_000), "x\n\n  y <|endoftext|> z", base.upper()]
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 3}", 1, "x", None, "p") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_suffix_order():
    for size in range(1, 60):
        text = np.random.default_rng(size).integers(1, 4, size)
        assert suffix_order(text).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())


def test_repeats_equal_brute_force(spark, docs):
    texts = {i: (t or "").encode()[:5000] for i, t in texts_of(docs).items()}
    short = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id bigint, text string")
    windows = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    for row in repeats.remove_repeats(short).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 199):
            if windows[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), int(gone.sum()), spans, kept), row.doc_id


@pytest.mark.parametrize("texts_each", [1, 10_000])
def test_one_line_between_many_different_texts(spark, texts_each):
    """A shared line shorter than a passage is no repeat, in 10,000 documents or in one; a shared passage is."""
    draw = random.Random(8)
    line, passage = ("".join(draw.choices("klmnopqrst", k=size)) for size in (100, 250))
    around = lambda: "".join(draw.choices("abcdefghij", k=150))
    parts = [around() + line + around() for _ in range(10_000)]
    rows = [(i, "".join(parts[i : i + texts_each])) for i in range(0, 10_000, texts_each)]
    rows += [(20_000 + i, around() + line + passage + around()) for i in range(2)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(table).filter("n_removed > 0").collect()}
    assert removed == {20_000: 350, 20_001: 350}


def test_repeated_windows_of_long_data():
    draw = np.random.default_rng(3)
    contents = [draw.integers(0, 256, 300, np.uint8).tobytes() for _ in range(4000)]
    found = repeats.repeated_windows([*contents, contents[0]], np.full(4001, 101))
    assert found.reshape(-1, 101).all(1).nonzero()[0].tolist() == [0, 4000] and found.sum() == 202


@pytest.mark.parametrize("words,similarity", [(3, 0.9), (5, 0.8)])
def test_near_duplicates_equal_brute_force(docs, words, similarity):
    sets = {}
    for i, text in texts_of(docs).items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(found[k : k + words]) for k in range(len(found) - words + 1)}
        sets[i] = grams or ({tuple(found)} if found else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.duplicate_groups(docs, words, similarity).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_one_of_each_near_duplicate(spark):
    """Repeated rows stay once, documents without an id are compared like others."""
    draw = random.Random(2)
    one, two, three, four, five = (" ".join(draw.choices(WORDS, k=120)) for _ in range(5))
    rows = [(3, one), (3, one), (1, two), (1, two), (2, two + " end"), (2, two + " end"), (None, three), (None, three), (None, one + " end"), (None, four), (None, four + " end"), (5, five), (6, None), (6, None)]
    table = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id bigint, text string, extra int").repartition(3)
    kept = near_duplicates.without_near_duplicates(table)
    assert kept.schema == table.schema
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    fours = [found.pop((None, text), 0) for text in (four, four + " end")]
    assert sorted(fours) == [0, 1] and found == Counter([(3, one), (1, two), (None, three), (5, five), (6, None)])


def test_packing_gives_back_every_id(docs):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path().replace(".tiktoken", ".json"))
    pieces = packing.pack(docs, tokenizer_path()).collect()
    ids, used = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(p.ids) == 4 * p.length and p.offset + p.length <= 1024
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        used[p.sequence_id] += p.length
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts_of(docs).items()}
    assert all(used[s] == 1024 for s in range(max(used)))


def test_training_order_holds_every_sequence_once(docs, tmp_path):
    for count in (1, 2, 5, 1000):
        assert sorted(training_order.slots(np.arange(count), count, 3)) == list(range(count))
    pieces = packing.pack(docs, tokenizer_path())
    ordered = training_order.in_training_order(pieces, key=4)
    # Python gets numbers to permute, not thousands of pieces at a time.
    to_python = re.findall(r"ArrowEvalPython \[(.*?)\]", ordered._jdf.queryExecution().optimizedPlan().toString())
    assert to_python and not any("ids#" in arguments for arguments in to_python)
    rows = ordered.collect()
    assert [r.slot for r in rows] == list(range(len(rows))) and {len(r.ids) for r in rows} == {2048}
    expected = {}
    for p in sorted(pieces.collect(), key=lambda p: (p.sequence_id, p.offset)):
        expected[p.sequence_id] = expected.get(p.sequence_id, []) + np.frombuffer(p.ids, "<u4").tolist()
    for r in rows:
        own = np.frombuffer(r.ids, "<u2").tolist()
        assert own == expected[r.sequence_id] + [0] * (1024 - len(expected[r.sequence_id]))
    narrow = training_order.in_training_order(packing.pack(docs, tokenizer_path(), width=2), key=4, width=2)
    assert sum(len(r.ids) for r in narrow.collect()) == sum(len(r.ids) for r in ordered.collect())
    written = training_order.write_shards(ordered, f"file://{tmp_path}/shards").collect()
    assert [(w.slot, w.sequence_id, w.doc_ids, w.position) for w in written] == [(r.slot, r.sequence_id, r.doc_ids, 2048 * r.slot) for r in rows]
    assert {w.path for w in written} == {f"file://{tmp_path}/shards/000000.bin"}
    assert [w.ids_crc32 for w in written] == [zlib.crc32(r.ids) for r in rows]
    # A second run of the same tasks leaves one file with the same bytes.
    assert training_order.write_shards(ordered, f"file://{tmp_path}/shards").count() == len(rows)
    assert [f.name for f in (tmp_path / "shards").iterdir()] == ["000000.bin"]
    assert (tmp_path / "shards" / "000000.bin").read_bytes() == b"".join(bytes(r.ids) for r in rows)


def test_shards_are_written_in_turns(spark, docs, tmp_path, monkeypatch):
    """No turn moves more than its share of the sequences, and its shuffled rows do not stay on disk."""
    pieces = packing.pack(docs, tokenizer_path(), length=4, width=2)
    rows = training_order.in_training_order(pieces, key=4, length=4, width=2).collect()
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    before, turns, store = shuffled(), [], training_order.stored
    monkeypatch.setattr(training_order, "stored", lambda df, name: turns.append(store(df, name)) or turns[-1])
    written = training_order.write_in_turns(pieces, 4, f"file://{tmp_path}/shards", length=4, width=2)
    deadline = time.monotonic() + 30
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    shards = -(-len(rows) // training_order.SHARD_SEQUENCES)
    assert shards > 2 and [t.select("shard").distinct().count() for t in turns] == [-(-shards // 2), shards // 2]
    expected = [(r.slot, r.shard, r.sequence_id, r.doc_ids, zlib.crc32(r.ids)) for r in rows]
    assert sorted((w.slot, w.shard, w.sequence_id, w.doc_ids, w.ids_crc32) for w in written.collect()) == expected
    files = sorted((tmp_path / "shards").glob("*.bin"))
    assert len(files) == shards and b"".join(f.read_bytes() for f in files) == b"".join(bytes(r.ids) for r in rows)


def test_mixture_meets_targets(docs):
    rows = mixture.mix(docs, [5, 2, 1], epochs=3).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts_of(docs).items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        source = by_source.setdefault(r.source, [r.source_size, r.target, 0])
        source[2] += r.taken
    assert all(abs(taken - target) <= 1 and target <= 3 * size + 1e-6 for size, target, taken in by_source.values())
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(sum(sizes.values()))
    assert {r.doc_id: r.taken for r in mixture.mix(docs, [5, 2, 1]).collect()} == {r.doc_id: r.taken for r in rows}
    mixed = mixture.mixed_documents(docs, [5, 2, 1])
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixture.n_words(F.col("text")))).first()[0] == sum(r.taken for r in rows)


def test_pseudonyms_keep_formats_and_can_be_undone(spark):
    # Made-up personal data of each kind, and look-alikes that must stay.
    values = ["ann.b7@mail.example.com", "10.20.30.40", "+1 (988) 555-2485", "4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00", "078-05-1120", "1987-02-28", "28.02.1987"]
    stay = ["4111 1111 1111 1112", "300.1.1.1", "1987-02-31", "version 3.11", "in 1987", ""]
    rows = [(i, f"é {v}, and {v}") for i, v in enumerate(values + stay)] + [(99, None)]
    table = spark.createDataFrame(rows, "i int, text string")
    new = table.select("i", "text", pii.pseudonymise(F.col("text"), "k").alias("new")).select("i", "text", "new.*").toDF("i", "old", "text", "replaced").cache()
    back = {r.i: r.back for r in new.select("i", pii.pseudonymise(F.col("text"), "k", inverse=True)["text"].alias("back")).collect()}
    for r in new.collect():
        assert back[r.i] == r.old
        if r.i < len(values):
            one, two = r.text.removeprefix("é ").split(", and ")
            assert one == two != values[r.i] and r.replaced == 2
            if r.i != 1:
                assert re.sub(r"[a-z]", "a", re.sub(r"\d", "9", one)) == re.sub(r"[a-z]", "a", re.sub(r"\d", "9", values[r.i]))
        else:
            assert r.text == r.old and r.replaced == 0
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_card_numbers_beside_other_digits(spark):
    # Made-up card numbers with a security code, a count or both beside them.
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4012888888881881", "3782 822463 10005"]
    framed = [(before, card, after) for card in cards for before, after in (("", " 123"), ("12 ", ""), ("1 ", " 27"), ("", " 7"), ("124 ", ""))]
    table = spark.createDataFrame([(b, c, a, f"card {b}{c}{a}.") for b, c, a in framed], "before string, card string, after string, text string")
    for key in ("k", "l", "m"):
        new = table.withColumn("new", pii.pseudonymise(F.col("text"), key)["text"]).cache()
        for r in new.withColumn("back", pii.pseudonymise(F.col("new"), key, inverse=True)["text"]).collect():
            assert r.card not in r.new and r.back == r.text
            assert r.new.startswith(f"card {r.before}") and r.new.endswith(f"{r.after}.")


def test_samples_leave_texts_where_they_are(spark):
    table = spark.createDataFrame([(i, "en" if i % 50 else "de", "text") for i in range(5000)], "doc_id bigint, lang string, text string")
    sample = sample_each(table, "lang", 100)
    assert "SortMergeJoin" not in sample._jdf.queryExecution().executedPlan().toString()
    counts = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert counts["de"] == 100 and 60 < counts["en"] < 140


def test_language_on_documents_not_learned_from(spark, sf001):
    docs = read_documents(spark, sf001)
    found = language.predicted_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_texts(spark, docs):
    models = language.learn_languages(docs)
    rows = {r.doc_id: (r.l.lang, r.l.score) for r in docs.select("doc_id", language.language_of(spark, models).alias("l")).collect()}
    assert all(rows[i] == ("und", 0.0) for i in (3, 4, 5, 10)) and rows[8][0] == "en"
    assert language.learn_languages(docs.limit(0)) is None
    probability = np.exp2(-models.bits.reshape(-1, language.SYMBOLS, len(models.languages)).astype(float)).sum(1)
    assert np.allclose(probability, 1, atol=1e-3)


def test_code_length_of_a_long_text_is_that_of_the_whole(spark, docs, monkeypatch):
    models = language.learn_languages(docs)
    texts = pa.array([prose(400), "", None, "é" * 90, prose(5)])
    expected = language.code_lengths(texts, models)
    monkeypatch.setattr(common, "BLOCK_BYTES", 50)
    assert np.allclose(language.code_lengths(texts, models), expected, rtol=1e-6)


def test_toxicity_on_documents_not_learned_from(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = toxicity.toxicity_scores(spark, sf001).join(labels, "doc_id").filter("held_out")
    caught, alarms = found.select(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert caught > 0.7 and alarms < 0.06


def small_network():
    texts = [prose(30) + (" nasty" if i % 2 else "") for i in range(80)]
    hashed = [next(toxicity.words_of(*text_bytes(pa.array([text]))))[2] for text in texts]
    documents = [(words, i % 2, "en", i % 8 > 5) for i, words in enumerate(hashed)]
    return toxicity.learn(lambda work: work(iter(documents)), ["en"])


def test_toxicity_trains_on_every_document(monkeypatch):
    """However few documents fit in memory and however rare a label is, none is left out."""
    monkeypatch.setattr(toxicity, "CHUNK_DOCUMENTS", 1000)
    documents = [(np.full((1, 3), i, np.int32), int(i % 500 == 0), "en", False) for i in range(5200)]
    parts = list(toxicity.chunks(iter(documents)))
    seen = [parts[p][0][i][0, 0] for p in range(len(parts)) for batch in toxicity.batches_of(parts[p][1], 0, np.random.default_rng(1)) for i in batch]
    assert len(parts) == 6 and set(seen) == set(range(5200))


@pytest.mark.parametrize("block, words", [(64, 5), (500, 1000), (20, 1)])
def test_toxicity_of_long_texts_is_that_of_the_whole(monkeypatch, block, words):
    """However a long text is cut into blocks and pieces, its filters see the same words."""
    net, texts = small_network(), pa.array([prose(300), "", None, prose(3), " " * 900 + "nasty", prose(200) + " nasty " + prose(90)])
    expected = net.pool(texts)
    monkeypatch.setattr(common, "BLOCK_BYTES", block)
    monkeypatch.setattr(toxicity, "PIECE_WORDS", words)
    found = net.pool(texts)
    assert np.allclose(found[0], expected[0], atol=1e-5) and (found[1] == expected[1]).all()


def test_toxicity_learns_beside_a_column_of_that_name(spark, docs):
    labelled = spark.createDataFrame([(i, i % 2) for i in range(16)] + [(99, 1), (None, 0)], "doc_id bigint, toxic int")
    assert toxicity.learn_toxicity(docs.withColumn("toxic", F.lit("x")), labelled) is not None
    assert toxicity.learn_toxicity(docs, labelled.filter("toxic = 1")) is None
    assert toxicity.learn_toxicity(docs.limit(0), labelled) is None


@pytest.mark.parametrize("bitmaps", [0, 1 << 13])
def test_toxicity_finds_the_labels_of_texts(spark, monkeypatch, bitmaps):
    """Ids in a narrow range spare the texts a shuffle; any others get the same labels."""
    monkeypatch.setattr(toxicity, "BITMAPS", bitmaps)
    ids = [-70_000, -1, 0, 1, 32_768, 32_769, 1 << 20]
    texts = spark.createDataFrame([(i, f"t{i}") for i in [*ids, 2, 32_767, None]], "doc_id bigint, text string")
    known = spark.createDataFrame([(i, n % 2) for n, i in enumerate([*ids, 5])] + [(1 << 20, 0)], "doc_id bigint, toxic int")
    found = toxicity.with_labels(texts, known)
    assert sorted(map(tuple, found.select("doc_id", "text", "toxic").collect())) == [(i, f"t{i}", n % 2) for n, i in enumerate(ids)] + [(1 << 20, f"t{1 << 20}", 0)]
    assert ("BroadcastExchange" in found._jdf.queryExecution().executedPlan().toString()) or not bitmaps
    found.unpersist()


def test_toxicity_of_odd_texts(spark, docs):
    net = small_network()
    scores = dict(docs.select("doc_id", toxicity.toxicity_of(spark, net)).collect())
    assert all(0 <= s <= 1 for s in scores.values()) and scores[3] == scores[4] == scores[5]
    assert net.calibrated(*net.pool(pa.array(["so Nasty!"])))[0] >= 0.7 > net.calibrated(*net.pool(pa.array([prose(9)])))[0]


def test_only_shared_shingles_meet_their_signatures(spark, monkeypatch):
    """Shingles that one document holds are left out before rows are shuffled."""
    kept, store = {}, near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    alone = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(50)]
    made_up = spark.createDataFrame(list(enumerate([*alone, alone[0] + " more"])), "doc_id bigint, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicates.duplicate_groups(made_up).collect()}
    assert groups == {i: i % 50 for i in range(51)}
    assert 2 <= kept["meetings"].count() < 100


def test_empty_tables(docs, tmp_path):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.duplicate_groups(none).count() == 0
    assert packing.pack(none, tokenizer_path()).count() == 0
    assert mixture.mixed_documents(none, [5, 2, 1]).count() == 0
    assert training_order.in_training_order(packing.pack(none, tokenizer_path()), 1).count() == 0
    assert training_order.write_in_turns(packing.pack(none, tokenizer_path()), 1, f"file://{tmp_path}/shards").count() == 0


def test_pipeline_stages(spark, docs, sf001):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == docs.columns, name
    assert 0 < kept.select("doc_id").distinct().count() < docs.count()


def test_long_white_space_keeps_its_ids(monkeypatch):
    """A run too long for the cuts is encoded apart, with the same ids."""
    known = tokens.word_ids(tokenizer_path())
    texts = ["a" + " " * 120_000 + "b", "a \n" + "\n" * 110_000 + "\nb", " " * 100_000, "x" + "\t \n" * 40_000 + " <|endoftext|>  y"]
    found = [known.encode(text) for text in texts]
    monkeypatch.setattr(tokens, "LONG_RUN", 10**9)
    assert found == [known.encode(text) for text in texts]
    monkeypatch.undo()
    assert len(known.encode("a" + " " * 1_200_000 + "b")) == 4 * 1_200_001


def test_social_security_numbers_stay_valid(spark):
    # Made-up numbers from all valid ranges, with their edges.
    draw = random.Random(4)
    areas = [a for a in range(1, 900) if a != 666]
    numbers = {f"{draw.choice(areas):03d}-{draw.randint(1, 99):02d}-{draw.randint(1, 9999):04d}" for _ in range(500)} | {"001-01-0001", "899-99-9999", "665-01-0001", "667-99-9999"}
    table = spark.createDataFrame([(n,) for n in numbers], "text string")
    new = table.withColumn("new", pii.pseudonymise(F.col("text"), "k")["text"])
    rows = new.withColumn("back", pii.pseudonymise(F.col("new"), "k", inverse=True)["text"]).collect()
    assert all(re.fullmatch(pii.SSN, r.new) and r.back == r.text for r in rows)
    assert len({r.new for r in rows}) == len(numbers)


def test_dates_and_digit_groups(spark):
    """Dates of every order change and can be undone; made-up amounts and chapters stay."""
    dates = ["02/28/1987", "12/13/2001", "28/02/1987", "05/06/1987", "1987/02/28", "1987-02-28", "28.02.1987"] + [f"{m:02d}/{d}/1999" for m in range(1, 13) for d in (13, 21, 28)]
    stay = ["sizes 1200 3400 5600 units", "chapter 12 345 6789", "13/13/1999", "31.02.1999", "1987/02/30"]
    table = spark.createDataFrame([(t,) for t in dates + stay], "text string")
    new = table.withColumn("new", pii.pseudonymise(F.col("text"), "k")["text"])
    for r in new.withColumn("back", pii.pseudonymise(F.col("new"), "k", inverse=True)["text"]).collect():
        assert r.back == r.text and (r.new == r.text) == (r.text in stay), r


def test_rows_without_an_id_or_with_a_shared_one(spark):
    """Repeated rows, null ids and one id for different texts, beside columns with names that the operators use."""
    draw = random.Random(6)
    a, b, c, d = (" ".join(draw.choices(WORDS, k=150)) for _ in range(4))
    rows = [(1, a), (1, b), (2, c), (2, c), (None, d), (None, d + " end"), (None, None), (None, ""), (7, "")]
    table = spark.createDataFrame([(i, t, "en", "s", 5, -1, "x", "y", "z") for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars int, _id int, toxic string, doc string, _text string").repartition(2)
    removed = sorted((r.doc_id or 0, r.n_bytes, r.n_removed > 0) for r in repeats.remove_repeats(table).collect())
    assert removed == sorted((i or 0, len(t or ""), t is not None and (t == c or t.startswith(d))) for i, t in rows)
    groups = near_duplicates.duplicate_groups(table).collect()
    assert Counter((r.doc_id, r.component_id) for r in groups) == Counter((i, i) for i, _ in rows)
    assert sum(r.n_shingles > 0 for r in groups) == 6
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, table, "")
        assert kept.schema.names == table.schema.names and kept.filter("_id <> -1 or doc <> 'y'").count() == 0, name
    planned = mixture.mix(table, [1]).agg(F.sum("taken")).first()[0]
    delivered = mixture.mixed_documents(table, [1]).agg(F.sum(mixture.n_words(F.col("text")))).first()[0]
    assert planned <= delivered <= planned + 2


@pytest.mark.parametrize("bitmaps", [1, 8192])
def test_rough_filter_misses_none(spark, monkeypatch, bitmaps):
    monkeypatch.setattr(common, "BITMAPS", bitmaps)
    rows = spark.range(40_000).withColumnRenamed("id", "doc_id")
    kept = {r.doc_id for r in common.roughly_among(rows, "doc_id", spark.range(0, 40_000, 10)).collect()}
    assert set(range(0, 40_000, 10)) <= kept and len(kept) < 10_000
    assert common.roughly_among(rows, "doc_id", spark.range(0)).count() == 0
